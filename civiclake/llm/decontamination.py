"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array over each shard's words and
binary-searches it for every suffix of every benchmark item. The documents are not shuffled, and
matches are exact because words are compared rather than hashes.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
text has no words. Positions are zero-based word offsets, and end offsets are exclusive. A
benchmark has the columns ``item_id`` and ``text``. Item IDs are reported as strings, with a null
ID as the empty string, and duplicate benchmark rows count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import (
    ColumnOrName,
    as_column,
    prevent_inlining,
    unique_column_name,
)
from civiclake.llm.rows import with_row_key, with_running_total
from civiclake.llm.suffix_array import SuffixArray
from civiclake.llm.texts import chunk_texts, map_text_chunks, tokenize, utf8
from civiclake.operators.joins import broadcast_if_small
from civiclake.operators.stacking import union_by_name
from civiclake.sources.scratch import materialize

WINDOW = 13
MIN_OVERLAP_RATIO = 0.05
BLOCK_BYTES = 8 << 20

_MIN_SHARD_BYTES = 2 << 20
_WORD_BYTES = bytes(value >= 0x80 or chr(value).isalnum() for value in range(256))
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_OVERLAP_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>, "
    "longest: struct<words: long, start: long>>"
)

BenchmarkItems = list[tuple[str, bytes]]


def with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    output: str = "overlap",
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``output`` describing each document's overlap with the benchmark.

    A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter and
    non-empty. The struct contains ``n_words``; ``spans``, the ranges covered by matching windows;
    ``item_ids``, the sorted IDs of items with a matching window; and ``longest``, the ``words`` and
    ``start`` of the longest exact match containing a window (the last on ties, null if none).
    Each row's result depends only on its text, so null and duplicate IDs are preserved.

    The benchmark is broadcast in blocks of ``block_bytes``, with one scan of the documents per
    block. All scans but the last materialize only their matches. The block size does not affect
    the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    *earlier_blocks, last_block = _blocks(benchmark, block_bytes)
    if not earlier_blocks:
        return documents.withColumn(
            output, _BenchmarkBlock(last_block).overlap(text_column, window)
        )

    join_key = unique_column_name(f"key_of_{output}", documents)
    keyed_df = with_row_key(documents, join_key, id_column, [text_column])
    overlap_dfs = []
    for block in map(_BenchmarkBlock, earlier_blocks):
        overlap_df = keyed_df.select(
            join_key, prevent_inlining(block.overlap(text_column, window)).alias("part")
        )
        overlap_dfs.append(materialize(overlap_df.where(F.size("part.spans") > 0)))
        block.items.destroy()
    parts_column = unique_column_name(f"parts_of_{output}", keyed_df)
    parts_df = (
        union_by_name(overlap_dfs)
        .groupBy(join_key)
        .agg(F.collect_list("part").alias(parts_column))
    )
    block_overlaps = F.array_append(F.coalesce(parts_column, F.array()), F.col(output))
    return (
        keyed_df.join(broadcast_if_small(parts_df), join_key, "left")
        .withColumn(output, _BenchmarkBlock(last_block).overlap(text_column, window))
        .withColumn(output, _merge_overlaps(block_overlaps))
        .drop(join_key, parts_column)
    )


def overlap_word_count(overlap: ColumnOrName) -> Column:
    """Count the words in a document that are covered by a matching window."""
    spans = as_column(overlap)["spans"]
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def is_contaminated(
    overlap: ColumnOrName, min_overlap_ratio: float = MIN_OVERLAP_RATIO
) -> Column:
    """Return whether the word overlap ratio is nonzero and at least ``min_overlap_ratio``."""
    overlap_count = overlap_word_count(overlap)
    return F.when(
        overlap_count > 0,
        overlap_count / as_column(overlap)["n_words"] >= min_overlap_ratio,
    ).otherwise(False)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_overlap_ratio: float = MIN_OVERLAP_RATIO,
    **options: str | int,
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged.

    ``options`` are passed to :func:`with_overlap`. Documents without words are kept, and an empty
    benchmark removes nothing.
    """
    overlap_column = unique_column_name("overlap", documents)
    overlap_df = with_overlap(documents, benchmark, output=overlap_column, **options)
    return overlap_df.where(~is_contaminated(overlap_column, min_overlap_ratio)).drop(
        overlap_column
    )


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find one occurrence of each item's longest exact match across all documents.

    Returns ``item_id``, ``words``, ``item_start``, ``doc_id`` and ``doc_start``. A match can be as
    short as one word. Items that share no word with any document are omitted.
    """
    texts_df = documents.select(
        F.col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = (
        f"item_id string, words long, item_start long, doc_id {id_type}, doc_start long"
    )
    match_struct = F.struct("words", "item_start", "doc_id", "doc_start")

    def select_longest_per_item(matches_df: DataFrame) -> DataFrame:
        longest_df = matches_df.groupBy("item_id").agg(
            F.max(match_struct).alias("match")
        )
        return longest_df.select("item_id", "match.*")

    match_dfs = []
    for block in map(_BenchmarkBlock, _blocks(benchmark, block_bytes)):
        find_matches = partial(
            _find_best_matches_per_shard, block.items, block.shard_bytes
        )
        match_dfs.append(
            materialize(
                select_longest_per_item(texts_df.mapInArrow(find_matches, schema))
            )
        )
        block.items.destroy()
    return select_longest_per_item(union_by_name(match_dfs))


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split items into one or more blocks, each over ``block_bytes`` by at most its last item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, utf8("text").alias("text"))
    items = items.withColumn(
        "size", F.octet_length("item_id") + F.octet_length("text") + 16
    )
    if (items.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return [items]
    assigned_df = with_running_total(items.distinct(), ["item_id", "text"], "size")
    assigned_df = assigned_df.withColumn(
        "block", F.floor(F.col("amount_before") / block_bytes)
    )
    block_ids = sorted(
        row.block for row in assigned_df.select("block").distinct().collect()
    )
    return [assigned_df.where(F.col("block") == block_id) for block_id in block_ids]


class _BenchmarkBlock:
    """A block of benchmark items, broadcast to all executors."""

    def __init__(self, rows: DataFrame) -> None:
        items = [(row.item_id, bytes(row.text)) for row in rows.collect()]
        self.items: Broadcast[BenchmarkItems] = (
            rows.sparkSession.sparkContext.broadcast(items)
        )
        # Make shards at least as large as the block so search cost does not exceed sort cost.
        self.shard_bytes = max(_MIN_SHARD_BYTES, sum(len(text) for _, text in items))

    def overlap(self, text: ColumnOrName, window: int) -> Column:
        items = self.items

        def find_overlaps(texts: list[bytes]) -> list[dict]:
            return _SuffixArrayShard(texts, items.value).overlaps(window)

        return map_text_chunks(text, find_overlaps, _OVERLAP_SCHEMA, self.shard_bytes)


class _SuffixArrayShard:
    """Suffix arrays for a document shard and a benchmark block, with a shared vocabulary."""

    def __init__(self, texts: list[bytes], items: BenchmarkItems) -> None:
        all_texts = [*texts, *(text for _, text in items)]
        tokens = tokenize([text.lower() for text in all_texts], _WORD_BYTES)
        self.documents = len(texts)
        self.lengths = tokens.per_text
        self.item_ids = [None] * len(texts) + [item_id for item_id, _ in items]

        # Terminate each text with a unique sentinel so matches cannot cross text boundaries.
        text_indices = np.arange(len(all_texts))
        symbols = np.insert(
            tokens.ids, np.cumsum(self.lengths), len(tokens.vocabulary) + text_indices
        )
        self.owner = np.repeat(text_indices, self.lengths + 1)
        self.text_starts = np.cumsum(self.lengths + 1) - self.lengths - 1

        suffix_array = SuffixArray.build(
            symbols, self.lengths[len(texts) :].max(initial=0)
        )
        self.training = suffix_array.where(self.owner < len(texts))
        self.tests = suffix_array.where(self.owner >= len(texts))

    def offset(self, positions: np.ndarray) -> np.ndarray:
        """Convert shard positions to offsets within their source texts."""
        return positions - self.text_starts[self.owner[positions]]

    def overlaps(self, window: int) -> list[dict]:
        """Return the overlap struct for each document."""
        results = [
            {"n_words": n_words, "spans": [], "item_ids": set(), "longest": None}
            for n_words in self.lengths[: self.documents]
        ]
        match_starts, widths = self._find_windows(
            window, [result["item_ids"] for result in results]
        )

        size = len(self.owner)
        coverage_deltas = np.bincount(match_starts, minlength=size) - np.bincount(
            match_starts + widths, minlength=size
        )
        spans = np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        ).reshape(-1, 2)
        for doc_index, (start, end) in zip(self.owner[spans[:, 0]], self.offset(spans)):
            results[doc_index]["spans"].append({"start": start, "end": end})

        max_lengths = self.tests.longest_matches(match_starts)[0]
        lengths = np.where(max_lengths >= window, max_lengths, widths)
        for best_index in _argmax_per_group(
            self.owner[match_starts], lengths, match_starts
        ):
            longest = {
                "words": lengths[best_index],
                "start": self.offset(match_starts[best_index]),
            }
            results[self.owner[match_starts[best_index]]]["longest"] = longest
        return [
            {**result, "item_ids": sorted(result["item_ids"])} for result in results
        ]

    def _find_windows(
        self, window: int, item_ids_by_doc: list[set]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each window match; update ``item_ids_by_doc`` in place."""
        queries = self.tests.starts
        widths = np.clip(self.lengths[self.owner[queries]], 1, window)
        has_match = self.training.longest_matches(queries)[0] >= widths
        queries = queries[has_match]
        widths = widths[has_match]

        # Duplicate windows share a suffix array interval, so group them to expand it only once.
        item_ids_by_interval = defaultdict(set)
        for item_index, *interval in zip(
            self.owner[queries], *self.training.occurrences(queries, widths), widths
        ):
            item_ids_by_interval[tuple(interval)].add(self.item_ids[item_index])
        matches = [np.empty((2, 0), np.int64)]
        for (low, high, width), item_ids in item_ids_by_interval.items():
            starts = self.training.starts[low:high]
            matches.append(np.stack([starts, np.full_like(starts, width)]))
            for doc_index in set(self.owner[starts].tolist()):
                item_ids_by_doc[doc_index] |= item_ids
        return tuple(np.concatenate(matches, axis=1))


def _find_best_matches_per_shard(
    items: Broadcast[BenchmarkItems],
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in chunk_texts(batch["text"], shard_bytes):
            shard = _SuffixArrayShard(texts, items.value)
            queries = shard.tests.starts
            lengths, match_starts = shard.training.longest_matches(queries)
            best_indices = _argmax_per_group(shard.owner[queries], lengths, queries)
            best_indices = best_indices[lengths[best_indices] > 0]
            item_ids = [
                shard.item_ids[item_index]
                for item_index in shard.owner[queries[best_indices]]
            ]
            yield pa.record_batch(
                {
                    "item_id": pa.array(item_ids, pa.string()),
                    "words": lengths[best_indices],
                    "item_start": shard.offset(queries[best_indices]),
                    "doc_id": batch["id"].take(
                        row_offset + shard.owner[match_starts[best_indices]]
                    ),
                    "doc_start": shard.offset(match_starts[best_indices]),
                }
            )
            row_offset += len(texts)


def _argmax_per_group(
    groups: np.ndarray, values: np.ndarray, tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the index of each group's maximum value, resolving ties by the largest tiebreaker."""
    order = np.lexsort((tiebreakers, values, groups))
    return order[np.diff(groups[order], append=-1) != 0]


def _merge_overlaps(block_overlaps: Column) -> Column:
    """Merge a document's per-block overlaps into a single overlap struct."""

    def merge_span(spans: Column, span: Column) -> Column:
        last_span = F.try_element_at(spans, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), extended_span
        )
        return F.when(span["start"] <= last_span["end"], merged_spans).otherwise(
            F.array_append(spans, span)
        )

    sorted_spans = F.array_sort(F.flatten(block_overlaps["spans"]))
    return F.struct(
        block_overlaps[0]["n_words"].alias("n_words"),
        F.aggregate(sorted_spans, F.array().cast(_SPANS_SCHEMA), merge_span).alias(
            "spans"
        ),
        F.array_sort(F.array_distinct(F.flatten(block_overlaps["item_ids"]))).alias(
            "item_ids"
        ),
        F.array_max(block_overlaps["longest"]).alias("longest"),
    )
