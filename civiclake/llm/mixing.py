"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative token count of its queue, including that document, divided by the source's target.
Sorting all queues by finish time interleaves them so that every prefix of the stream has the
target mix, and the stream is truncated at the token budget (Demers, Keshav and Shenker, "Analysis
and simulation of a fair queueing algorithm", SIGCOMM 1989).

Only ids and sizes are sorted, and a source can span several range partitions, so a large source
does not cause skew. The per-source table also stays distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column, unique_column_name
from civiclake.llm.rows import with_row_key, with_running_total
from civiclake.llm.texts import word_count
from civiclake.operators.joins import broadcast_if_small, lookup_join
from civiclake.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a stream of documents; see :func:`mix_sources`."""

    _documents: DataFrame
    _key: str
    _source: Column
    _turns: Callable[[Column], Column]
    _sizes: DataFrame
    _sources: DataFrame
    _picks: DataFrame

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once for every time it is sampled.

        The stream takes a prefix of every queue, so one cutoff per source determines the result.
        The rows are not shuffled as long as there are few sources.
        """
        source_col, cutoff_col = (
            unique_column_name(name, self._documents) for name in ("source", "last")
        )
        df = self._documents.withColumn(source_col, self._source)
        df = lookup_join(
            df,
            self._last_turns().toDF(source_col, cutoff_col),
            [source_col],
            [self._key],
        )
        sampled_df = df.withColumn(
            cutoff_col, F.explode(self._taken_turns(self._key, cutoff_col))
        )
        return sampled_df.drop(source_col, cutoff_col, self._key)

    def stream(self) -> DataFrame:
        """Return :meth:`documents` with ``epoch`` and a contiguous ``position``, both 0-based."""
        positions_df = self._picks.select("turn.key", "turn.epoch", "rows_before")
        positions_df = broadcast_if_small(
            positions_df.toDF(self._key, "epoch", "position")
        )
        return (
            self._documents.drop("epoch", "position")
            .join(positions_df, self._key)
            .drop(self._key)
        )

    def usage(self) -> DataFrame:
        """Return the token usage of each input row.

        The columns are ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
        """
        sources_df = self._sources.join(self._last_turns(), "source", "left")
        return lookup_join(self._sizes, sources_df, ["source"], ["key"]).select(
            "key.id",
            F.col("source.name").alias("source"),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(self._taken_turns("key", "last"))).alias("taken"),
        )

    def _last_turns(self) -> DataFrame:
        return self._picks.groupBy("source").agg(F.max("turn").alias("last"))

    def _taken_turns(self, key: str, cutoff_col: str) -> Column:
        return F.filter(
            self._turns(F.col(key)), lambda sort_key: sort_key <= F.col(cutoff_col)
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: ColumnOrName | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> Mix:
    """Plan a stream of whole documents with a budget of ``budget_share`` times the total tokens.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a
    sequence assigned cyclically to the sources in code-point order. The budget is allocated by
    weight. No source is read more than ``max_epochs`` times, and any shortfall is redistributed to
    the others by weight. ``size`` is a row's token count and defaults to its text's word count.

    Null is treated as a separate source that sorts last, and a null size counts as 0. A source with
    no weight or no tokens contributes nothing. Rows with null or duplicate ids are treated as
    ordinary documents. Ties in finish time are broken by source, then by queue position, so the
    result is deterministic. Empty input produces an empty stream.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget of at least 0, and at least one epoch"
        )

    key = unique_column_name("key", documents)
    keyed_df = with_row_key(documents, key, id_column, [source_column, text_column])
    source_name = F.col(source_column).cast("string")
    source_key = F.struct(
        source_name.isNull().alias("is_null"), source_name.alias("name")
    )
    token_count = (
        word_count(text_column) if size is None else as_column(size).cast("long")
    )
    sizes_df = materialize(
        keyed_df.select(
            F.col(key).alias("key"),
            source_key.alias("source"),
            F.greatest(token_count, F.lit(0)).alias("size"),
        )
    )

    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = with_running_total(totals_df, ["source"], "source_size").select(
        "source",
        "source_size",
        _source_weight(weights, F.col("source.name"), F.col("rows_before")).alias(
            "weight"
        ),
        (F.col("amount_before") * max_epochs).alias("queue_start"),
    )
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    sources_df = sources_df.withColumn(
        "target", _target_tokens(sources_df, budget, max_epochs)
    )

    build_sort_keys = partial(_turns, max_epochs=max_epochs, seed=seed)
    queued_df = sizes_df.select(
        "source", "size", F.explode(build_sort_keys(F.col("key"))).alias("turn")
    )
    finish_times_df = materialize(_compute_virtual_finish_times(queued_df, sources_df))
    interleaved_df = with_running_total(finish_times_df, ["finish", "place"], "size")
    sampled_df = interleaved_df.where(F.col("amount_before") + F.col("size") <= budget)
    return Mix(
        keyed_df, key, source_key, build_sort_keys, sizes_df, sources_df, sampled_df
    )


def _source_weight(weights: Weights, source_name: Column, rank: Column) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(source_name.eqNullSafe(source), float(w))
            for source, w in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        (rank % len(weights)).cast("int")
    ]


def _target_tokens(sources_df: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's token target by water-filling.

    The tokens per unit of weight are increased until no further sources are exhausted.
    """
    weight = F.col("weight")
    capacity = (F.col("source_size") * max_epochs).cast("double")
    weighted_df = sources_df.where(weight > 0)
    rate, prev_exhausted_count = 0.0, -1
    while True:
        is_exhausted = weight * rate > capacity
        exhausted_count, exhausted_tokens, remaining_weight = weighted_df.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if exhausted_count == prev_exhausted_count or remaining_weight is None:
            return F.least(weight * rate, capacity)
        rate = max(rate, (budget - (exhausted_tokens or 0)) / remaining_weight)
        prev_exhausted_count = exhausted_count


def _turns(key: Column, max_epochs: int, seed: int) -> Column:
    """Return one sort key struct per epoch, which orders a row within its source's queue."""

    def build_sort_key(epoch: Column) -> Column:
        shuffle_hash = F.xxhash64(F.lit(seed), epoch, key["id"], key["content"])
        return F.struct(
            epoch.alias("epoch"), shuffle_hash.alias("draw"), key.alias("key")
        )

    return F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), build_sort_key)


def _compute_virtual_finish_times(
    queued_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    cumulative_df = with_running_total(queued_df, ["source", "turn"], "size")
    cumulative_tokens = F.col("amount_before") + F.col("size") - F.col("queue_start")
    active_df = sources_df.where(F.col("target") > 0).select(
        "source", "queue_start", "target"
    )
    return lookup_join(cumulative_df, active_df, ["source"], ["rows_before"]).select(
        "source",
        "turn",
        "size",
        (cumulative_tokens / F.col("target")).alias("finish"),
        F.col("rows_before").alias("place"),
    )
