"""Handing texts to NumPy inside tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from civiclake.functions.columns import ColumnOrName, as_column

CHUNK_BYTES = 1 << 20


class Tokens(NamedTuple):
    """The tokens of several texts, end to end, as positions in their shared vocabulary."""

    ids: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray


def utf8(text: ColumnOrName) -> Column:
    """The UTF-8 bytes of a text. Null has none."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def word_count(text: ColumnOrName) -> Column:
    """The number of runs of characters other than ASCII white space. Null has none."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def map_text_chunks(
    text: ColumnOrName,
    compute: Callable[[list[bytes]], Sequence],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column of values that ``compute`` gives, one per text, for chunks of UTF-8 texts."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def by_chunk(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(compute(chunk), arrow_type)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(by_chunk, result_type)(utf8(text))


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Consecutive runs of whole texts. A run exceeds ``chunk_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    for first, count in zip(*np.unique(run, return_index=True, return_counts=True)[1:]):
        yield texts.slice(first, count).to_pylist()


def tokenize(texts: Sequence[bytes], byte_classes: bytes) -> Tokens:
    """Split texts into maximal runs of bytes of one class.

    ``byte_classes`` gives the class of each byte value. Class 0, which must hold the space,
    only separates.
    """
    data = b" ".join([b"", *texts, b""])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    changes = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    is_token = classes[changes[:-1]] != 0
    starts = changes[:-1][is_token]
    lengths = np.diff(changes)[is_token]

    offsets = np.concatenate([[0], np.cumsum(lengths)])
    token_bytes = np.frombuffer(data, np.uint8)[classes != 0]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_bytes)]
    tokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return Tokens(tokens.indices.to_numpy(), tokens.dictionary, per_text)
