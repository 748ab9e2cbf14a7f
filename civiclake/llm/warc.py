"""Read and write deduplicated WARC 1.1 archives, storing duplicate payloads as revisit records.

Only headers are shuffled by payload digest, and revisits are written from their headers alone.
Response payloads are written without a shuffle as long as the revisit keys fit in a Bloom filter.
Otherwise they are shuffled once, by row key.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column
from civiclake.llm.rows import with_row_key
from civiclake.llm.texts import map_text_chunks, utf8
from civiclake.operators.joins import broadcast_if_small, salted_join, anti_join
from civiclake.sources.files import Folder, resolve_task_file_system, whole_file
from civiclake.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_LINE_END = "\r\n"
_GZIP_LEVEL = 3
_BATCH_BYTES = 8 << 20
_HEADERS = pa.map_(pa.string(), pa.string())
_RECORD = pa.schema({"file": pa.string(), "headers": _HEADERS, "payload": pa.binary()})


class InvalidWarcError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def payload_digest(payload: ColumnOrName) -> Column:
    """Compute a payload's SHA-1 digest in uppercase base32, treating null as empty."""

    def compute_digests(payloads: list[bytes]) -> list[bytes]:
        return [
            base64.b32encode(hashlib.sha1(payload).digest()) for payload in payloads
        ]

    return map_text_chunks(payload, compute_digests, "string")


def write_deduplicated(
    pages: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> int:
    """Write one record per row to ``.warc.gz`` files in the new folder ``path``; return the count.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the row with the smallest id
    becomes a response and the others become revisits that refer to it. All headers are regenerated,
    so the output of :func:`resolve_revisits` can be rewritten to merge archives. The id is stored
    in the ``Page-ID`` header, and the date is ``captured_at``, defaulting to the current time.

    A null payload is treated as empty. A null id or URL omits its header, and null ids sort last.
    Control characters and spaces in a URL are percent-encoded. Duplicate rows each get a unique
    record id, and only one becomes the response. Empty input produces an empty folder.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    columns = F.col(id_column), _encode_uri(url_column), utf8(payload_column)
    captures = pages.select(*columns).toDF("page_id", "uri", "payload")
    captures = with_row_key(captures, "key", "page_id", ["uri", "payload"])
    metadata_cols = payload_digest("payload").alias("digest"), F.octet_length(
        "payload"
    ).alias("length")

    candidates = captures.where(F.octet_length("payload") >= min_payload_bytes)
    revisits = _find_revisits(
        materialize(candidates.select("key", "uri", *metadata_cols))
    )
    responses = anti_join(captures, revisits.select("key"))
    records = responses.select("key", "uri", *metadata_cols, "payload").unionByName(
        revisits, allowMissingColumns=True
    )

    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    folder.create()
    writer = partial(_write_archive, folder.qualified())
    counts = records.select(_serialize_record(warc_date).alias("record")).mapInArrow(
        writer, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files under ``path``, one row per record.

    The columns are ``file``, ``headers`` keyed by lowercase name, ``payload`` without its HTTP
    headers, and the main WARC headers, which are null if absent. Files are streamed, so they can
    be any size. A corrupt file fails the read with an error that names the file.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = "file string, headers map<string,string>, payload binary"
    headers = F.col("headers")
    return (
        files.select("path")
        .mapInArrow(_read_archives, schema)
        .withColumns(
            {
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "page_id": headers["page-id"],
                "url": headers["warc-target-uri"],
                "payload_digest": F.substring_index(
                    headers["warc-payload-digest"], ":", -1
                ),
            }
        )
    )


def resolve_revisits(
    records: DataFrame, content: ColumnOrName = "payload"
) -> DataFrame:
    """Join each revisit in the output of :func:`read_records` to its original response.

    Returns every response and revisit with ``page_id``, ``url``, ``record_type``,
    ``payload_digest``, ``refers_to`` (the response's ``page_id``, for revisits) and ``content``,
    an expression evaluated on the response record. Keep its values small unless payloads are needed.

    Revisits are matched on ``WARC-Refers-To``, or on payload digest if that header is absent. If
    several responses match, the one with the lexicographically smallest page id is used. If none
    match, ``refers_to`` and ``content`` are null.
    """
    is_response = F.col("record_type") == RESPONSE
    metadata_cols = "page_id", "url", "record_type", "payload_digest"
    join_key = F.coalesce(F.col("headers")["warc-refers-to"], "payload_digest")
    keyed_df = materialize(
        records.where(F.col("record_type").isin(RESPONSE, REVISIT)).select(
            *metadata_cols,
            F.when(is_response, F.col("record_id")).otherwise(join_key).alias("name"),
            F.when(is_response, as_column(content)).alias("content"),
        )
    )
    responses = keyed_df.where(is_response)
    revisits = keyed_df.where(~is_response).drop("content")
    originals = (
        responses.withColumn("name", F.explode(F.array("name", "payload_digest")))
        .join(
            broadcast_if_small(revisits.select("name").distinct()), "name", "left_semi"
        )
        .groupBy("name")
        .agg(
            F.min(F.struct(F.col("page_id").alias("refers_to"), "content")).alias(
                "original"
            )
        )
    )
    resolved_df = salted_join(revisits, originals, ["name"], ["page_id", "url"], "left")
    return resolved_df.select(*metadata_cols, "original.*").unionByName(
        responses.drop("name"), allowMissingColumns=True
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the headers of duplicate payloads, each with the key and URI of its ``original``."""
    sort_key = F.struct(F.col("key.id").isNull().alias("lacks_id"), "key", "uri")
    originals = (
        headers.groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    duplicates = salted_join(headers, originals.drop("copies"), ["digest"], ["key"])
    return materialize(duplicates.where(F.col("key") != F.col("original.key")))


def _serialize_record(warc_date: str) -> Column:
    """Serialize a row as a binary WARC record."""
    is_revisit = F.col("original").isNotNull()
    http_headers = F.format_string(_HTTP_HEAD, "length")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(F.col("key"), warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(F.col("original.key"), warc_date)
        ),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": _encode_uri(F.col("key.id").cast("string")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), http_headers)
    return F.concat(headers.cast("binary"), body, F.lit(2 * _LINE_END.encode()))


def _record_id(key: Column, warc_date: str) -> Column:
    """Build a name-based UUID, so ids are stable on retry and a revisit can derive its response's id."""
    hex_digest = F.md5(F.concat(F.to_json(key), "digest", F.lit(warc_date)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_uri(url: ColumnOrName) -> Column:
    """Percent-encode the characters that would break a header line."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def encode_character(character: Column) -> Column:
        escaped = F.concat(F.lit("%"), F.hex(character))
        return F.when(character.rlike(unsafe_pattern), escaped).otherwise(character)

    url = as_column(url)
    return F.when(~url.rlike(unsafe_pattern), url).otherwise(
        F.array_join(F.transform(F.split(url, ""), encode_character), "")
    )


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to one file, each as an independently readable gzip member."""
    records = (record.as_py() for batch in batches for record in batch[0])
    record = next(records, None)
    if record is None:
        return
    file_system, base_path = resolve_task_file_system(folder)
    path = f"{base_path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    count = 0
    with whole_file(file_system, path) as stream:
        while record is not None:
            stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
            record, count = next(records, None), count + 1
    yield pa.record_batch({"records": [count]})


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        file_system, path = resolve_task_file_system(uri)
        try:
            with file_system.open_input_stream(path) as stream:
                for headers, payload in _parse_records(
                    io.BufferedReader(stream, 1 << 20)
                ):
                    rows.append({"file": uri, "headers": headers, "payload": payload})
                    buffered_bytes += len(payload) + 64 * len(headers)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, buffered_bytes = [], 0
        except (OSError, ValueError) as error:
            raise InvalidWarcError(f"Cannot read {uri}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _parse_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip(_LINE_END):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip(" \t")
        length = int(headers.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("a record is cut off")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(2 * _LINE_END.encode())[2] if is_http else block
