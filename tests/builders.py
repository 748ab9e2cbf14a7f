"""Builders for small input rows and tables. All names, places and amounts in tests are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civiclake.session import MAX_ROWS_PER_TASK_SETTING
from civiclake.sources.inputs import SCHEMAS

LOADED_AT = datetime(2025, 12, 31)
SMALL_TASK_SETTINGS = {MAX_ROWS_PER_TASK_SETTING: "12"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def file_name(feed: str, day: int = 1) -> str:
    """Return the file name of a feed's midnight snapshot for ``day`` in January 2025."""
    return f"raw_data/{feed}/{feed}_202501{day:02d}_000000.json"


def request(request_id: str | None, day: int = 1, **overrides: object) -> dict:
    """Build a typed request row for the ``day`` snapshot. Unset columns are null."""
    defaults = {"source_file_name": file_name("requests", day), "loaded_at": LOADED_AT}
    return {"request_id": request_id, "status": "Open", **defaults, **overrides}


def parcel(parcel_id: str | None, day: int = 1, **overrides: object) -> dict:
    """Build a typed parcel row for the ``day`` snapshot. Unset columns are null."""
    defaults = {"source_file_name": file_name("parcels", day), "loaded_at": LOADED_AT}
    return {"parcel_id": parcel_id, **defaults, **overrides}


def make_document(
    feed: str, day: int, *attributes: Mapping | None, **overrides: object
) -> dict:
    """Build a raw row whose JSON document has one feature per attributes object."""
    text = json.dumps(
        {"features": [{"attributes": attrs} for attrs in attributes]}, indent=2
    )
    defaults = {
        "source_file_name": file_name(feed, day),
        "raw_data": text,
        "loaded_at": LOADED_AT,
    }
    return {**defaults, **overrides}


def response(response_id: int, body: str | None, **overrides: object) -> dict:
    """Build a successful requests feed response, fetched ``response_id`` seconds into 2025."""
    fetched_at = datetime(2025, 1, 1, 0, *divmod(response_id, 60))
    defaults = {"dataset": "requests", "status_code": 200, "fetched_at": fetched_at}
    return {"response_id": response_id, "body": body, **defaults, **overrides}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a Spark DDL string or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    names = [name for name, _ in fields]
    rows = [row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(rows, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a Spark DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)
