"""Small corpora and helpers for the LLM tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.jobs import load_reference_sql
from tests.builders import make_dataframe
from tests.comparison import SPARK_TYPES, assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Column names the operators use internally, plus some that are awkward to quote.
CONFLICTING_COLUMN_NAMES = """
    id key Size count label fingerprint component component_id digest part target taken overlap
    score host paths _key _KEY_ _salt _range _place _first_slot _overlap _host _paths _last a.b
""".split()


def prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, `num_words` words in total."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() for i in range(0, num_words, 9)
    ]
    return ". ".join(sentences) + "."


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(5)
    duplicate_row = (-5, prose(rng, 40), "web")
    return [
        (-1, None, "web"),
        (-2, "", None),
        (-3, " \t\n\x0b\x0c\r", "books"),
        (-4, prose(rng, 150_000), "books"),
        duplicate_row,
        duplicate_row,
        (-5, prose(rng, 30), None),
        (None, prose(rng, 20), "web"),
        (None, None, None),
        (-(2**63), "É é   \U0001f600 x\x00y \x1c\x85", "wiki"),
        (2**63 - 1, "One", "wiki"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    records = [row.asDict() for row in df.collect()]
    assert set(CONFLICTING_COLUMN_NAMES) <= set(df.columns)
    assert all(
        record.pop(name) == "extra"
        for record in records
        for name in CONFLICTING_COLUMN_NAMES
    )
    return [tuple(record.values()) for record in records]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_specification(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_reference_sql(job_name))
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(result_df, expected.fetchall())
