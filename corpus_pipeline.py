"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's full output and preserves its columns, including any extra
ones. The final stage adds ``shard`` and ``slot``. Null text is treated as empty, documents with
null or duplicate ids are processed normally, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import jobs
from civiclake.llm.decontamination import remove_contaminated
from civiclake.llm.simhash import remove_near_duplicates
from civiclake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    All documents are kept if there are no negative labels.
    """
    labels = jobs.read_corpus_table(spark, sf_dir, "labels")
    return jobs.train_production_quality_model(docs, labels).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return jobs.build_production_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a byte-balanced ``shard`` and a ``slot`` in it, overwriting those columns."""
    return jobs.build_production_shards(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
