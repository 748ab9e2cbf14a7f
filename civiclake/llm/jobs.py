"""Jobs that run the corpus operators with production parameters on a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import decontamination, sharding, simhash, warc
from civiclake.llm.chat_layouts import collect_turns
from civiclake.llm.chat_template import ChatTemplate
from civiclake.llm.html_extraction import with_main_text
from civiclake.llm.mixing import Mix, mix_sources
from civiclake.llm.quality import MIN_SCORE, QualityModel, train_quality_model
from civiclake.llm.quartile_digest import quartile_digest
from civiclake.llm.secret_scan import PATTERN_KINDS, find_secrets
from civiclake.llm.texts import utf8
from civiclake.sources.scratch import scratch_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_reference_sql(job: str) -> str:
    """Load the DuckDB query over the corpus tables that returns the same rows as ``job``."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text(
        encoding="utf-8"
    )


def build_production_shards(documents: DataFrame) -> DataFrame:
    """Split documents into 40 shards of equal byte size, ordered by text hash."""
    text_hash = F.xxhash64(utf8("text"))
    id_hash = F.xxhash64("doc_id")
    return sharding.shard(
        documents, SHARDS, text_hash, _stored_bytes(), tie_break=id_hash
    )


def build_production_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, cycling source weights 5, 2, 1, for up to two epochs."""
    return mix_sources(documents, SOURCE_WEIGHTS, TOKEN_BUDGET_RATIO, MAX_EPOCHS)


def train_production_quality_model(
    documents: DataFrame, labels: DataFrame
) -> QualityModel:
    """Train the quality model, holding out a deterministic 25% of the labels for evaluation."""
    return train_quality_model(documents, labels.where(~_is_held_out()))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and post-sharding text checksum."""
    return build_production_shards(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        _stored_bytes().alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute benchmark overlap metrics and a contamination flag for each document."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.with_overlap(documents, benchmark).select(
        "doc_id",
        "overlap.n_words",
        decontamination.overlap_word_count("overlap").alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("overlap").alias("contaminated"),
        F.col("overlap.longest.words").alias("longest_match_words"),
        F.col("overlap.longest.start").alias("longest_match_start"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality and flag the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_production_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target."""
    usage = build_production_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()
    return usage.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as deduplicated WARC files, then read them back and return record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_dir = output_dir or scratch_path(spark, "warc")
    warc.write_deduplicated(pages, warc_dir)
    resolved = warc.resolve_revisits(
        warc.read_records(spark, warc_dir), F.octet_length("payload")
    )
    id_type = pages.schema["page_id"].dataType
    return resolved.select(
        F.col("page_id").cast(id_type),
        F.col("content").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with per-pattern and confirmed finding counts."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = documents.select("doc_id", find_secrets("text").alias("found"))
    pattern_findings = F.filter("found", lambda f: ~f["confirmed"])

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        (F.size("found") - F.size(pattern_findings)).cast("long").alias("n_confirmed"),
    )


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quartile digest, a fuzzy hash that changes little under edits."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", quartile_digest("text").alias("digest"))


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as loss-masked training text, splitting long ones by part and piece."""
    chats = collect_turns(read_corpus_table(spark, data_dir, "conversations"))
    return ChatTemplate().with_training_text(chats)


def _stored_bytes() -> Column:
    return F.octet_length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES


def _is_held_out() -> Column:
    return F.crc32(utf8("doc_id")) % 4 == 2
