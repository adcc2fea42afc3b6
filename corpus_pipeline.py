"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the session, the previous stage's output, and the corpus directory, which also
contains the quality labels and the benchmark. Every stage except the last preserves its input
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.llm import bpe
from millgauge.llm.decontamination import drop_contaminated
from millgauge.llm.line_quality import drop_low_quality
from millgauge.llm.near_duplicates import drop_near_duplicates
from millgauge.llm.queries import fit_corpus_line_model, read_corpus_table
from millgauge.llm.repeated_passages import deduplicate_passages
from millgauge.sources.folders import materialized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, fit_corpus_line_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars`` if present."""
    deduplicated = deduplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and whether decoding restores its text."""
    codec = bpe.BytePairCodec.from_file()
    encoded = bpe.round_trip(docs.select("doc_id", "text"), codec)
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents.

    Each stage's output is materialized as Parquet and cleaned up once the next stage finishes.
    """

    @materialized
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_corpus_table(spark, sf_dir, "documents"), STAGES)
