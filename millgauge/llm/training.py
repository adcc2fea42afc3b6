"""Size-limited samples of labelled documents for training the quality models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``is_good`` for up to ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values are skipped, and
    conflicting labels resolve to bad. ``draw`` is a hash of the ID. The lowest hashes are selected,
    so the sample is deterministic regardless of row order or partitioning.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_documents = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_documents.groupBy("draw", "is_good").agg(F.max("text").alias("text"))
