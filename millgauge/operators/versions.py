"""Detect incoming record versions that supersede the existing ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.operators.grouping import aggregate_by_rare
from millgauge.operators.rows import union_by_name


def get_newer_versions(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest incoming row by ``order_by``, if newer than all its existing rows.

    The result has the key, the ``order_by`` columns, and ``replaced``: a struct of the latest
    existing row, or null for a new key. Both inputs may contain duplicate keys.
    """
    version = F.struct(*order_by)
    inputs = {"latest": incoming_df, "replaced": existing_df}
    combined_df = union_by_name(
        df.select(key, version.alias(name)) for name, df in inputs.items()
    )
    max_versions_df = aggregate_by_rare(
        combined_df, [key], *(F.max(name).alias(name) for name in inputs)
    )
    is_newer = F.isnull("replaced") | (F.col("latest") > F.col("replaced"))
    return max_versions_df.filter(is_newer).select(key, "latest.*", "replaced")
