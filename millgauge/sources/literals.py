"""Small DataFrames built from literal values, such as the list of data tests."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.sources.schemas import Columns, to_ddl


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Embed ``rows`` as a plan literal. Unlike ``createDataFrame``, this needs no Python worker."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
