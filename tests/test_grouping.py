"""Grouping by ID or by entire row keeps task sizes bounded regardless of table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.operators.profiles import ProfileField, profile_fields, count_values
from tests.comparison import assert_rows

SMALL_TASK_SETTINGS = {"spark.millgauge.sliceRows": "100"}


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_profiling_high_cardinality_ids_keeps_partitions_bounded(session_with):
    id_expr = "if(id < 8000, string(id % 7000), NULL) AS event_id"
    tables = {
        "stops": session_with(SMALL_TASK_SETTINGS)
        .range(9_000)
        .selectExpr(id_expr, "id % 3 AS minutes")
    }
    fields = [ProfileField("stops", "event_id"), ProfileField("stops", "minutes")]
    counts = profile_fields(tables, fields, ["stops"]).select(
        "n_null", "n_distinct", "n_repeated"
    )
    assert_rows(counts, [(1_000, 7_000, 1_000), (0, 3, 3)])
    assert max_partition_rows(count_values(tables, fields, ["stops"])) < 1_500
