"""Spark session config overrides for tests."""

# Force small tables through the large-data code paths, and use a time zone far from UTC.
LARGE_DATA_SETTINGS = {
    "spark.millgauge.localSolveEntries": "0",
    "spark.millgauge.sliceRows": "4",
    "spark.millgauge.streamBroadcastBytes": "0",
    "spark.millgauge.streamSalts": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
