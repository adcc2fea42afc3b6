"""Incremental updates of the production fact table from new exports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.calendar import EPOCH, epoch_micros, exported_between
from millgauge.jobs import job
from millgauge.operators.joins import materialize_distinct_keys
from millgauge.operators.rows import union_by_name
from millgauge.operators.stops import DOWNTIME_COLUMNS, aggregate_run_downtime
from millgauge.plans.marts import MART_COLUMNS, build_production_fact
from millgauge.sources.batch_table import BatchTable
from millgauge.sources.folders import materialize
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import RUN_COLUMNS, Columns
from millgauge.sources.warehouse import HISTORY, Warehouse

# The initial load covers exports before the first cutoff; each update advances to the next.
UPDATE_CUTOFFS = (datetime(2024, 6, 1, tzinfo=UTC), datetime(2024, 6, 16, tzinfo=UTC))

_UPDATE_COLUMNS = {"since_micros": "bigint", "until_micros": "bigint"}


class IncrementalFact:
    """An incrementally maintained ``fct_production`` over the runs and stops exported so far.

    An update first records the export time range it covers, which never extends past the data.
    More rows may still arrive with the range's last timestamp, so it also snapshots the rows
    currently at that boundary. It then appends the range's downtime minutes per run to a ledger,
    which also retains them for runs that have not arrived yet, and finally writes the new and
    restated fact rows. All writes are keyed by batch id and idempotent, so an interrupted update
    can be safely retried.

    A change to a machine's cycle time or a reason's category affects only rows that are restated
    afterwards; applying it to all rows requires a full rebuild.
    """

    def __init__(self, warehouse: Warehouse, plant: Plant):
        def open_table(name: str, columns: Columns, **table_options) -> BatchTable:
            return BatchTable(
                warehouse.spark,
                warehouse.folder(HISTORY, name),
                columns,
                **table_options
            )

        runs = plant.run_exports
        stops = plant.stop_exports
        self._plant = plant
        self._exports = union_by_name([runs.withColumn("is_run", F.lit(True)), stops])
        ledger_columns = {"run_id": "string"} | dict.fromkeys(
            DOWNTIME_COLUMNS, "bigint"
        )
        fact_columns = MART_COLUMNS["fct_production"]
        self.fact = open_table(
            "fct_production", fact_columns, key=["run_id"], has_crowded_keys=True
        )
        self._ledger = open_table(
            "fct_production_stop_minutes", ledger_columns, order="run_id"
        )
        self._updates = open_table("fct_production_updates", _UPDATE_COLUMNS)
        self._edges = open_table(
            "fct_production_last_exports", dict(self._exports.dtypes)
        )

    def applied_until(self) -> datetime | None:
        """Return the exclusive high-water mark of applied exports; None before the initial load."""
        last_batch_id = self.fact.last_batch()
        return (
            None
            if last_batch_id is None
            else EPOCH + self._period(last_batch_id)[1] * datetime.resolution
        )

    def update(self, until: datetime | None = None) -> None:
        """Apply the exports that arrived before ``until``, or all available exports if it is None.

        Export timestamps must be non-decreasing: a new row older than an applied row is missed.
        """
        last_batch_id = self._updates.last_batch()
        since = None
        if last_batch_id is not None:
            last_start, since = self._period(last_batch_id)
            if not self.fact.has_batch(last_batch_id):
                self._apply(last_batch_id, last_start, since)

        recent_exports = self._exports.filter(
            exported_between(None if since is None else since - 1, None)
        )
        end, n_recent = recent_exports.agg(
            F.unix_micros(F.max("exported_at")) + 1, F.count("*")
        ).first()
        if end is None or (
            last_batch_id is not None
            and n_recent == self._edges.changes(last_batch_id).count()
        ):
            return
        end = end if until is None else min(end, epoch_micros(until))
        if since is None or since <= end:
            batch_id = 0 if last_batch_id is None else last_batch_id + 1
            update_record = create_literal_df(
                self._plant.spark, _UPDATE_COLUMNS, [(since, end)]
            )
            self._updates.commit(batch_id, update_record)
            self._apply(batch_id, since, end)

    def _period(self, batch_id: int) -> tuple[int | None, int]:
        return tuple(self._updates.changes(batch_id).first())

    def _arrivals(self, batch_id: int, since: int | None, until: int) -> DataFrame:
        """Return the exports to apply in a batch. The result is stable across retries."""

        def filter_exports(start: int | None, end: int) -> DataFrame:
            return self._exports.filter(exported_between(start, end))

        self._edges.commit(batch_id, filter_exports(until - 1, until))
        boundary_rows = self._edges.changes(batch_id)
        if since is not None:
            boundary_candidates = union_by_name(
                [filter_exports(since - 1, min(since, until - 1)), boundary_rows]
            )
            boundary_rows = materialize(
                boundary_candidates.exceptAll(self._edges.changes(batch_id - 1))
            )
        return union_by_name([filter_exports(since, until - 1), boundary_rows])

    def _apply(self, batch_id: int, since: int | None, until: int) -> None:
        incoming = self._arrivals(batch_id, since, until)
        runs = incoming.filter("is_run")
        stops = incoming.filter("is_run IS NULL")
        self._ledger.commit(
            batch_id, aggregate_run_downtime(stops, self._plant.reasons)
        )
        if since is None:
            run_downtime = self._ledger.read()
        else:
            affected_keys = materialize_distinct_keys(incoming, "run_id")
            read_filters = {
                "keys_of": affected_keys,
                "where": self.fact.near(affected_keys),
            }
            runs = materialize(
                union_by_name([runs, self.fact.read(**read_filters)]).select(
                    *RUN_COLUMNS
                )
            )
            downtime_sums = [F.sum(name).alias(name) for name in DOWNTIME_COLUMNS]
            run_downtime = (
                self._ledger.read(**read_filters).groupBy("run_id").agg(*downtime_sums)
            )
        fact = build_production_fact(
            runs.select(*RUN_COLUMNS), self._plant.machines, run_downtime
        )
        self.fact.commit(batch_id, fact)


@job
def fct_production_incremental(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cuts: Sequence[datetime] = UPDATE_CUTOFFS,
) -> DataFrame:
    """Update the production fact incrementally, restating old runs when their stops arrive late.

    With a persistent ``warehouse``, each call applies only the exports added since the last call.
    """
    incremental_fact = IncrementalFact(
        warehouse or Warehouse.scratch(spark), Plant(spark, source)
    )
    for until in (*cuts, None):
        incremental_fact.update(until)
    fact = incremental_fact.fact.read()
    return fact.select(
        "run_id", "production_date", "machine_id", *DOWNTIME_COLUMNS, "oee"
    )
