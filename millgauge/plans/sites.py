"""Consolidated star schema for the main plant and all remote sites, with ids scoped per site.

All sites go through the same joins and aggregations, with the site as a leading key, so the number
of Spark jobs does not grow with the number of sites.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import ratio_sort_key, total
from millgauge.functions.measures import mean_measures, points
from millgauge.jobs import job
from millgauge.operators.ordering import Ordering
from millgauge.operators.rows import union_by_name
from millgauge.plans.marts import MART_SPECS
from millgauge.plans.raw import parse_export_files, parse_valid_records
from millgauge.quality.data_tests import run_tests
from millgauge.session import run_concurrently
from millgauge.sources.folders import materialize
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import SOURCE_COLUMNS
from millgauge.sources.warehouse import AUDIT, MARTS, RAW, Warehouse

# Null-safe join key. The main plant's site is null, which would never match in an equi-join.
_SITE_KEY = "site_key"

# Lookup tables in which a site may have duplicate ids, so they are deduplicated before joins.
_LOOKUP_TABLES = ("machines", "shifts", "downtime_reasons")


def _encode_site_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(f"nvl('+' || site, '') AS {_SITE_KEY}", "* EXCEPT (site)")


def _decode_site_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"substr(nullif({_SITE_KEY}, ''), 2) AS site", f"* EXCEPT ({_SITE_KEY})"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate on site and id (the first two columns), taking the max of each other column."""
    max_exprs = (F.max(name).alias(name) for name in df.columns[2:])
    return df.groupBy(*df.columns[:2]).agg(*max_exprs)


def load_site_sources(warehouse: Warehouse, plant: Plant) -> dict[str, DataFrame]:
    """Write deliveries to raw ``site_TABLE`` tables; return them unioned with the main plant's."""
    main_tables = plant.tables()
    files = plant.export_files

    def load_table(table: str) -> DataFrame:
        df = parse_valid_records(parse_export_files(files, table), table)
        df = df.selectExpr("folder AS site", *SOURCE_COLUMNS[table])
        return union_by_name(
            [warehouse.store(RAW, f"site_{table}", df), main_tables[table]]
        )

    return dict(
        zip(
            main_tables,
            run_concurrently(
                plant.spark, [partial(load_table, table) for table in main_tables]
            ),
            strict=True,
        )
    )


def build_site_marts(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build each mart for all sites and store it as ``site_MART``. Ids never match across sites."""
    keyed_sources = {table: _encode_site_key(df) for table, df in sources.items()}
    lookups = keyed_sources | {
        table: _deduplicate_by_id(keyed_sources[table]) for table in _LOOKUP_TABLES
    }

    def build_site_mart(name: str) -> DataFrame:
        spec = MART_SPECS[name]
        df = spec.make(
            keyed_sources[spec.source], *map(lookups.get, spec.lookups), _SITE_KEY
        )
        return warehouse.store(MARTS, f"site_{name}", _decode_site_key(df))

    marts = run_concurrently(
        warehouse.spark, [partial(build_site_mart, name) for name in MART_SPECS]
    )
    return dict(zip(MART_SPECS, marts, strict=True))


def _rank_sites(marts: Mapping[str, DataFrame], test_results: DataFrame) -> DataFrame:
    metric_inputs = [
        marts["fct_production"].withColumn("is_run", F.lit(True)),
        marts["fct_downtime"].selectExpr("site", "true AS is_stop"),
        test_results.select("site", "passed"),
    ]
    metrics = materialize(
        union_by_name(metric_inputs)
        .groupBy("site")
        .agg(
            F.count("is_run").alias("n_runs"),
            F.count("is_stop").alias("n_stops"),
            *(
                total(name).alias(name)
                for name in ("good_count", "unplanned_downtime_min")
            ),
            *mean_measures(),
            F.count_if(~F.col("passed")).alias("n_failed_tests"),
            (F.count("oee") > 0).alias("is_scored"),
            ratio_sort_key(-F.sum(points("oee")), F.count("oee")).alias("shortfall"),
        )
    )
    ranked = Ordering.of(metrics, ["is_scored"], ["shortfall"]).with_rank(
        metrics, "oee_rank"
    )
    ranked = ranked.withColumn("oee_rank", F.expr("if(is_scored, oee_rank, NULL)"))
    return ranked.drop("is_scored", "shortfall")


@job
def site_consolidation(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and test one star schema for the main plant and all sites, and rank the sites by OEE.

    Each folder in ``export_files`` is a site, and the main plant's ``site`` is null. If a site has
    duplicate machines, shifts or reasons, lookups use the maximum value to avoid join fan-out.
    Sites that fail tests are still included; see the audit table ``site_test_results`` for details.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    plant = Plant(spark, source)
    marts = build_site_marts(warehouse, load_site_sources(warehouse, plant))
    main_plant = create_literal_df(spark, {"site": "string"}, [(None,)])
    sites = _encode_site_key(
        plant.export_files.selectExpr("folder AS site").distinct().union(main_plant)
    )
    test_results = run_tests(
        {name: _encode_site_key(df) for name, df in marts.items()}, scopes=sites
    )
    return _rank_sites(
        marts,
        warehouse.store(AUDIT, "site_test_results", _decode_site_key(test_results)),
    )
