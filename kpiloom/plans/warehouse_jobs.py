"""Warehouse jobs beyond the KPI table: cleansed tables, publication history, runs between databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.sites import canonical_site_map
from kpiloom.operators import cleansing, history, kpi
from kpiloom.plans.report_jobs import WAREHOUSE_TABLE, ReportRun, fresh_output_dir, run_report
from kpiloom.schemas import SOURCE_TABLES
from kpiloom.sinks.table_set import TableSet
from kpiloom.sinks.targets import standard_targets
from kpiloom.sinks.writers import sink_table
from kpiloom.sources.tables import scan_table

# Session settings that name the databases of run_report_between: a database of the catalog or a JDBC URL.
SOURCE_SETTING = "spark.kpiloom.source.database"
WAREHOUSE_SETTING = "spark.kpiloom.warehouse.database"

# What the source tables are called in an operational database.
DATABASE_TABLES = {"site_orders": "orders", "production_lots": "production", "site_teams": "employees"}


def build_cleansed_warehouse(orders: DataFrame, lots: DataFrame, teams: DataFrame, store: TableSet) -> DataFrame:
    """Store cleansed orders and lots, what was rejected, and the monthly KPIs of the cleansed rows.

    The tables ``site_names``, ``orders``, ``lots``, ``quarantined_orders``, ``quarantined_lots`` and ``kpis``
    of ``store`` are switched together in the end. Before that, accepted and quarantined rows must add up to the
    input; if they don't, the run fails and all tables stay as they were. Returns the KPIs.
    """
    sites = store.write("site_names", canonical_site_map(orders.select("site").unionByName(lots.select("site")), teams))
    kept = {}
    for name, raw, checked, reduced in (
        ("orders", orders, cleansing.check_orders(orders, sites), cleansing.current_rows),
        ("lots", lots, cleansing.check_lots(lots, sites), cleansing.different_rows),
    ):
        kept[name] = store.write(name, reduced(cleansing.accepted(checked)))
        rejected = store.write(f"quarantined_{name}", cleansing.quarantined(checked)).count()
        accepted = kept[name].agg(F.coalesce(F.sum("source_rows"), F.lit(0))).first()[0]
        if accepted + rejected != raw.count():
            raise RuntimeError(f"{accepted} accepted and {rejected} quarantined {name} don't add up to the input")
    store.write("kpis", kpi.kpi_monthly(kept["orders"], kept["lots"], with_stamp=False))
    store.commit()
    return store.read("kpis")


def cleansed_warehouse_build_job(spark: SparkSession, base_dir: str, path: str = None) -> DataFrame:
    """Cleanse orders and lots into the tables at ``path`` (a new folder if None) and return their KPIs."""
    store = TableSet(spark, path or fresh_output_dir(spark, "cleansed"))
    return build_cleansed_warehouse(*(scan_table(spark, name, base_dir) for name in ("site_orders", "production_lots", "site_teams")), store)


def kpi_publication_history_job(spark: SparkSession, base_dir: str, table: str = "kpi_publications") -> DataFrame:
    """Store all versions of the KPI rows over their monthly publications, and return them."""
    versions = history.kpi_publications(scan_table(spark, "site_orders", base_dir), scan_table(spark, "production_lots", base_dir))
    return sink_table(versions, table)


def run_report_between(spark: SparkSession, out_dir: str, source: str = None, warehouse: str = None, **options) -> ReportRun:
    """Run the reporting job from the tables of one database into table ``kpis`` of another.

    Without ``source`` or ``warehouse`` the session settings ``spark.kpiloom.source.database`` and
    ``spark.kpiloom.warehouse.database`` name them. All source tables are looked up first, so a
    missing one fails the run before anything is written. ``options`` are those of ``run_report``.
    """
    source, warehouse = source or spark.conf.get(SOURCE_SETTING), warehouse or spark.conf.get(WAREHOUSE_SETTING)
    sources = {}
    for name, table in DATABASE_TABLES.items():
        place = {"url": source} if source.startswith("jdbc:") else {}
        sources[name] = scan_table(spark, table if place else f"{source}.{table}", schema=SOURCE_TABLES[name], **place)
    if warehouse.startswith("jdbc:"):
        targets = standard_targets(out_dir, WAREHOUSE_TABLE, url=warehouse)
    else:
        targets = standard_targets(out_dir, f"{warehouse}.{WAREHOUSE_TABLE}")
    return run_report(spark, None, out_dir, sources=sources, targets=targets, **options)
