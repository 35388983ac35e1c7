"""kpiloom: monthly operational KPI reporting on Spark.

The library reads raw order, production-lot, staff and supplier data, checks it against
data-quality rules, computes monthly KPIs per site and publishes them to tables, files and
chart-ready series. Every piece is a DataFrame -> DataFrame (or Column -> Column) function
so it composes with ``df.transform`` and runs as one lazy Spark plan.

Subpackages:

* ``kpiloom.functions``  -- column expressions: date parsing, rounding, ratios, site keys.
* ``kpiloom.operators``  -- relational building blocks, KPI aggregates, quality rules,
  report datasets, history (latest state / versions / upserts) and analytics.
* ``kpiloom.sources``    -- readers: Parquet tables with declared schemas, CSV, workbooks,
  optional sources that degrade to empty tables.
* ``kpiloom.sinks``      -- writers: warehouse table, CSV, Parquet, one workbook per key,
  and ``publish`` which sends one result to several targets.
* ``kpiloom.plans``      -- complete jobs over a folder of source tables.
* ``kpiloom.streaming``  -- Structured Streaming versions of the KPI and quality jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
