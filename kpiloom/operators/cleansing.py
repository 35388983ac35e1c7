"""Cleansing of raw orders and lots: canonical sites, reasons for rejection, one row per order.

Both functions return every input row, with its canonical site and the reasons against it. What is
accepted is then reduced: orders to their current row, lots to different rows. ``source_rows`` keeps
count, so that accepted and quarantined rows always add up to the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import parse_time_lenient
from kpiloom.operators.quality import percent_out_of_range, validate_orders

REASON_NO_SITE = "site is null"
REASON_UNKNOWN_SITE = "site is not a known site"
REASON_MISSING_START = "start_date is missing"
REASON_BAD_START = "start_date is not a date"
REASON_PERCENT = "percent_complete is out of range 0-100"


def _with_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``canonical_site`` and, to ``reasons``, what is wrong with the site."""
    known = sites.withColumnRenamed("raw_site", "site")
    site = F.when(F.col("site").isNull(), REASON_NO_SITE).when(F.col("canonical_site").isNull(), REASON_UNKNOWN_SITE)
    return df.join(known, "site", "left").withColumn("reasons", F.array_compact(F.concat("reasons", F.array(site))))


def check_orders(orders: DataFrame, sites: DataFrame) -> DataFrame:
    """Order rows with ``canonical_site`` and all ``reasons`` to reject them; accepted rows have none.

    An order needs a number, a creation date, a known site, and no negative cost. ``sites`` maps each
    ``raw_site`` to its ``canonical_site``, null if it has none.
    """
    return _with_site(validate_orders(orders), sites).select(*orders.columns, "canonical_site", "reasons")


def check_lots(lots: DataFrame, sites: DataFrame) -> DataFrame:
    """Lot rows with ``canonical_site`` and all ``reasons`` to reject them; accepted rows have none.

    A lot needs a start date, a known site, and a progress of 0 to 100 if it has one.
    """
    start = F.col("start_date")
    missing = start.isNull() | (F.trim(start) == "")
    reasons = F.array_compact(F.array(
        F.when(missing, REASON_MISSING_START),
        F.when(~missing & parse_time_lenient("start_date").isNull(), REASON_BAD_START),
        F.when(percent_out_of_range(), REASON_PERCENT)))
    return _with_site(lots.withColumn("reasons", reasons), sites).select(*lots.columns, "canonical_site", "reasons")


def accepted(checked: DataFrame) -> DataFrame:
    """The rows without a reason against them, under their canonical site."""
    rows = checked.where(F.size("reasons") == 0).withColumn("site", F.col("canonical_site"))
    return rows.drop("canonical_site", "reasons")


def quarantined(checked: DataFrame) -> DataFrame:
    """The rejected rows as they came, with all reasons."""
    return checked.where(F.size("reasons") > 0).drop("canonical_site")


def current_rows(orders: DataFrame) -> DataFrame:
    """One row per order: the one extracted last, then the greatest by completion, creation, site and cost."""
    best = F.max(F.struct("extracted_at", "completed_at", "created_at", "site", "cost")).alias("best")
    rows = orders.groupBy("order_id").agg(best, F.count("*").alias("source_rows"))
    return rows.select("order_id", *[f"best.{c}" for c in ("site", "created_at", "completed_at", "cost", "extracted_at")], "source_rows")


def different_rows(lots: DataFrame) -> DataFrame:
    """Fully equal rows as one; different lots that share a number all stay."""
    return lots.groupBy(*lots.columns).agg(F.count("*").alias("source_rows"))
