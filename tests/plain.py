"""Plain Python versions of the rules on dates, sites and current rows, for comparison with the jobs."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict


def rows(spark, base, name):
    return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]


def parsed(text):
    """Date and time of an ISO text, or None."""
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def match_key(site):
    return unicodedata.normalize("NFC", site).strip().casefold()


def number(value):
    """None for a missing number or NaN."""
    return None if value is None or value != value else value


def _rank(value):
    return (value is not None, value.encode() if isinstance(value, str) else value if value is not None else 0)


def current(orders):
    """One row per order number: the greatest by extraction, completion, creation, site and cost."""
    best = {}
    for row in orders:
        row = row | {"cost": number(row["cost"])}
        key = (row["extracted_at"], *(_rank(row[c]) for c in ("completed_at", "created_at", "site", "cost")))
        if row["order_id"] is not None and (row["order_id"] not in best or key > best[row["order_id"]][0]):
            best[row["order_id"]] = key, row
    return [row for _, row in best.values()]


def groups(items, key):
    found = defaultdict(list)
    for item in items:
        found[key(item)].append(item)
    return found
