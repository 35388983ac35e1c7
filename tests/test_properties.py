"""Property checks: the KPI table equals a plain-Python computation for random dirty rows,
whatever the row order and partition count."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiloom.operators import kpi
from kpiloom.schemas import PRODUCTION_LOTS, SITE_ORDERS

T0 = dt.datetime(2025, 1, 1)
SITES = st.sampled_from(["A", "a", " A", "B", "", None])
DAY = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2024, 12, 31))
TIME = st.sampled_from(["", " 00:00:00", " 23:59:59", " 12:30:00"])


def _text(d, t):
    return None if d is None else d.isoformat() + t


created = st.one_of(st.none(), st.just(""), st.builds(_text, DAY, TIME))
completed = st.one_of(st.none(), st.sampled_from(["", "TBD", "2024-13-05", "31.02.2024"]), st.builds(_text, DAY, TIME))
cents = st.one_of(st.none(), st.just(float("nan")), st.integers(-10**7, 10**9).map(lambda c: c / 100))
order_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 20)), SITES, created, completed, cents), max_size=40)
lot_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 20)), SITES, created,
                              st.one_of(st.none(), st.integers(-5, 300)), st.one_of(st.none(), st.integers(0, 9))),
                    max_size=30)


def _parse(text):
    if text is None or text == "":
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def _round(x, k):
    v = x * 10 ** k
    r = math.floor(v + 0.5)
    if r - v == 0.5 and r % 2 == 1:
        r -= 1
    return r / 10 ** k


def _expected(orders, lots):
    o = defaultdict(lambda: [0, 0, [], 0])
    for oid, site, c, d, cost in orders:
        if site is None:
            continue
        ct, dt_ = _parse(c), _parse(d)
        key = (site, ct.strftime("%Y-%m") if ct else "NaT")
        g = o[key]
        g[0] += oid is not None
        if dt_ is not None:
            g[1] += 1
            if ct is not None:
                g[2].append(math.floor((dt_ - ct).total_seconds() / 86400))
        if cost is not None and not math.isnan(cost):
            g[3] += round(cost * 100)
    p = defaultdict(lambda: [[], 0, 0])
    for pid, site, s, pct, defects in lots:
        if site is None:
            continue
        st_ = _parse(s)
        g = p[(site, st_.strftime("%Y-%m") if st_ else "NaT")]
        if pct is not None:
            g[0].append(pct)
        g[1] += defects or 0
        g[2] += pid is not None
    out = {}
    for key in set(o) | set(p):
        n, done, leads, cost = o[key] if key in o else (0, 0, [], 0)
        pcts, defects, lots_n = p[key] if key in p else ([], 0, 0)
        out[key] = (n, done, _round(sum(leads) / len(leads), 2) if leads else 0.0, cost / 100,
                    _round(sum(pcts) / len(pcts), 2) if pcts else 0.0, defects, lots_n,
                    _round(done / n, 3) if n else 0.0)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=order_rows, lots=lot_rows, parts=st.integers(1, 5), reverse=st.booleans())
def test_kpis_equal_plain_python(spark, orders, lots, parts, reverse):
    # random rows made up for the test; created texts are always valid or blank
    ordered = list(reversed(orders)) if reverse else orders
    odf = spark.createDataFrame([r + (T0,) for r in ordered], SITE_ORDERS).repartition(parts)
    ldf = spark.createDataFrame([r + (T0,) for r in lots], PRODUCTION_LOTS).repartition(parts)
    got = {(r.site, r.year_month): (r.orders_count, r.completed_count, r.avg_lead_days, r.cost_total,
                                    r.avg_percent_complete, r.defects_total, r.production_count, r.completion_rate)
           for r in kpi.kpi_monthly(odf, ldf).collect()}
    assert got == _expected(orders, lots)
