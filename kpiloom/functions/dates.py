"""Date handling for text dates as the operational system writes them.

Accepted layouts are ISO dates ``YYYY-MM-DD`` (read as midnight) and date-times
``YYYY-MM-DD HH:MM:SS``. Everything works on ``timestamp_ntz`` values so no result depends on
the session time zone, and every expression stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two text layouts that count as a date: ISO date, optionally followed by a time of day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

NAT_LABEL = "NaT"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _name(col):
    """SQL reference of a column given by name, or None for a Column expression."""
    return "`" + col.replace("`", "``") + "`" if isinstance(col, str) else None


def _iso_layout_sql(c: str) -> str:
    n = f"length({c})"
    date_part = (f"substring({c}, 5, 1) = '-' AND substring({c}, 8, 1) = '-' "
                 f"AND substring({c}, 1, 1) BETWEEN '0' AND '9' AND substring({c}, {n}, 1) BETWEEN '0' AND '9'")
    time_part = f"substring({c}, 11, 1) = ' ' AND substring({c}, 14, 1) = ':' AND substring({c}, 17, 1) = ':'"
    return f"(({n} = 10 OR ({n} = 19 AND {time_part})) AND {date_part})"


def iso_layout(col) -> Column:
    """True when text has the ISO date or date-time layout (digits checked by the cast).

    Position checks replace a regular expression: the separators sit at fixed places, the
    text starts and ends with a digit, and the cast that follows rejects non-digits inside
    the fields. Equivalent to ``ISO_DATE_PATTERN`` for text that also casts successfully.
    """
    name = _name(col)
    if name is not None:
        return F.expr(_iso_layout_sql(name))
    c = col
    n = F.length(c)

    def at(pos, ch):
        return F.substring(c, pos, 1) == F.lit(ch)

    def digit(pos):
        return F.substring(c, pos, 1).between("0", "9")

    date_part = at(5, "-") & at(8, "-") & digit(1) & digit(n)
    time_part = at(11, " ") & at(14, ":") & at(17, ":")
    return ((n == 10) | ((n == 19) & time_part)) & date_part


def parse_time_lenient(col) -> Column:
    """Parse ISO text to ``timestamp_ntz``; text that is not a real ISO date gives null.

    Used for completion dates: junk such as ``TBD`` or ``31.02.2024`` means "not completed".
    """
    name = _name(col)
    if name is not None:
        return F.expr(f"CASE WHEN {_iso_layout_sql(name)} THEN try_cast({name} AS TIMESTAMP_NTZ) END")
    return F.when(iso_layout(col), col.try_cast(T.TimestampNTZType()))


def parse_time_strict(col, what: str = "date") -> Column:
    """Parse ISO text to ``timestamp_ntz``; null or empty text gives null, other text fails.

    Used for creation and start dates: a malformed value there is a broken extract, so the
    job stops with a message naming the value instead of silently moving rows. The parse runs
    once per row; the check for empty text only runs when the parse gave nothing.
    """
    c = _col(col)
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'"))).cast(T.TimestampNTZType())
    return F.coalesce(parse_time_lenient(col), F.when(c.isNotNull() & (c != ""), failure))


def as_timestamp(df, name: str, strict: bool) -> Column:
    """Timestamp of column ``name`` whatever its stored type (text, date or timestamp_ntz)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return F.col(name).cast(T.TimestampNTZType())
    if isinstance(dtype, T.TimestampType):
        raise TypeError(f"column {name} is a zoned timestamp; convert it to timestamp_ntz first")
    return parse_time_strict(name, name) if strict else parse_time_lenient(name)


def whole_days(start, end) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down (may be negative).

    23:00 to 01:00 the next day is 0 days; 12:00 to 06:00 the same day is -1. Null when either
    end is null. Computed from calendar days and time of day, so it is exact and zone-free.
    """
    s, e = _name(start), _name(end)
    if s is not None and e is not None:
        tod = "({0} - CAST(CAST({0} AS DATE) AS TIMESTAMP_NTZ))"
        return F.expr(f"CAST(datediff(CAST({e} AS DATE), CAST({s} AS DATE)) AS BIGINT)"
                      f" - CASE WHEN {tod.format(e)} < {tod.format(s)} THEN 1 ELSE 0 END")
    s, e = _col(start), _col(end)

    def tod(ts):
        return ts - F.to_date(ts).cast(T.TimestampNTZType())

    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days - F.when(tod(e) < tod(s), F.lit(1)).otherwise(F.lit(0)).cast("long")


def _date_text(ts) -> Column:
    # date -> text is zone-free, unlike date_format on a timestamp
    return F.to_date(_col(ts)).cast("string")


def month_label(ts) -> Column:
    """Calendar month as ``YYYY-MM`` text; a missing date gives the bucket label ``NaT``."""
    return F.coalesce(F.substring(_date_text(ts), 1, 7), F.lit(NAT_LABEL))


def quarter_label(ts) -> Column:
    """Calendar quarter as ``YYYY-Qn`` text; a missing date gives ``NaT``."""
    t = _col(ts)
    return F.coalesce(
        F.concat(F.substring(_date_text(t), 1, 4), F.lit("-Q"), F.quarter(t).cast("string")), F.lit(NAT_LABEL)
    )


def year_label(ts) -> Column:
    """Calendar year as ``YYYY`` text; a missing date gives ``NaT``."""
    return F.coalesce(F.substring(_date_text(ts), 1, 4), F.lit(NAT_LABEL))


def period_start(ts, period: str) -> Column:
    """First day of the calendar month, quarter or year of a timestamp, as a date."""
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[period]
    name = _name(ts)
    if name is not None:
        return F.expr(f"trunc(CAST({name} AS DATE), '{unit}')")
    return F.trunc(F.to_date(_col(ts)), unit)


def period_label(start, period: str) -> Column:
    """Label of a period start date: ``YYYY-MM``, ``YYYY-Qn`` or ``YYYY``; ``NaT`` when null."""
    text = F.col(start).cast("string") if isinstance(start, str) else start.cast("string")
    if period == "month":
        label = F.substring(text, 1, 7)
    elif period == "quarter":
        label = F.concat(F.substring(text, 1, 4), F.lit("-Q"), F.quarter(_col(start)).cast("string"))
    else:
        label = F.substring(text, 1, 4)
    return F.coalesce(label, F.lit(NAT_LABEL))


def period_key(ts, period: str) -> Column:
    """Integer key of the calendar period of a timestamp, -1 when the timestamp is missing.

    Month keys are ``yyyymm``, quarter keys ``yyyyq``, year keys ``yyyy``. Grouping and joining
    on this never-null integer lets both sides of the KPI alignment keep the partitioning of
    their aggregates, and the text label is formatted once per group afterwards.
    """
    name = _name(ts)
    ref = name if name is not None else None
    if ref is not None:
        d = f"CAST({ref} AS DATE)"
        body = {"month": f"year({d}) * 100 + month({d})", "quarter": f"year({d}) * 10 + quarter({d})",
                "year": f"year({d})"}[period]
        return F.expr(f"coalesce({body}, -1)")
    d = F.to_date(_col(ts))
    body = {"month": F.year(d) * 100 + F.month(d), "quarter": F.year(d) * 10 + F.quarter(d), "year": F.year(d)}[period]
    return F.coalesce(body, F.lit(-1))


def period_key_label(key, period: str) -> Column:
    """Text label of a period key: ``YYYY-MM``, ``YYYY-Qn`` or ``YYYY``; ``NaT`` for -1."""
    k = _col(key)
    if period == "month":
        label = F.format_string("%04d-%02d", (k / 100).cast("int"), k % 100)
    elif period == "quarter":
        label = F.format_string("%04d-Q%d", (k / 10).cast("int"), k % 10)
    else:
        label = F.format_string("%04d", k)
    return F.when(k == -1, F.lit(NAT_LABEL)).otherwise(label)


def month_start(label) -> Column:
    """First day of a ``YYYY-MM`` label as a date; ``NaT`` and other labels give null."""
    return F.concat(_col(label), F.lit("-01")).try_cast(T.DateType())


def month_end(label) -> Column:
    """Midnight at the start of the month after a ``YYYY-MM`` label, as ``timestamp_ntz``."""
    return F.add_months(month_start(label), 1).cast(T.TimestampNTZType())


def run_stamp(at=None) -> Column:
    """One ``timestamp_ntz`` literal for a whole run.

    ``at`` may be a ``datetime`` or ISO text; default is the local wall-clock time now. The
    value is fixed once on the driver, so every target written from it carries the same stamp.
    """
    import datetime as _dt

    if at is None:
        at = _dt.datetime.now()
    if isinstance(at, _dt.datetime):
        at = at.isoformat(sep=" ", timespec="microseconds")
    return F.lit(str(at)).cast(T.TimestampNTZType())
