"""Find secrets in texts: known forms by pattern, others by a battery of randomness tests.

Everything is a DataFrame expression. Besides assignments, access keys and long hexadecimal
strings, the scan looks at every long run of key characters. It infers the run's encoding and
tests whether its characters could be random draws from that alphabet: chi-squared for
uniformity, runs above and below the middle, and serial correlation. What passes also has to be
too even for ordinary text of that length; the Benjamini-Hochberg procedure sets that bound per
length, over all runs of the corpus, so that few of the reported runs are ordinary words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.rows import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
#: A maximal run has its required length in the pattern, which finds the same runs faster.
HEXADECIMAL = r"[0-9a-f]{32,}"
RUN = r"[A-Za-z0-9+/_-]{20,}"
#: Expected share of reported runs that are ordinary text.
FALSE_DISCOVERIES = 0.001
#: Encodings from the narrowest alphabet: name, pattern, characters in order.
ENCODINGS = [
    ("digits", "^[0-9]+$", "0123456789"),
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("lower", "^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("upper", "^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
#: Chance that two letters of ordinary text are equal, that three are, and that one is in a-f.
SAME_TWO, SAME_THREE, HEX_LETTER = 0.0655, 0.0055, 0.3
#: Largest deviation from randomness that a test lets pass, in standard deviations.
DEVIATION = 3.0
_SPAN = "struct<kind:string,start:long,end:long>"


def _spans(kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches of ``pattern`` in ``text`` whose ``group`` has ``least`` characters.

    The texts between the matches give their places.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = f"""
        transform(filter(aggregate(
            zip_with(
                zip_with(
                    regexp_extract_all(text, {quoted}, 0), regexp_extract_all(text, {quoted}, {group}),
                    (whole, part) -> struct(length(whole) as whole, length(part) as part)),
                split(text, {quoted}, -1),
                (x, gap) -> struct(length(gap) as gap, x.whole as whole, x.part as part)),
            cast(array() as array<struct<kind:string,start:long,end:long,part:int>>),
            (done, x) -> concat(done, array(struct(
                '{kind}' as kind,
                coalesce(try_element_at(done, -1).end, 0L) + x.gap as start,
                coalesce(try_element_at(done, -1).end, 0L) + x.gap + x.whole as end,
                x.part as part)))), x -> x.part >= {least}), x -> struct(x.kind, x.start, x.end))"""
    return F.when(F.col("text").rlike(pattern), F.expr(found)).otherwise(F.expr("array()")).cast(f"array<{_SPAN}>")


def _total(values: str) -> str:
    return f"aggregate({values}, 0D, (sum, x) -> sum + x)"


def _battery(runs: DataFrame) -> DataFrame:
    """Add to ``runs(value)`` whether it could be random, and how unlikely it is as ordinary text.

    ``random`` combines the three tests; ``evidence`` is ten times the negative decimal
    logarithm of the p-value under the hypothesis of ordinary text, in whole numbers.
    """
    encoding = F.lit(ENCODINGS[-1][2])
    for _, pattern, letters in reversed(ENCODINGS[:-1]):
        encoding = F.when(F.col("value").rlike(pattern), letters).otherwise(encoding)
    collisions = f"({_total('transform(counts, c -> c * (c - 1))')} / (n * (n - 1)))"
    deviation = f"sqrt((2 * ({SAME_TWO} - pow({SAME_TWO}, 2)) + 4 * (n - 2) * ({SAME_THREE} - pow({SAME_TWO}, 2))) / (n * (n - 1)))"
    steps = [
        {"letters": encoding, "n": F.length("value").cast("double")},
        {"k": F.length("letters").cast("double"), "ranks": F.expr("transform(split(value, ''), c -> cast(instr(letters, c) - 1 as double))")},
        {
            "counts": F.expr("transform(split(letters, ''), c -> n - length(replace(value, c, '')))"),
            "next": F.expr("slice(ranks, 2, size(ranks))"),
            "ranks": F.expr("slice(ranks, 1, size(ranks) - 1)"),
        },
        {
            "uneven": F.expr(f"(k / n * {_total('transform(counts, c -> c * c)')} - n - (k - 1)) / sqrt(2 * (k - 1))"),
            "changes": F.expr(
                f"({_total('zip_with(ranks, next, (a, b) -> if((2 * a >= k) != (2 * b >= k), 1D, 0D))')} - (n - 1) / 2) / sqrt((n - 1) / 4)"
            ),
            "serial": F.expr(
                f"{_total('zip_with(ranks, next, (a, b) -> (a - (k - 1) / 2) * (b - (k - 1) / 2))')} / ((k * k - 1) / 12) / sqrt(n - 1)"
            ),
            "z": F.expr(f"({collisions} - {SAME_TWO}) / {deviation}"),
        },
    ]
    for columns in steps:
        runs = runs.withColumns(columns)
    # logistic form of the normal distribution's tail; few letters of a text lie in a-f
    tail = F.expr("log10(1 + exp(least(-1.5976 * z - 0.070566 * pow(z, 3), 700D)))")
    narrow = -F.col("n") * F.log10(F.lit(HEX_LETTER))
    evidence = F.when(F.col("k") == 10, 0.0).when(F.col("k") == 16, narrow).otherwise(tail)
    return runs.select(
        "row",
        "start",
        "end",
        F.floor(2 * F.log2("n")).alias("length_class"),
        F.expr(f"uneven <= {DEVIATION} and abs(changes) <= {DEVIATION} and abs(serial) <= {DEVIATION}").alias("random"),
        F.floor(10 * F.least(evidence, F.lit(60.0))).alias("evidence"),
    )


def _bounds(tested: DataFrame) -> DataFrame:
    """Least evidence to report per length class: the Benjamini-Hochberg procedure on a histogram."""
    bins = tested.groupBy("length_class", "evidence").agg(F.count("*").alias("n"))  # at most 600 a class
    above = F.expr("sum(n) over (partition by length_class order by evidence desc)")
    total = F.expr("sum(n) over (partition by length_class)")
    enough = F.pow(F.lit(10.0), -F.col("evidence") / 10) * F.col("total") <= FALSE_DISCOVERIES * F.col("above")
    return (
        bins.withColumns({"above": above, "total": total}).where(enough).groupBy("length_class").agg(F.min("evidence").alias("least"))
    )


def _sorted(spans: str) -> Column:
    """Spans by their start, then in the order of the kinds."""
    rank = "array_position(array('assign', 'access', 'hex', 'random'), s.kind)"
    ranked = f"array_sort(transform({spans}, s -> struct(s.start, {rank} as rank, s.kind, s.end)))"
    return F.expr(f"transform({ranked}, s -> struct(s.kind, s.start, s.end))")


def _joined(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan every whole text of ``docs(doc_id, text)``.

    Returns per document ``n_assign``, ``n_access`` and ``n_hex``, the SHA-256 of these spans,
    and all ``spans`` as ``kind:start:end`` in code points, among them those of kind ``random``
    that only the tests found. A null text is empty. Repeated rows are kept, and other columns
    are ignored.
    """
    kinds = [("assign", ASSIGNED, 2, 8), ("access", ACCESS_KEY, 0, 16), ("hex", HEXADECIMAL, 0, 32)]
    found = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({rule[0]: _spans(*rule) for rule in kinds} | {"runs": _spans("random", RUN, 0, 20)})
        .withColumn("base", F.concat("assign", "access", "hex"))
        .withColumn("runs", F.expr("filter(runs, r -> not exists(base, b -> b.start < r.end and r.start < b.end))"))
        .select(
            "row",
            "doc_id",
            *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in kinds),
            _sorted("base").alias("base"),
            F.expr("transform(runs, r -> struct(r.start, r.end, substring(text, cast(r.start + 1 as int), cast(r.end - r.start as int)) as value))").alias("runs"),
        )
    )
    tested = stored(_battery(found.select("row", F.inline("runs"))))
    more = (
        tested.where("random")
        .join(F.broadcast(_bounds(tested)), "length_class")
        .where("evidence >= least")
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.lit("random").alias("kind"), "start", "end")).alias("more"))
    )
    return (
        found.drop("runs")
        .join(more, "row", "left")
        .withColumn("every", _sorted("if(more is null, base, concat(base, more))"))
        .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"), _joined("every").alias("spans"))
    )


def scan_secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in the whole ``documents`` table of folder ``tables``."""
    return scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
