"""Order a corpus so that its sources follow target weights all along.

The documents of a source are cut into blocks of equal length. Proportionate-fair (Pfair)
scheduling gives each block a release time and a deadline from the source's weight, and the
released block with the earliest deadline comes next. At every point of the order, each source
then is less than one block away from its target. The schedule repeats after a period in which
each source has a whole number of blocks, so one period is planned, and every task places its
documents by arithmetic.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.rows import sized, stored, with_row_keys

BLOCK_CHARS = 100_000
#: Longest period in blocks. Weights with a common denominator up to this number are kept exactly;
#: others are off by less than one block in so many.
PERIOD = 100_000
#: Without given weights, a source weighs its length to this power, which lifts small sources.
TEMPERATURE = 0.7
#: Documents per group in which lengths are summed up in order.
GROUP_ROWS = 1_000


def whole_shares(weights: dict[str, float]) -> dict[str, int]:
    """Blocks of each source in a period, in the proportions of ``weights``, at least one each."""
    total = sum(weights.values())
    near = {s: Fraction(w / total).limit_denominator(PERIOD) for s, w in weights.items()}
    period = math.lcm(*(x.denominator for x in near.values()))
    if period <= PERIOD and sum(near.values()) == 1 and all(near.values()):
        return {s: int(x * period) for s, x in near.items()}
    period = max(PERIOD, len(weights))
    shares = {s: max(1, math.floor(period * w / total)) for s, w in weights.items()}
    spare = period - sum(shares.values())
    rest = sorted(weights, key=lambda s: (shares[s] - period * weights[s] / total, s))
    for source in rest[: max(spare, 0)]:
        shares[source] += 1
    return shares  # sources that need less than one block lengthen the period


def schedule(shares: dict[str, int]) -> list[tuple[str, int, int, int, int]]:
    """One period: ``(source, turn, slot, release, deadline)``, earliest deadline first.

    Turn ``i`` of a source with ``a`` of ``n`` slots may run from slot ``floor(i n / a)`` and
    before ``ceil((i + 1) n / a)``.
    """
    period = sum(shares.values())
    coming = [(0, source, 0) for source in shares]
    heapq.heapify(coming)
    ready: list[tuple[int, str, int, int]] = []
    plan = []
    for slot in range(period):
        while coming and coming[0][0] <= slot:
            release, source, turn = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(turn + 1) * period // shares[source]), source, turn, release))
        deadline, source, turn, release = heapq.heappop(ready)
        plan.append((source, turn, slot, release, deadline))
        if turn + 1 < shares[source]:
            heapq.heappush(coming, ((turn + 1) * period // shares[source], source, turn + 1))
    return plan


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Place every row of ``docs(doc_id, text, source)`` in a mix by ``weights`` of the sources.

    Returns ``doc_id``, ``source``, ``n_chars``, ``block`` (its number in the source), ``slot``
    (the block's place in the mix), ``release``, ``deadline``, ``place`` (the document's first
    character in its source) and ``on_target``: whether all sources still have blocks at that
    slot; later ones carry on alone. The order of the mix is by ``slot`` and ``place``. Nothing is
    dropped or repeated. A null source is a source named ``""``, and so are all without a weight,
    or, where none are given, all too small for a block in each period. Null texts have length 0.
    Rows without an id are spread over their source like others.
    """
    source = F.coalesce("source", F.lit(""))
    if weights is not None:
        source = F.when(source.isin(list(weights)), source).otherwise("")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        source.alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id()), "text").alias("mark"),
    )
    rows = stored(rows)
    if weights is None:  # at most PERIOD sources can be large enough
        sizes = rows.groupBy("source").agg(F.pow(F.greatest(F.sum("n_chars"), F.lit(1)), F.lit(TEMPERATURE)).alias("weight"))
        sizes = stored(sizes)
        least = (sizes.agg(F.sum("weight")).first()[0] or 0) / PERIOD
        small = sizes.where(F.col("weight") < least).select("source", F.lit("").alias("pooled"))
        rows = rows.join(sized(small), "source", "left").withColumn("source", F.coalesce("pooled", "source")).drop("pooled")
    groups = max(1, rows.count() // GROUP_ROWS)
    rows = rows.withColumn("group", F.pmod("mark", F.lit(groups)))
    sums = rows.groupBy("source", "group").agg(F.sum("n_chars").alias("chars"))
    earlier = "over (partition by source {} order by {} rows between unbounded preceding and 1 preceding)"
    sums = stored(
        sums.select("source", "group", "chars", F.expr(f"coalesce(sum(chars) {earlier.format('', 'group')}, 0L)").alias("begin"))
    )
    lengths = {s: n for s, n in sums.groupBy("source").agg(F.sum("chars")).collect()}  # one row a source
    if not lengths:
        lengths = {"": 0}
    given = weights or {s: max(n, 1) ** TEMPERATURE for s, n in lengths.items()}
    shares = whole_shares({s: given.get(s) or min(given.values()) for s in lengths})
    period = sum(shares.values())
    turns = schedule(shares)
    slots = {(s, turn): slot for s, turn, slot, _, _ in turns}
    ends = [(n // BLOCK_CHARS // shares[s]) * period + slots[s, n // BLOCK_CHARS % shares[s]] for s, n in lengths.items()]
    plan = docs.sparkSession.createDataFrame(
        [(*t, shares[t[0]]) for t in turns], "source string, turn long, first long, release long, deadline long, share long"
    )
    shares_of = plan.select("source", "share").distinct()
    cycle = F.floor(F.col("block") / F.col("share")) * period
    return (
        rows.withColumn("before", F.expr(f"coalesce(sum(n_chars) {earlier.format(', group', 'mark, doc_id')}, 0L)"))
        .join(sums.drop("chars"), ["source", "group"])
        .join(F.broadcast(shares_of), "source")
        .withColumn("place", F.col("begin") + F.col("before"))
        .withColumn("block", F.floor(F.col("place") / BLOCK_CHARS))
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(F.broadcast(plan.drop("share")), ["source", "turn"])
        .select(
            "doc_id",
            "source",
            "n_chars",
            "block",
            (cycle + F.col("first")).alias("slot"),
            (cycle + F.col("release")).alias("release"),
            (cycle + F.col("deadline")).alias("deadline"),
            "place",
            (cycle + F.col("first") <= min(ends)).alias("on_target"),
        )
    )


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` with all their columns, partitioned and sorted in the order of the mix.

    Each row has a place of its own, also where ids are missing or repeated.
    """
    rows = with_row_keys(docs)
    order = mix_sources(rows, weights).select("doc_id", F.struct("slot", "place", "doc_id").alias("_order"))
    rows = rows.join(sized(order), "doc_id").withColumn("doc_id", F.col("_own_id"))
    return rows.repartitionByRange("_order").sortWithinPartitions("_order").select(*docs.columns)


def mix_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mix of the sources of the whole ``documents`` table in folder ``tables``."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
