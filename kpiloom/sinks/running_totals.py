"""What a streaming query keeps from one micro-batch to the next: totals, and the keys seen so far.

Both are tables. Their folders follow from the number of the batch (from 0, without gaps), and no batch
changes what it reads, so a batch that is repeated after a failure counts once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_batch(sums: DataFrame, keys: list, path: str, batch_id: int) -> DataFrame:
    """Add the ``sums`` of a micro-batch to the totals of all batches before it, and return the new totals.

    Numbers are added up; of times, the latest is kept. Two folders take turns.
    """
    spark, schema = sums.sparkSession, sums.schema
    if batch_id > 0:
        sums = spark.read.schema(schema).parquet(f"{path}/{(batch_id - 1) % 2}").unionByName(sums)
    merged = [(F.max if dtype.startswith("timestamp") else F.sum)(name).alias(name) for name, dtype in sums.dtypes if name not in keys]
    folder = f"{path}/{batch_id % 2}"
    sums.groupBy(*keys).agg(*merged).select(*schema.names).write.mode("overwrite").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


#: So many folders of keys are joined into one at a time.
JOINED = 16


def _folders(until: int) -> list:
    """The folders, named by their last batch, that together hold the keys of the first ``until`` batches."""
    folders = []
    while until > 0:
        span = 1
        while until % (span * JOINED) == 0:
            span *= JOINED
        folders.append(until - 1)
        until -= span
    return folders


def add_new_keys(keys: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the distinct non-null ``keys`` (one column) that no earlier batch had; returns all keys so far.

    Each batch writes one folder of keys. Every 16th takes over those of the 15 before it, every 256th the
    larger ones, and so on; so few folders are read, and a key is seldom written again.
    """
    spark, name = keys.sparkSession, keys.columns[0]

    def read(batches):
        return spark.read.schema(keys.schema).parquet(*(f"{path}/{batch}" for batch in batches))

    new = keys.where(F.col(name).isNotNull()).distinct()
    before = _folders(batch_id)
    if before:
        new = new.join(read(before), name, "left_anti")
    after = _folders(batch_id + 1)
    joined = [batch for batch in before if batch not in after]
    (new.unionByName(read(joined)) if joined else new).write.mode("overwrite").parquet(f"{path}/{batch_id}")
    return read(after)
