"""Reading the operational tables with declared schemas."""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kpiloom.schemas import SOURCE_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file or folder per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, name: str, base_dir: str = None, schema=None, url: str = None,
               properties: dict = None, partitioning: dict = None) -> DataFrame:
    """Read one source table whole, with its declared schema.

    * ``base_dir``: a folder with ``<name>.parquet``; the read is lazy, so filters and column
      selections of later steps are pushed into the Parquet scan.
    * ``url``: a JDBC database; ``partitioning`` (``column``, ``lowerBound``, ``upperBound``,
      ``numPartitions``) splits the read into parallel range queries.
    * neither: a table of the session catalog.

    A missing table fails the read.
    """
    schema = schema if schema is not None else SOURCE_TABLES.get(name)
    if url is not None:
        props = dict(properties or {})
        props.setdefault("preferTimestampNTZ", "true")
        if partitioning:
            df = spark.read.jdbc(url, name, properties=props, **partitioning)
        else:
            df = spark.read.jdbc(url, name, properties=props)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
    if base_dir is None:
        df = spark.table(name)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_existing(spark: SparkSession, path: str, schema):
    """The Parquet files at ``path``, or None if there is no such folder; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
