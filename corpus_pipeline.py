"""From raw documents to token files: the stages of a training corpus, each on all the one before kept.

Between two stages the documents are written as Parquet and read again, so that a stage can be
repeated on its own and a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.decontamination import find_contamination
from kpiloom.llm.language_id import UNKNOWN, identify_languages
from kpiloom.llm.ngram_join import ngram_components
from kpiloom.llm.rows import stored, with_row_keys, without_ids
from kpiloom.llm.source_mixing import in_mixed_order
from kpiloom.llm.token_files import read_tokenizer, token_files
from kpiloom.session import checkpoint_dir


def _without_keys(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Drop the rows with the keys in ``dropped``; the others get their own ids back."""
    return without_ids(rows, dropped).withColumn("doc_id", F.col("_own_id")).drop("_own_id")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    rows = with_row_keys(docs)
    return _without_keys(rows, identify_languages(rows).where(F.col("lang_pred") == UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Only the texts decide: documents that share an id or have none are compared like others.
    """
    rows = with_row_keys(docs)
    linked = stored(ngram_components(rows).where("doc_id != component_id").select("doc_id", "component_id"))
    firsts = linked.select(F.col("component_id").alias("doc_id"), "component_id").distinct()
    members = stored(rows.select("doc_id", "_own_id").join(linked.unionByName(firsts), "doc_id"))
    order = F.struct(F.col("_own_id").isNull(), "_own_id", "doc_id")
    kept = members.groupBy("component_id").agg(F.min_by("doc_id", order).alias("doc_id"))
    return _without_keys(rows, members.join(kept.select("doc_id"), "doc_id", "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = with_row_keys(docs)
    return _without_keys(rows, find_contamination(rows, benchmark).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which the sources follow their target weights."""
    return in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the mix and return their index."""
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")] if docs.inputFiles() else []
    return token_files(docs, read_tokenizer("word_bpe_49k.json"), *order)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in folder ``sf_dir``; return the token index."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
