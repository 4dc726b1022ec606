"""A training corpus from raw documents, in five stages.

Every stage works on all documents that the one before it kept.  ``run`` writes
each stage's result to the cluster's shared folder and reads it back, so a lost
executor never repeats earlier stages.  What a stage stored in between is
deleted when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import table
from gridlake.llm.language import identify_languages
from gridlake.llm.lines import without_common_lines
from gridlake.llm.minhash import near_duplicates
from gridlake.llm.mixing import mixed_documents
from gridlake.llm.packing import packed_sequences
from gridlake.session import intermediates_removed, job_path, new_version


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is among the ``doc_id`` of ``ids``."""
    ids = ids.select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    labelled = table(spark, data_dir, "documents")
    return _only(docs, identify_languages(docs, labelled=labelled).filter("lang_pred <> 'und'"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that many documents share in one of them only."""
    return without_common_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose word shingles are alike by 80 % or more."""
    return _only(docs, near_duplicates(docs, min_percent=80).filter("kept"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so often that the sources reach their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of fixed length."""
    return packed_sequences(docs)


STAGES = [
    ("language", with_known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages from the documents of ``data_dir`` to packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with intermediates_removed(spark):
            result = stage(spark, docs, data_dir)
            path = new_version(job_path(spark, data_dir, "corpus", name.replace(" ", "-")))
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
