"""Helpers shared by the searches among vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """``vec_id``, the vector ``v`` in double precision and ``others``, for rows that can be compared.

    Left out are null ids, null and empty vectors, vectors with null or
    non-finite components, and vectors of another length than most.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.transform(F.col(vector_col).cast("array<double>"), lambda c: c + F.lit(0.0)).alias("v"), *others)
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~bad & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (usual["n"] if usual else 0))


def smallest_of_equal(rows: DataFrame, equal: list[str], n: int) -> DataFrame:
    """The ``n`` smallest ids among rows that agree in ``equal``.

    A search for the best ``n`` with ties to the smaller id can return no other
    one of them.  Spark applies the limit before the shuffle too, so thousands
    of copies don't come together.
    """
    place = F.row_number().over(Window.partitionBy(*equal).orderBy("vec_id"))
    return rows.withColumn("place", place).filter(F.col("place") <= n).drop("place")


def best(found: DataFrame, of: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every group in the given order, with their ``rank`` from 1."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*of).orderBy(*order))).filter(F.col("rank") <= n)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if not len(column):
        return np.zeros((0, 0))
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks if len(c)]).reshape(len(column), -1)


def dealt(rows: DataFrame, name: str, parts: int) -> DataFrame:
    """Rows with the number of their part, by a hash of their id."""
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))


def copied(rows: DataFrame, name: str, parts: int) -> DataFrame:
    """Every row once for each part."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
