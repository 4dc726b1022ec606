"""Removal of lines that many documents share.

Line hashes are range-partitioned with document and position as secondary
order, so the holders of a line lie next to each other, over several tasks if
they are many.  The sorted rows are streamed once to mark where a document
first holds a line.  What comes back is a bitmap per document of the lines to
keep, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import BLANKS, stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 40,
                 min_docs: int = 5) -> DataFrame:
    """Which lines stay, as ``(doc_id, words)`` for the documents that lose any.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased.  Keys of at least ``min_length`` code points that at least
    ``min_docs`` documents hold stay only in the largest doc_id holding them.
    ``words`` maps a word number w to 64 bits for the lines 64 w to 64 w + 63,
    where 1 means keep; words without a dropped line are left out.

    Rows with the same doc_id count as one document.  Rows without a doc_id
    take no part and keep all their lines.
    """
    key = F.btrim(F.col("line"), F.lit(BLANKS))
    lines = (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"))
                 .filter("doc_id is not null").withColumn("key", key).filter(F.char_length("key") >= min_length)
                 .withColumn("key", F.translate("key", UPPER, LOWER))
                 .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos"))
    lines = stored(lines, "line-hashes")
    # The window follows the ranges and their order, so the rows stream through it without another shuffle.
    holder = Window.partitionBy("h1", "h2", "doc_id").orderBy("pos")
    ordered = (lines.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "pos")
                    .withColumn("first", F.row_number().over(holder) == 1))
    ordered = stored(ordered, "ordered-lines")
    common = (ordered.filter("first").groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
                     .filter(F.col("docs") >= min_docs))
    # Stored, so that the join below reads both sides from shuffles and can split a very common line.
    common = stored(common, "common-lines")
    dropped = ordered.join(common, ["h1", "h2"]).filter("doc_id <> last").select("doc_id", "pos")
    bits = F.bit_or(F.expr("shiftleft(1L, pos % 64)"))
    return (dropped.groupBy("doc_id", F.expr("pos div 64").cast("int").alias("word")).agg(F.bitwise_not(bits).alias("bits"))
                   .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")))


def kept_lines(text: Column, words: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps; all of them if it has none."""
    return F.when(words.isNull(), split_lines(text)).otherwise(F.filter(
        split_lines(text), lambda line, i: F.getbit(F.coalesce(F.try_element_at(words, F.floor(i / 64).cast("int")),
                                                               F.lit(-1).cast("long")), i % 64) == 1))


def without_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``docs`` with the dropped lines gone from their texts; other columns and rows stay.

    Texts that lose nothing stay as they are, null included.
    """
    words = keep_bitmaps(docs, id_col, text_col, **limits).select(F.col("doc_id").alias("__id"),
                                                                 F.col("words").alias("__words"))
    joined = docs.join(words, F.col(id_col) == F.col("__id"), "left")
    text = F.when(F.col("__words").isNull(), F.col(text_col)).otherwise(
        F.array_join(kept_lines(F.col(text_col), F.col("__words")), "\n"))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after the removal of common lines, and a digest of what is kept, per document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    words = keep_bitmaps(docs)
    kept = kept_lines(F.col("text"), F.col("words"))
    return (docs.join(words, "doc_id", "left").withColumn("kept", kept)
                .select("doc_id", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
                        (F.size(split_lines(F.col("text"))) - F.size("kept")).cast("long").alias("n_dropped"),
                        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256")))
