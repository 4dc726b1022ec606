"""Mixing document sources to target weights by pivotal dependent rounding.

A source that must give f times its words would give f copies of every
document.  Whole copies come first; of the fractional rest, documents are
paired, and the pair moves words from one to the other until one of them has a
whole number of copies.  The open rest of many pairs meets again one level up
a reduction tree, so each source ends within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.common import WORD, stored, table

#: Documents that one node of the reduction tree rounds, on average.
FAN = 64


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of every source, from ``(source, source_size)`` with one row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source; the
    others share the excess by weight, until none is above.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sizes = stored(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")),
                   "sources")
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        at_most = F.col("source_size") * most <= level * F.col("weight")
        fixed, open_weight, n = sizes.agg(F.sum(F.when(at_most, F.col("source_size") * most).otherwise(0.0)),
                                          F.sum(F.when(at_most, 0.0).otherwise(F.col("weight"))),
                                          F.count_if(at_most)).first()
        if n == full or not open_weight:
            break
        level, full = (total - fixed) / open_weight, n
    return sizes.select("source", "source_size",
                        F.least(F.col("source_size") * most, F.lit(level) * F.col("weight")).alias("target"))


def _pivot(state: Column, item: Column, seed: int) -> Column:
    """One step: words move between the open document and the next until one of them is whole.

    The direction is drawn so that the expected copies of both stay the same.
    """
    o, x = state["open"], item
    up_o, up_x = (1 - o["part"]) * o["words"], (1 - x["part"]) * x["words"]
    down_o, down_x = o["part"] * o["words"], x["part"] * x["words"]
    rise, fall = F.least(up_o, down_x), F.least(down_o, up_x)
    draw = (F.shiftrightunsigned(F.xxhash64(o["doc_id"], o["size"], x["doc_id"], x["size"], F.lit(seed)), 11)
            / float(1 << 53))
    rises = draw * (rise + fall) < fall
    o_whole = F.when(rises, up_o <= down_x).otherwise(down_o <= up_x)
    moved = F.when(rises, rise).otherwise(-fall)
    set_part = lambda c, part: F.struct(c["doc_id"].alias("doc_id"), c["size"].alias("size"), c["rows"].alias("rows"),
                                        c["words"].alias("words"), part.cast("double").alias("part"))
    inside = lambda c: F.greatest(F.lit(0.0), F.least(F.lit(1.0), c))
    done = F.when(o_whole, set_part(o, rises)).otherwise(set_part(x, ~rises))
    rest = F.when(o_whole, set_part(x, inside(x["part"] - moved / x["words"]))).otherwise(
        set_part(o, inside(o["part"] + moved / o["words"])))
    return F.struct(rest.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))


def document_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **shares) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mix wants of the source) and
    ``copies``.  No document is taken more often than its source's target
    divided by its size, rounded up.  Draws come from hashes, so reruns agree.
    Rows that share doc_id, source and size are taken equally often.  Documents
    without words get no copies beyond the whole ones.  ``shares`` go to
    ``source_targets``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    units = stored(rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stored(source_targets(sizes, **shares), "mix-targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    parts = stored(units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                        .withColumn("part", ratio - F.floor(ratio))
                        .select("doc_id", "source", "size", "rows", (F.col("size") * F.col("rows")).cast("double").alias("words"),
                                F.when(F.col("size") > 0, F.col("part")).otherwise(0.0).alias("part")), "mix-parts")

    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    whole, rest, level = [parts.filter(~is_open)], parts.filter(is_open), 0
    while True:
        nodes = rest.groupBy("source").agg(F.ceil(F.count("*") / FAN).alias("nodes"))
        most = nodes.agg(F.max("nodes")).first()[0]
        if most is None:
            break
        node = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.col("nodes"))
        dealt = rest.join(nodes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        # Long documents first: the short ones after them even out what they leave open.
        items = F.array_sort(F.collect_list(F.struct((-F.col("words")).alias("by"), "doc_id", "size", "rows", "words", "part")))
        items = F.transform(items, lambda i: F.struct(*[i[c].alias(c) for c in ("doc_id", "size", "rows", "words", "part")]))
        groups = dealt.groupBy("source", node.alias("node")).agg(items.alias("items"))
        kind = groups.schema["items"].dataType.simpleString()
        start = F.struct(F.element_at("items", 1).alias("open"), F.array().cast(kind).alias("done"))
        seed = level
        rounded = stored(groups.select("source", F.aggregate(F.slice("items", 2, F.size("items")), start,
                                                            lambda s, x: _pivot(s, x, seed)).alias("s")), "mix-round")
        whole.append(rounded.select("source", F.inline("s.done")))
        rest, level = rounded.select("source", "s.open.*"), level + 1
        whole.append(rest.filter(~is_open))
        rest = rest.filter(is_open)
        if most == 1:
            last = F.xxhash64("doc_id", "size", F.lit("last")) / float(1 << 64) + 0.5 < F.col("part")
            whole.append(rest.withColumn("part", last.cast("double")))
            break
    columns = ["doc_id", "source", "size", "rows", "part"]
    found = whole[0].select(*columns)
    for w in whole[1:]:
        found = found.unionByName(w.select(*columns))
    return (found.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                 .select("doc_id", "source", "size", "source_size", "target",
                         (F.floor(ratio) + F.col("part")).cast("long").alias("copies"),
                         F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("row")).drop("row"))


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the columns of ``docs``."""
    copies = document_copies(docs, **shares).select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"),
                                                    F.col("size").alias("__size"), F.col("copies").alias("__copies"))
    same = (F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
            & (F.col("__words") == F.col("__size")))
    return (docs.withColumn("__words", word_count(F.col("text")))
                .join(copies.filter("__copies > 0").distinct(), same)
                .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
                .select(*[F.col(c) for c in docs.columns]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    copies = document_copies(table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
