"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  Of each document the smallest values
are kept; documents that keep the same neighbouring values meet in inverted
lists, the two sketches estimate their similarity, and the full shingle sets
confirm every link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import stored, table
from gridlake.llm.components import connected_components

SHINGLE = 5
#: Values kept per document, and how many of them start an inverted-list key.
SKETCH, KEYS = 64, 40
#: One key in so many may be left out of a document's lists, the longest lists first; fewer for thresholds below 85 %.
SPARE, SPARE_BELOW_85 = 4, 6
#: Inverted lists up to this length compare all their members; longer ones go through a hub.
SHORT_LIST = 64
#: Members of a long list that meet in one task, on average.
BLOCK = 500
#: Tasks that the members of a long list are dealt to when they meet the hub's set.
DEALT = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread hash bits, so that order says nothing about the text."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) >> np.uint64(1)


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the word shingles of ``text``.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer than ``width`` words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return _mixed(np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64))
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(h) - width + 1
    out = h[:n].copy()
    for i in range(1, width):
        out = out * _MULTIPLIER + h[i:n + i]
    return np.unique(_mixed(out))


def _list_keys(values: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists: each of the smallest values with its successor.

    Two neighbouring values instead of one keep text that many unrelated
    documents share from filling long lists.  Sets of at most ``KEYS`` values
    wrap around, so there every pair above the threshold shares most keys for
    sure; of larger ones at similarity 0.85, about two pairs in 1e8 share no
    more than ``KEYS / SPARE`` keys, and at 0.8 about four in 1e9 no more than
    ``KEYS / SPARE_BELOW_85``.
    """
    v = values[:KEYS + 1]
    if len(values) <= KEYS + 1:
        v = np.append(v, v[:1])
    return ((v[:-1] * _MULTIPLIER + v[1:]) >> np.uint64(1)).astype(np.int64)


def _node(values: np.ndarray) -> int:
    """One id for all documents with the same shingle set."""
    return int.from_bytes(hashlib.md5(values.tobytes()).digest()[:8], "little", signed=True)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            s = shingles(text.as_py())
            rows.append((len(s), _node(s), s[:SKETCH].astype(np.int64), _list_keys(s)) if len(s) else (0, None, [], []))
        n, ids, sketch, keys = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()),
                               pa.array(sketch, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                              names=["doc_id", "n_shingles", "node", "sketch", "keys"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the named nodes; where an id has several texts, only the node's own one counts."""
    for batch in batches:
        found = [(node.as_py(), shingles(text.as_py())) for node, text in zip(*batch.columns)]
        found = [(node, s.astype(np.int64)) for node, s in found if _node(s) == node]
        yield pa.record_batch([pa.array([x[0] for x in found], pa.int64()),
                               pa.array([x[1] for x in found], pa.list_(pa.int64()))], names=["node", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_percent: int = 85) -> DataFrame:
    """Groups of documents whose 5-word shingle sets are alike.

    Two documents are linked if ``100 * |A & B| >= min_percent * |A | B|``.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest doc_id reachable by links) and ``kept``
    (true for that document).  Null, empty and blank texts have no shingles,
    link with nothing and are kept.  Rows with the same id are rows of their
    own and keep or lose together if they are linked.  A null id stays null,
    and is kept only if its group has no other id.

    Equal sets count once from the start, so thousands of exact copies cost
    one entry.  Short inverted lists give all their pairs.  The members of a
    long list are compared with its best-connected member, the hub; what the
    hub doesn't link is then compared with the rest of the list, except for
    documents whose own shingles rule out every other member.  Nothing is
    capped.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, node long, sketch array<long>, "
                                             "keys array<long>"), "sketches")
    sets = stored(rows.filter("node is not null").groupBy("node")
                      .agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "keys")).alias("one"))
                      .select("node", "one.*").withColumnRenamed("n_shingles", "n"), "sets")

    lists = _rare_lists(sets, SPARE if min_percent >= 85 else SPARE_BELOW_85)

    close = f"100 * least(n, m) >= {min_percent} * greatest(n, m)"
    short = lists.filter(F.col("length") <= SHORT_LIST).select("key", "node", "n")
    pairs = (short.select("key", F.col("node").alias("a"), "n")
                  .join(short.select("key", F.col("node").alias("b"), F.col("n").alias("m")), "key")
                  .filter("a < b").filter(close).select("a", "b"))
    long = lists.filter(F.col("length") > SHORT_LIST)
    central = long.join(lists.groupBy("node").agg(F.sum("length").alias("score")), "node")
    hubs = central.groupBy("key").agg(F.max_by("node", F.struct("score", "node")).alias("hub"))
    crowds = stored(long.join(hubs, "key").select("hub", "node").distinct(), "crowds")
    pairs = pairs.unionByName(crowds.filter("hub <> node").select(F.least("hub", "node").alias("a"),
                                                                   F.greatest("hub", "node").alias("b")))
    pairs = stored(_similar(pairs.distinct(), sets, min_percent), "pairs")

    # Full sets of the documents that still have a possible partner.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowds.select("node")).distinct()
    texts = sets.select("node", "doc_id").join(wanted, "node")
    full = (docs.join(texts.withColumnRenamed("doc_id", "owner"), F.col("doc_id").eqNullSafe(F.col("owner")))
                .select("node", "text").mapInArrow(_full_sets, "node long, shingles array<long>"))
    full = stored(full.dropDuplicates(["node"]), "full-sets")
    links = stored(_confirmed(pairs, full, min_percent), "links")
    if not crowds.isEmpty():
        links = links.unionByName(stored(_left_over(crowds, links, full, min_percent), "links"))

    groups = (sets.select("node", "doc_id").join(connected_components(links), "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(smallest, "component").select("node", "component_id")
    return (rows.select("doc_id", "n_shingles", "node").join(found, "node", "left")
                .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id"))
                                                 .otherwise(F.col("component_id")).alias("component_id"))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _rare_lists(sets: DataFrame, spare: int) -> DataFrame:
    """Inverted lists with more than one member: ``key, node, n, length``.

    Similar documents share more keys than one in ``spare``.  So each document
    can stay out of that many of its longest lists and still meets every
    partner in one of the others: were their rarest common key left out on
    either side, all their common keys would be among those left out there.
    This empties the lists of passages that many unlike documents quote.
    """
    postings = sets.select("node", "n", F.floor(F.size("keys") / spare).alias("spare"), F.explode("keys").alias("key"))

    def counted(members: DataFrame) -> DataFrame:
        lengths = members.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
        return members.join(lengths, "key")

    longest = Window.partitionBy("node").orderBy(F.desc("length"), "key")
    kept = stored(counted(postings).withColumn("place", F.row_number().over(longest)).filter("place > spare")
                  .select("key", "node", "n"), "postings")
    return stored(counted(kept), "lists")


def _similar(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs whose union sketch doesn't rule the threshold out.

    The smallest values of both sketches together are a sample of the union;
    five standard deviations of slack keep true links.
    """
    t = min_percent / 100
    least = t - 5 * math.sqrt(t * (1 - t) / SKETCH)
    sides = [sets.select(F.col("node").alias(c), F.col("sketch").alias("s" + c)) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sa", "sb"), F.col("u")))
    return both.withColumn("u", union).filter(shared >= least * F.size("u")).select("a", "b")


def _confirmed(pairs: DataFrame, full: DataFrame, min_percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    sides = [full.select(F.col("node").alias(c), F.col("shingles").alias("s" + c)) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("i", F.size(F.array_intersect("sa", "sb")))
    return both.filter(100 * F.col("i") >= min_percent * (F.size("sa") + F.size("sb") - F.col("i"))).select("a", "b")


def _left_over(crowds: DataFrame, links: DataFrame, full: DataFrame, min_percent: int) -> DataFrame:
    """Links inside long lists that don't go through the hub.

    Put the shingles that the hub lacks first, each part in order of its hash.
    Then two similar sets share one of their first shingles, as many as a set
    can lose and still reach the threshold, plus one.  A member stays if another
    holds one of those too, or if they reach those of the hub.  That leaves few
    members.  They meet in blocks, and only links leave a task.
    """
    held = crowds.join(full, "node")
    # Copies of the hub's set go to many tasks, or a long list would meet it in one.
    deal = F.pmod(F.xxhash64("node"), F.lit(DEALT)).alias("part")
    of_hub = (crowds.select("hub", deal).distinct()
                    .join(full.select(F.col("node").alias("hub"), F.col("shingles").alias("common")), "hub"))
    first = F.floor((100 - min_percent) * F.size("shingles") / 100).cast("int") + 1
    heads = held.withColumn("part", deal).join(of_hub, ["hub", "part"]).select(
        "hub", "node", F.slice(F.array_except("shingles", "common"), F.lit(1), first).alias("head"))
    lone = (heads.select("hub", "node", F.explode("head").alias("shingle")).groupBy("hub", "shingle")
                 .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
                 .filter("holders = 1").groupBy("hub", "node").agg(F.count("*").alias("lone")))
    to_hub = links.select(F.col("a").alias("hub"), F.col("b").alias("node")).unionByName(
        links.select(F.col("b").alias("hub"), F.col("a").alias("node"))).withColumn("linked", F.lit(True))
    members = (held.join(lone, ["hub", "node"], "left").join(to_hub.distinct(), ["hub", "node"], "left")
                   .filter(F.coalesce("lone", F.lit(0)) < first)
                   .select("hub", "node", "shingles",
                           (F.coalesce("linked", F.lit(False)) | (F.col("hub") == F.col("node"))).alias("linked")))
    members = stored(members, "crowd-members")
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["hub", "block", "from", "node", "shingles", "linked", "visits"]
    visitors = members.filter("not linked").withColumn("from", F.col("own")).withColumn("block", every)
    stay = members.withColumn("block", F.col("own")).withColumn("from", every)
    met = (visitors.withColumn("visits", F.lit(True)).select(*columns)
                   .unionByName(stay.withColumn("visits", F.lit(False)).select(*columns)))

    def compare(t: pa.Table) -> pa.Table:
        visits = t.column("visits").to_numpy()
        x, y = t.filter(pa.array(visits)), t.filter(pa.array(~visits)).combine_chunks()
        out = []
        if len(x) and len(y):
            sets = y.column("shingles").combine_chunks()
            flat, starts = sets.flatten().to_numpy(), sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            n, node, linked = np.diff(sets.offsets.to_numpy()), *(y.column(c).to_numpy() for c in ("node", "linked"))
            for own, s in zip(x.column("node").to_pylist(), x.column("shingles")):
                s = s.values.to_numpy()
                near = 100 * np.minimum(n, len(s)) >= min_percent * np.maximum(n, len(s))
                if not (near & (linked | (own < node))).any():
                    continue
                shared = np.add.reduceat(s[np.minimum(np.searchsorted(s, flat), len(s) - 1)] == flat, starts, dtype=np.int64)
                alike = (100 * shared >= min_percent * (n + len(s) - shared)) & (node != own)
                # The linked ones hang together through the hub, so one of them is enough.
                out += [(own, b) for b in (*node[alike & ~linked & (own < node)].tolist(), *node[alike & linked][:1].tolist())]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    # Dealt by all three keys, else a long list would go to one task.
    return met.repartition("hub", "block", "from").groupBy("hub", "block", "from").applyInArrow(compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))
