"""Language identification by cross-parsing.

Labelled text of each language is indexed by a suffix automaton.  A document
is parsed into the longest phrases that occur in that text; the language that
needs the fewest phrases explains the document best.  Phrases found in little
labelled text are shorter, but it takes less to tell which they are, so they
count for less.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import held_out, table
from gridlake.operators.zonal import sized_broadcast

#: Labelled documents per language, code points of each, and symbols per language that the automata index.
TEXTS, PART, INDEXED = 100, 1_000, 20_000
#: Languages whose counts are sent to every task at most.
LANGUAGES = 100_000
#: Most frequent letters with symbols of their own; others share one.
LETTERS = 200
#: Symbols parsed side by side; a phrase ends with its chunk.
CHUNK = 256
PAD, GAP, RARE = 0, 1, 2


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _symbols(text: str, of: np.ndarray) -> np.ndarray:
    """Lower-case letters as symbols, with one gap for whatever lies between them."""
    s = of[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    gap = s == GAP
    gap[1:] &= gap[:-1]
    gap[:1] = False
    return s[~gap]


def suffix_automaton(s: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the automaton that reads exactly the substrings of ``s``; -1 where there is none."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for c in s:
        new, p = len(follow), last
        follow.append({}), link.append(0), length.append(length[last] + 1)
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] > length[p] + 1:
                copy = len(follow)
                follow.append(dict(follow[q])), link.append(link[q]), length.append(length[p] + 1)
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    moves = np.full((len(follow), alphabet), -1, np.int32)
    for state, to in enumerate(follow):
        moves[state, list(to)] = list(to.values())
    return moves


class CrossParser:
    """Phrases that a text takes when parsed against the labelled text of each language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        seen = Counter(c for parts in texts.values() for t in parts for c in t.lower() if c.isalpha())
        self.letters = [c for c, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:LETTERS]]
        alphabet = len(self.letters) + 3
        moves, self.starts, offset = [], [], 0
        of = self._table()
        coded = [np.concatenate([_symbols(t + " ", of) for t in texts[k]])[:INDEXED] for k in self.languages]
        # A phrase names a place in the indexed text or a letter; without this the longest text would win.
        cost = np.log([len(s) + len(self.letters) for s in coded])
        #: What a phrase of each language counts; 1 for the one with most text.
        self.cost = cost / cost.max()
        for s in coded:
            to = suffix_automaton(s.tolist(), alphabet)
            # Where a phrase can't go on, the next one starts with the same symbol; ~state marks that.
            begin = np.maximum(to[0], 0)
            to = np.where(to >= 0, to + offset, ~(begin + offset)).astype(np.int32)
            to[:, PAD] = offset
            moves.append(to.ravel())
            self.starts.append(offset)
            offset += len(to)
        self.alphabet, self.moves = alphabet, np.concatenate(moves)

    def _table(self) -> np.ndarray:
        of = np.where(_letters(), RARE, GAP).astype(np.uint8)
        of[[ord(c) for c in self.letters if len(c) == 1]] = np.arange(3, 3 + len(self.letters))
        return of

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and letters and gaps by text (0 for texts without a letter)."""
        if not hasattr(self, "of"):
            self.of = self._table()
        counts, sizes = np.zeros((len(texts), len(self.languages)), np.int64), np.zeros(len(texts), np.int64)
        rows, owners, waiting = [], [], 0
        for i, text in enumerate(texts):
            s = _symbols(text, self.of)
            if not (s > GAP).any():
                continue
            sizes[i] = len(s)
            n = -(-len(s) // CHUNK)
            rows.append(np.concatenate([s, np.zeros(n * CHUNK - len(s), np.uint8)]).reshape(n, CHUNK))
            owners.append(np.full(n, i))
            waiting += n
            if waiting >= 8192:
                self._parse(rows, owners, counts)
                rows, owners, waiting = [], [], 0
        if rows:
            self._parse(rows, owners, counts)
        return counts, sizes

    def _parse(self, rows: list, owners: list, counts: np.ndarray) -> None:
        owner = np.concatenate(owners)
        symbols = np.ascontiguousarray(np.concatenate(rows).T).astype(np.int32)
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(owner), 1)
        ended = np.ones(state.shape, np.int32)
        for column in symbols:
            to = self.moves[state * np.int32(self.alphabet) + column]
            sign = to >> 31
            ended -= sign
            state = to ^ sign
        np.add.at(counts, owner, ended.T)


def labelled_texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, list[str]]:
    """About ``TEXTS`` labelled documents per language outside the held-out quarter, ``PART`` code points of each.

    Documents are drawn by a hash of their id, so reruns agree.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, PART).alias("t"))
    known = known.filter(F.col("lang").isNotNull() & ~held_out(F.col("id")))
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    # With few languages, as usual, no text is shuffled.
    chosen = known.join(sized_broadcast(counts, counts.count(), LANGUAGES), "lang").filter(draw * F.col("n") < TEXTS).select("lang", "t")
    texts: dict[str, list[str]] = {}
    for lang, t in sorted(r for r in chosen.filter("t is not null").collect()):
        if any(map(str.isalpha, t)):
            texts.setdefault(lang, []).append(t)
    return texts


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       labelled: DataFrame | None = None) -> DataFrame:
    """The language of every whole text.

    The automata index labelled texts of ``labelled`` (``docs`` by default), but
    none of the held-out quarter; labels, ids and other columns play no part in
    a prediction.  Returns one row per input row: ``doc_id``, ``lang_pred``
    (``und`` if the text is null or has no letter, or if nothing is labelled)
    and ``score`` (0 to 1: the share of the best language if every further
    phrase divides a language's odds by e; 0 for ``und``).  Equal counts go to
    the first language by name.
    """
    texts = labelled_texts(labelled if labelled is not None else docs, id_col, text_col, lang_col)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if not texts:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(CrossParser(texts))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sizes = model.value.phrases([t.as_py() or "" for t in batch.column("text")])
            counts = counts * model.value.cost
            best = counts.argmin(1)
            odds = np.exp(counts.min(1, keepdims=True) - counts)
            names = np.where(sizes > 0, np.array(model.value.languages, object)[best], "und")
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()),
                                   pa.array(np.where(sizes > 0, 1 / odds.sum(1), 0.0))],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    found = identify_languages(table(spark, data_dir, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
