"""Packing tokenised documents into sequences of fixed length.

Groups of pieces are packed by best-fit decreasing.  Dual-feasible functions
give a lower bound on the sequences that a group needs; groups above their
bound put the pieces of their unfilled sequences together and pack again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import stored, table

#: Pieces that one task packs, on average.
GROUP = 50_000
#: Words whose ids a worker remembers, and texts that it encodes together.
REMEMBERED, TEXTS = 800_000, 1000
#: A mark after a letter is a token of its own, unless the letter's lower case ends in an accent.
MARKS = r"([^\P{L}İ])([.,!?;:])"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, final boolean"


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers, from a tokenizer that drops white space.

    The ids of a text are then those of its words in order.  A word is looked up
    once for many texts, and one that comes again needs no second look.  Once
    ``REMEMBERED`` words are known, new ones are forgotten after use.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        raw = pa.array([t.encode("utf-8", "replace") for t in texts], pa.large_string())
        # Case means nothing to the tokenizer but in its special tokens and below a dot (U+0307), which composes with I.
        cased = pc.or_(pc.match_substring(raw, "<|"), pc.match_substring(raw, "\u0307"))
        text = pc.if_else(cased, raw, pc.ascii_lower(raw))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(text, MARKS, r"\1 \2"))
        different = words.flatten().dictionary_encode()
        ids = pa.array(self._look_up(different.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(different.indices)
        # The ids of all words stand in one buffer, in order.
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[words.offsets.to_numpy()].tolist()
        data = ids.buffers()[2].to_pybytes() if ends[-1] else b""
        return [data[s:e] for s, e in zip(ends, ends[1:])]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of different words."""
        ids = list(map(self.known.get, words))
        new = [w for w, known in zip(words, ids) if known is None]
        if new:
            found = self._plain([w for w in new if w.isalpha()])
            other = [w for w in new if w not in found]
            for w, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
                found[w] = np.array(e.ids, "<u4").tobytes()
            ids = [found[w] if known is None else known for w, known in zip(words, ids)]
            if len(self.known) + len(found) <= REMEMBERED:
                self.known.update(found)
        return ids

    def _plain(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters, many at once: each ends with the only token that marks a word's end."""
        ids = {}
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            tokens = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends[tokens]) + 1
            # A letter that takes two tokens shifts the count; such words are encoded one by one.
            if len(ends) == len(part):
                data, at = tokens.tobytes(), (4 * ends).tolist()
                ids.update(zip(part, [data[s:e] for s, e in zip([0, *at], at)]))
        return ids


@cache
def _word_ids(path: str) -> WordIds:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Documents as runs of at most ``size`` tokens, each document closed by id 0.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space.
    A null text counts as empty and gives the closing id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), TEXTS):
                doc_ids, texts = [c.to_pylist() for c in batch.slice(start, TEXTS).columns]
                for doc_id, ids in zip(doc_ids, words.encode([t or "" for t in texts])):
                    ids += bytes(4)
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at:at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = [f.split()[0] for f in PIECES.split(", ")]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(cut, PIECES)


@cache
def _dual_feasible(size: int) -> np.ndarray:
    """Rows of weights for lengths 0 to ``size``; in each, lengths that fit one sequence weigh 1 at most together."""
    x = np.arange(size + 1)
    cut = [np.where(x > size - t, 1.0, np.where(x >= t, x / size, 0.0)) for t in range(size // 2 + 1)]
    rounded = [np.where((k + 1) * x % size == 0, x / size, (k + 1) * x // size / k) for k in range(1, 31)]
    return np.array(cut + rounded)


def sequences_needed(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences of ``size`` tokens that pieces of these lengths need."""
    counts = np.bincount(lengths, minlength=size + 1)
    return int(np.ceil((_dual_feasible(size) @ counts).max() - 1e-6))


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the room left in every sequence.

    The longest piece goes first, each into the fullest sequence that has room.
    A bit for every amount of room tells which amounts some sequence has.
    """
    into, offset, room = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    having: list[list[int]] = [[] for _ in range(size + 1)]
    bits = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = bits >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            s = having[left].pop()
            if not having[left]:
                bits ^= 1 << left
        else:
            left, s = size, len(room)
            room.append(size)
        into[i], offset[i], room[s] = s, size - left, left - n
        if left > n:
            having[left - n].append(s)
            bits |= 1 << (left - n)
    return into, offset, np.array(room, np.int64)


def _group_packer(size: int, round_: int):
    """A function that packs the pieces of one group."""
    def pack_group(t: pa.Table) -> pa.Table:
        group = t.column("group")[0].as_py()
        t = t.drop_columns(["group"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = t.column("length").to_numpy()
        into, offset, room = best_fit_decreasing(lengths, size)
        final = (room == 0) | (len(room) == sequences_needed(lengths, size))
        # Numbers of single full pieces are not negative, those of packed groups are.
        ids = into - (1 << 62) + (round_ << 56) + (group << 24)
        return (t.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
                 .append_column("final", pa.array(final[into])))

    return pack_group


def pack(pieces: DataFrame, size: int = 2048, rounds: int = 3) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best fit finds.

    Every sequence is filled from offset 0 without gaps.  A group that meets
    its lower bound is final.  The others keep their filled sequences; the
    pieces of the unfilled ones of all groups are dealt anew and packed again,
    ``rounds`` times at most.  A round that doesn't save sequences is undone.
    """
    pieces = stored(pieces, "pieces")
    one = pieces.filter(F.col("length") == size).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest = [stored(one, "full-pieces")], pieces.filter(F.col("length") < size)
    before = None
    for r in range(rounds):
        n = rest.count()
        if not n:
            break
        groups = -(-n // GROUP)

        dealt = rest.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(r)), F.lit(groups)))
        packed = stored(dealt.groupBy("group").applyInArrow(_group_packer(size, r), PACKED), "packed")
        sequences = packed.filter("offset = 0").count()
        if before is not None and sequences >= before[0]:
            break
        if before is not None:
            done.pop()
        done.append(packed.filter("final"))
        unfinished = packed.filter("not final")
        before = unfinished.filter("offset = 0").count(), unfinished
        done.append(unfinished)
        rest = unfinished.drop("sequence_id", "offset", "final")
        if not before[0] or groups == 1:
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d.drop("final"))
    return out


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return packed_sequences(table(spark, data_dir, "documents"), tokenizer)


def packed_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` cut and packed with the default tokenizer unless another is given."""
    return pack(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
