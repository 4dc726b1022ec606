"""Search for credentials, with weak candidates confirmed by their other parts.

Some strings are secrets by themselves: a value assigned to a telling name, an
access id of a known form, a long hexadecimal string.  Others, such as a random
looking string or a short access id, mean nothing alone.  They are reported
only where the complementary parts of a credential lie in the same scope.  A
URL of the form ``scheme://user:password@host`` has all parts itself.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

#: Parts of a credential that say little alone.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?id|key_?id)["']?\x20*[:=]\x20*["']?([\w.@-]{3,})""",
                        re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}|\b(?:host|server|endpoint|url)[\"']?\x20*[:=]\x20*[\"']?([\w.:-]{4,})",
                      re.IGNORECASE | re.ASCII)
SHORT_ACCESS = re.compile(r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{4,15}(?![A-Za-z0-9])")
#: Password of a URL; it ends at the last @ before the path.
URL_PASSWORD = re.compile(r"""://[^\s/?#:@"'<>]*:([^\s/?#"'<>]+)@(?=[\w\[])""")
#: Code points between the parts of one credential at most.
SCOPE = 200


def _looks_random(s: str) -> bool:
    """Letters of both cases and digits, spread as in a drawn string."""
    if not (re.search("[a-z]", s) and re.search("[A-Z]", s) and re.search("[0-9]", s)):
        return False
    return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values()) >= 3.5


def strong_secrets(text: str) -> list[tuple[int, int, int]]:
    """Secrets that stand by themselves, as ``(start, kind, end)`` in order.

    A match whose value is too short is dropped after the search, so what it
    covers isn't searched again.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _last_before(spans: list[tuple[int, int]], place: int) -> tuple[int, int]:
    """The last of some sorted, separate spans that starts before a place."""
    i = bisect.bisect_left(spans, (place,))
    return spans[i - 1] if i else (-1, -1)


def linked_secrets(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Weak candidates whose other parts lie in the same scope, and passwords in URLs.

    A random looking string needs an identifier and an endpoint; an access id,
    short ones included, takes the place of a named identifier.  A short access
    id needs an endpoint and a named identifier or a secret.  Each part is
    looked up in the sorted starts of its kind, so the work follows the number
    of parts.
    """
    strong_spans = _union([(s, e) for s, _, e in strong])

    def free(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return [w for w in spans if _last_before(strong_spans, w[1])[1] <= w[0]]

    def near(starts: list[int], span: tuple[int, int]) -> bool:
        i = bisect.bisect_left(starts, span[0] - SCOPE)
        return i < len(starts) and starts[i] <= span[1] + SCOPE

    passwords = free([m.span(1) for m in URL_PASSWORD.finditer(text)])
    random = free([m.span() for m in RANDOM.finditer(text) if _looks_random(m[0])])
    short = free([m.span() for m in SHORT_ACCESS.finditer(text)])
    if not random and not short:
        return passwords
    places = [m.span() for m in ENDPOINT.finditer(text)]
    random, short = ([w for w in c if _last_before(places, w[0] + 1)[1] < w[1]] for c in (random, short))
    hosts, named = [s for s, _ in places], [m.start() for m in IDENTIFIER.finditer(text)]
    ids = sorted(named + [s for s, kind, _ in strong if kind == 1] + [s for s, _ in short])
    others = sorted(named + [s for s, kind, _ in strong if kind != 1] + [s for s, _ in random + passwords])
    return passwords + [w for c, parts in ((random, ids), (short, others)) for w in c if near(parts, w) and near(hosts, w)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of credentials in whole texts.

    Returns one row per input row: ``doc_id`` and ``found``, an array of
    ``(kind, start, end)`` in code points, end exclusive, ordered by start and
    then by kind: assign, access, hex, linked.  Null texts count as empty and
    give an empty array.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (*KINDS, "linked")
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strong = strong_secrets(text)
                spans = sorted(strong + [(s, 3, e) for s, e in linked_secrets(text, strong)])
                found.append([{"kind": kinds[k], "start": s, "end": e} for s, k, e in spans])
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(scan, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, place and a digest of the secrets in every document."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("found", lambda s: s["kind"] != "linked")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(joined(strong).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))
