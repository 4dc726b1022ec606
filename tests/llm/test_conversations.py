"""The prefix tree of made-up conversations against plain recomputation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from gridlake.llm.conversations import ID_BITS, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, block string, key_a int, place int"


def tree_of(conversations):
    """Every node from its definition; ``conversations`` maps ids to sequences of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, m in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(m) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node],
             saved[node], digest(node)) for node, m in members.items()}


@pytest.fixture(scope="module")
def conversations():
    """Shared beginnings, copies beyond one range of ids, lengths around the column blocks, and one very long."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no", "", "é" * 9, "why?"]))
    base = tuple(turn() for _ in range(300))
    out = {c: base[:rng.choice([0, 1, 7, 8, 9, 16, 17, 40])] + tuple(turn() for _ in range(rng.choice([0, 0, 1, 9])))
           for c in range(1, 120)}
    return out | {1000 + c: base[:3] for c in range(3 << ID_BITS)} | {5000: base, -7: base[:8], 2 ** 60: base[:8]}


def test_tree_equals_recomputation(spark, conversations):
    rows = [(c, i, r or None, t or None, "x", 1, 2) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "without a conversation", "x", 1, 2))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 5000]], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), conversations=ids).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == tree_of(conversations)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "b"), (2, 6, "user", "b")]
    got = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    a, b = ("user", "a"), ("user", "b")
    assert set(map(tuple, got)) == tree_of({1: (a, b), 2: (a, b, b)})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
