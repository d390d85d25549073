"""The conversation trie against one built turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

from carelake.llm.prefix_trie import prefix_trie

# All turns in this file are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected_nodes(conversations):
    """Nodes by the tuple of turns that leads to them."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in members:
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return Counter(
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    )


def found_nodes(spark, conversations):
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return Counter(tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect())


def test_nodes_equal_a_plain_trie(spark):
    draw = random.Random(8)
    conversations = {i: [("user", draw.choice(["a", "bé", ""])) for _ in range(draw.randint(0, 6))] for i in range(150)}
    assert found_nodes(spark, conversations) == expected_nodes(conversations)


def test_long_chains_and_snapshots_of_one_conversation(spark):
    long = [("user", f"turn {i}") for i in range(45)]
    conversations = {100 - d: long[:d] for d in (*range(0, 45, 3), 45)} | {200 + d: [*long[:d], ("user", "off")] for d in (7, 20, 44)}
    assert found_nodes(spark, conversations) == expected_nodes(conversations)


def test_odd_rows(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,), (2,)], "conv_id long")
    turns = spark.createDataFrame([(1, None, None, None, "x"), (None, 1, "user", "lost", "x")], SCHEMA)
    rows = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in prefix_trie(turns, ids).collect()}
    assert rows == {(1, 0): (2, 1, 1, 0), (1, 1): (1, 0, 1, 0)}
    assert prefix_trie(turns.limit(0), ids.limit(0)).count() == 0
