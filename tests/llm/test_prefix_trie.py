import hashlib
from collections import defaultdict

import numpy as np
import pytest

from plantpulse.llm.prefix_trie import prefix_trie, ranked
from plantpulse.llm.queries import conversation_trie

from .ranges import many_tasks

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie_of(conversations):
    """The rows of the report, from every beginning of every conversation."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()}


def made_up_chats():
    """Chats made up for the test: shared beginnings, copies, one with very many turns and one with very many branches."""
    rng = np.random.default_rng(5)
    chats = {c: tuple(("user" if i % 2 else "", "é" * int(rng.integers(1, 3))) for i in range(int(rng.integers(0, 7)))) for c in range(0, 400, 2)}
    chats |= {c: (("user", "hello"),) for c in range(1001, 1200)}
    chats |= {c: (("user", "hello"), ("bot", str(c))) for c in range(2001, 2200)}
    return chats | {7: tuple(("user", str(i % 3)) for i in range(1500)), 9: tuple(("user", str(i % 3)) for i in range(1200))}


@pytest.mark.parametrize("spread", [False, True])
def test_same_as_all_beginnings(spark, spread):
    chats = made_up_chats()
    rows = [(c, i * 3 if i else None, role or None, text, "clash") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no chat", ""))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*chats, 7, None]], "conv_id long")
    if spread:
        with many_tasks(spark):
            found = conversation_trie(turns, ids).collect()
    else:
        found = conversation_trie(turns, ids).collect()
    assert len(found) == len(trie_of(chats)) and set(map(tuple, found)) == trie_of(chats)


@pytest.mark.parametrize("at_once", [0, 1000])
def test_ranks_a_list_in_any_order(spark, at_once):
    order = [int(i) << 32 for i in np.random.default_rng(8).permutation(300)]
    arcs = spark.createDataFrame([(arc, following, "x") for arc, following in zip(order, [*order[1:], None])], "arc long, next long, more string")
    assert {r.arc: r.left for r in ranked(arcs, at_once).collect()} == {arc: 299 - i for i, arc in enumerate(order)}


def test_repeated_rows_and_equal_turns_are_turns(spark):
    rows = [(1, 1, "user", "a", ""), (1, 1, "user", "a", ""), (2, None, None, None, ""), (2, 5, "user", "b", "")]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    nodes = sorted((r.conv_id, r.depth, r.n_convs) for r in trie.nodes.collect())
    assert nodes == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)]
    assert trie.ends.count() == 2


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).nodes.count() == 0
    assert conversation_trie(empty, empty.select("conv_id")).count() == 0
