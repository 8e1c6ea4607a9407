"""Chat turns here are made up for the tests."""
import hashlib
import random
from collections import defaultdict

import pytest

from thermoflux.llm import prefix_trie

SHAPE = "conv_id long, turn long, role string, text string, depth string"  # the last clashes with a result


def turns():
    draw = random.Random(4)
    rows = []
    for conv in range(120):
        talk = [f"say {draw.choice('abc')}" for _ in range(draw.choice([1, 2, 3, 5, 9]))] if conv % 4 else ["say a", "say b", "é😀"]
        rows += [(conv, k, ("user", "assistant")[k % 2], text, "x") for k, text in enumerate(talk)]
    rows += [(200, k, "user", f"long {k // 40}", "x") for k in range(300)] + [(201, k, "user", f"long {k // 40}", "x") for k in range(170)]
    return rows + [(300, None, None, None, "x"), (300, 0, "user", "after a turn without number", "x"), (None, 0, "user", "no conversation", "x")]


def by_hand(rows, ids):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(x[2:] for x in sorted(talks[conv])) for conv in sorted({*talks, *ids})}
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        ends[talk].append(conv)
        for k in range(len(talk) + 1):
            members[talk[:k]].append(conv)
            below[talk[:k - 1]] |= {talk[:k]} if k else set()
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += not below[node]
            saved[node[:k]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return [(own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(below[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items()]


@pytest.mark.parametrize("most", [1 << 20, 50])
def test_every_beginning_is_a_node(spark, most):
    extra = spark.createDataFrame([(7000,), (3,)], "conv_id long")
    found = prefix_trie.shared_prefixes(spark.createDataFrame(turns(), SHAPE).repartition(3), extra, most).collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_hand(turns(), [7000, 3]), key=str)


def test_empty_table(spark):
    assert prefix_trie.shared_prefixes(spark.createDataFrame([], SHAPE)).count() == 0


def test_fattest_number_of_an_interval():
    for low in range(40):
        for high in range(low + 1, 41):
            assert prefix_trie.fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)
