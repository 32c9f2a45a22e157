"""The tree of shared openings against a plain recursive tree; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from markloom.llm import prefix_tree
from markloom.llm.prefix_tree import CHUNK

SCHEMA = "conv_id long, turn long, role string, text string, node_conv string, depth string, k1 string"


def table(spark, rows):
    """Turns with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "n", "d", "k") for r in rows], SCHEMA)


def brute_force(rows, silent=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in silent if c not in turns}
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else -1, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    )


def result(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def random_turns(seed, conversations, longest, texts):
    rng = random.Random(seed)
    return [
        (c, t, rng.choice(["user", "assistant"]) if t > 2 else "user", rng.choice(texts))
        for c in range(conversations) for t in range(rng.randint(1, longest))
    ]


@pytest.mark.parametrize("task_nodes", [50_000, 20])
def test_every_opening_has_the_totals_of_its_subtree(spark, task_nodes):
    rows = random_turns(5, 60, 7, ["a", "b", "é"])
    rows += [(100, None, None, None), (100, None, "user", "x"), (100, 0, "user", ""), (101, 4, "user", "tie"), (101, 4, "user", "tie")]
    rows += [(None, 1, "user", "belongs to no conversation"), (-7, 1, "user", "a"), (102, 1, "user", "long " * 20_000)]
    silent = spark.createDataFrame([(7,), (500,), (501,), (None,)], "conv_id long")
    got = prefix_tree.prefix_tree(table(spark, rows), silent, task_nodes)
    assert result(got) == brute_force(rows, [7, 500, 501])


def test_a_deep_chain_is_split_in_the_middle(spark):
    """One conversation longer than a chunk, its copy, and one that leaves it halfway."""
    long = [(t, "user", f"turn {t}") for t in range(CHUNK + 300)]
    rows = [(c, *t) for c in (1, 2) for t in long] + [(3, *t) for t in long[:700]] + [(3, 700, "user", "something else")]
    assert result(prefix_tree.prefix_tree(table(spark, rows), task_nodes=1000)) == brute_force(rows)


def test_a_crowded_opening_is_looked_up_apart(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "CROWD", 10)
    rows = [(c, t, "user", "same" if t == 0 else f"{c % 30}") for c in range(90) for t in range(2)]
    assert result(prefix_tree.prefix_tree(table(spark, rows))) == brute_force(rows)


def test_conversations_without_turns_are_a_root_alone_and_none_give_no_row(spark):
    silent = spark.createDataFrame([(4,), (9,)], "conv_id long")
    assert result(prefix_tree.prefix_tree(table(spark, []), silent)) == brute_force([], [4, 9])
    assert prefix_tree.prefix_tree(table(spark, [])).count() == 0
