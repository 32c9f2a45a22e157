"""Ranked search against a plain loop over all documents; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from markloom.llm import ranked_search

SCHEMA = "doc_id long, text string, term string, score string, ids string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, k):
    counted = [(i, c) for i, t in docs if i is not None and (c := Counter(terms(t)))]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query & set(c)
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def run(spark, docs, items, *options):
    table = spark.createDataFrame([(*r, "t", "s", "i") for r in docs], SCHEMA)
    asked = spark.createDataFrame([(*r, "r") for r in items], "item_id long, text string, rank string")
    return sorted(map(tuple, ranked_search.ranked_documents(table, asked, *options).collect()), key=str)


def corpus(rng, n):
    """Texts in which some words are very common and most are rare."""
    return [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.choice([1, 5, 40, 300])))) for i in range(n)]


ODD = [
    (None, "w1 w2 without a number"), (900, None), (901, ""), (902, " \t-\0"), (903, "W1,w1;É é ß日本"), (903, "W1,w1;É é ß日本"),
    (904, "w7 " * 200_000), (905, "a b w3"),
]


@pytest.mark.parametrize("shard, block", [(65_536, 1_000_000), (50, 40)])
def test_best_documents_equal_a_full_scan(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    rng = random.Random(11)
    docs = corpus(rng, 400) + ODD
    docs += [(1000 + i, docs[5][1]) for i in range(30)]
    items = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 450}" for _ in range(rng.choice([1, 3, 25])))) for i in range(25)]
    items += [(50, None), (51, "unheard of"), (52, "É 日本"), (None, "w1 w5"), (53, "W3"), (53, "w4")]
    assert run(spark, docs, items, 10, block) == brute_force(docs, items, 10)


def test_pairs_bound_more_tightly_than_single_terms_and_never_too_low():
    """Two common terms that avoid each other reach less together than their single bounds say."""
    rng = np.random.default_rng(2)
    doc = np.concatenate([np.arange(0, 100), np.arange(90, 200), np.arange(0, 200, 2)])
    term = np.repeat([0, 1, 2], [100, 110, 100])
    shard = ranked_search.Shard(np.arange(200), doc, term, rng.integers(1, 1000, len(doc)), 3)
    dense = np.zeros((3, 200), np.int64)
    for t in range(3):
        held, values = shard.postings(t)
        dense[t, held] = values
    assert shard.pair_bound(0, 1) < shard.highest[0] + shard.highest[1]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        bounds = shard.bounds(order)
        assert all(b >= dense[order[:i]].sum(axis=0).max(initial=0) for i, b in enumerate(bounds))


def test_empty_tables_match_nothing(spark):
    assert run(spark, [], [(1, "w1")]) == run(spark, [(1, "w1")], []) == run(spark, [(1, "!")], [(1, "w1")]) == []
