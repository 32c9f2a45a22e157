"""Benchmark passages against a comparison at every place; all texts are made up for the tests."""

import random

import pytest

from markloom.llm import decontaminate
from markloom.llm.decontaminate import leaked_passages, without_leaks

WORDS = [f"w{i}" for i in range(60)]


def brute_force(docs, items):
    best = {}
    for item, text in items:
        own = text.lower().split()
        span = min(len(own), 15)
        allowed = 2 if len(own) >= 15 else min(2, len(own) // 5)
        for doc, whole in docs:
            theirs = whole.lower().split()
            for shift in range(-len(own), len(theirs)):
                equal = [0 <= shift + i < len(theirs) and theirs[shift + i] == w for i, w in enumerate(own)]
                starts = [i for i in range(len(own) - span + 1) if sum(equal[i:i + span]) >= span - allowed]
                if own and starts:
                    at = [i for i in range(starts[0], starts[-1] + span) if equal[i]]
                    found = (at[-1] - at[0] + 1, len(at), -(shift + at[0]))
                    best[doc, item] = max(best.get((doc, item), found), found)
    return {(d, i, -s, n, e) for (d, i), (n, e, s) in best.items()}


@pytest.mark.parametrize("broadcast", [500_000, 10])
def test_items_of_every_length_are_found_with_changed_words(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast)
    rng = random.Random(broadcast)
    items = [(n, " ".join(rng.choices(WORDS, k=n))) for n in range(1, 31)]
    docs = []
    for n, text in items:
        for changes in range(3):
            copy = text.split()
            for at in rng.sample(range(n), min(n, changes)):
                copy[at] = "changed"
            docs.append((10 * n + changes, " ".join(rng.choices(WORDS, k=12) + copy + rng.choices(WORDS, k=rng.randint(0, 9)))))
    table = spark.createDataFrame([(*d, "w", "s") for d in docs], "doc_id long, text string, words string, seed string")
    bench = spark.createDataFrame([(i, f" {t}\n", "a") for i, t in items] + [(99, " \n", "a")], "item_id long, text string, allowed string")
    got = {tuple(r[c] for c in ("doc_id", "item_id", "start_word", "n_words", "n_equal")) for r in leaked_passages(table, bench).collect()}
    assert got == brute_force(docs, items)
    assert {(10 * n + c, n) for n in range(10, 31) for c in range(3)} <= {r[:2] for r in got}


def test_short_copies_are_no_reason_to_drop_a_document(spark):
    docs = spark.createDataFrame([(1, "of the people"), (None, "a b c d e f g h i"), (2, "x a b c d e f g h i"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "the people"), (2, "A b c d e f g h i")], "item_id long, text string")
    assert {r["doc_id"] for r in without_leaks(docs, bench).collect()} == {1, None, 3}
