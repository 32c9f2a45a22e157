import itertools
import os
import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from markloom.operators import copies
from markloom.operators.copies import (
    band_keys, candidate_pairs, copy_clusters, near_duplicate_clusters, shingle_hashes, words,
)
from markloom.plans import xml_corpus as Q
from markloom.plans.sql_common import XML_CANDIDATES
from tests.conftest import data_root
from tests.oracle import duck


def union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_content = defaultdict(set)
    for repo, content in pairs:
        by_content[content].add(repo)
        find(repo)
    for repos in by_content.values():
        first, *rest = sorted(repos)
        for other in rest:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for repo in parent:
        members[find(repo)].append(repo)
    return {r: (min(m), len(m)) for m in members.values() for r in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_clusters_match_union_find(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = duck(base).sql(
        "select distinct max_stars_repo_name, content from repo_files "
        "where content is not null and max_stars_repo_name is not null"
    ).fetchall()
    got = {r[0]: (r[1], r[2]) for r in Q.copy_clusters_query(spark, base).collect()}
    assert got == union_find_clusters(rows)


def test_copy_clusters_chain(spark):
    # Made-up repositories: a-b share x, b-c share y, d is alone.
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("e", None)]
    df = spark.createDataFrame(rows, "max_stars_repo_name string, content string")
    got = {tuple(r) for r in copy_clusters(df).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)}


def shingles(text):
    words = text.split()
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_pairs(docs, low=0.6):
    sets = [(p, shingles(c)) for p, c in docs if c is not None]
    sets = [(p, s) for p, s in sets if s]
    out = {}
    for (p, a), (q, b) in itertools.combinations(sets, 2):
        j = len(a & b) / len(a | b)
        if j >= low:
            out[tuple(sorted((p, q)))] = j
    return out


def linked(keys, pairs):
    """Smallest member and size of each key's component."""
    group = {k: {k} for k in keys}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    return {k: (min(g), len(g)) for k, g in group.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_clusters_against_all_pairs(spark, folder):
    base = os.path.join(data_root(), folder)
    docs = duck(base).sql(XML_CANDIDATES + " select corpus_path, content from corpus").fetchall()
    exact = brute_pairs(docs)
    got = {r.corpus_path: (r.cluster, r.size) for r in Q.near_duplicate_clusters_query(spark, base).collect()}
    assert set(got) == {p for p, _ in docs}
    want = [k for k, v in exact.items() if v >= 0.8]
    assert sum(got[a][0] == got[b][0] for a, b in want) >= 0.95 * len(want)
    inside = [(a, b) for a, b in exact if got[a][0] == got[b][0]]
    assert got == linked(got, inside)


def test_near_duplicate_clusters_by_hand(spark):
    # Made-up documents: an edited copy, a byte-identical copy, and short texts.
    base = " ".join(f"w{i}" for i in range(60))
    rows = [("a", base), ("b", base.replace("w30", "changed")), ("c", base), ("d", "too short"), ("e", "too short")]
    df = spark.createDataFrame(rows, "corpus_path string, content string")
    got = {tuple(r) for r in near_duplicate_clusters(df).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)}


def versions(rng, n, common=200, changed=8):
    """Made-up copies of one text, each with words of its own in a few places."""
    out = []
    for i in range(n):
        text = [f"w{k}" for k in range(common)]
        for at in rng.sample(range(common), changed if i % 2 else 2):
            text[at] = f"v{i}x{at}"
        out.append((f"v{i:04d}", " ".join(text)))
    return out


def test_many_versions_of_a_text_make_a_linear_number_of_pairs(spark):
    def pairs(n):
        docs = spark.createDataFrame(versions(random.Random(1), n), "digest string, content string")
        hashes = docs.select("digest", words(F.col("content")).alias("w")).select("digest", shingle_hashes(F.col("w")).alias("sh"))
        buckets = hashes.select("digest", F.posexplode(band_keys(F.col("sh"))).alias("band", "bucket"))
        return candidate_pairs(buckets, 0.8, crowded=8).count()

    few, many = pairs(300), pairs(1200)
    assert many < 6 * few and many < 1200 * 40


def test_versions_in_crowded_buckets_share_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(copies, "candidate_pairs", partial(candidate_pairs, crowded=8))
    rng = random.Random(4)
    docs = versions(rng, 250) + [(f"z{i}", " ".join(f"u{i}w{k}" for k in range(50))) for i in range(20)]
    df = spark.createDataFrame(docs, "corpus_path string, content string")
    got = {r.corpus_path: (r.cluster, r.size) for r in near_duplicate_clusters(df).collect()}
    exact = brute_pairs(docs)
    want = [k for k, v in exact.items() if v >= 0.8]
    assert len(want) > 5000 and sum(got[a][0] == got[b][0] for a, b in want) >= 0.95 * len(want)
    assert got == linked(got, [(a, b) for a, b in exact if got[a][0] == got[b][0]])
    assert all(got[f"z{i}"] == (f"z{i}", 1) for i in range(20))


def test_family_classifier_accuracy(spark, sf001):
    from markloom.operators import extract as X
    from markloom.operators.family_model import family_predictions

    gated = (
        X.classify(Q.source_rows(spark, sf001)).filter("passes_gate")
        .select("shard", "row_idx", "family", "content").dropDuplicates(["shard", "row_idx"])
    )
    scored = family_predictions(gated).cache()
    test = scored.filter("is_test").agg(
        F.count("*").alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc")
    ).first()
    assert test.n > 20 and test.acc >= 0.95
    assert scored.count() == gated.count()
    assert scored.filter(~F.col("predicted").isin("dita", "docbook", "jats", "tei", "html")).count() == 0


def test_copy_clusters_long_chain_converges(spark):
    # Made-up chain of 150 repositories, each sharing one file with the next,
    # longer than any fixed number of propagation rounds would cover.
    names = [f"r{i:04d}" for i in range(150)][::-1]
    rows = [(names[i], f"c{i}") for i in range(149)] + [(names[i + 1], f"c{i}") for i in range(149)]
    df = spark.createDataFrame(rows, "max_stars_repo_name string, content string")
    got = {tuple(r) for r in copy_clusters(df).collect()}
    assert got == {(n, "r0000", 150) for n in names}
