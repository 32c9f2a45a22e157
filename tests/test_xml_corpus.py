import pytest
from pyspark.sql import functions as F

from markloom.plans import xml_corpus as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.extract_xml_corpus_query, Q.EXTRACT_XML_CORPUS_SQL),
    (Q.family_root_summary_query, Q.FAMILY_ROOT_SUMMARY_SQL),
    (Q.classify_source_rows_query, Q.CLASSIFY_SOURCE_ROWS_SQL),
    (Q.doctype_catalog_query, Q.DOCTYPE_CATALOG_SQL),
    (Q.quarantine_report_query, Q.QUARANTINE_REPORT_SQL),
    (Q.overwritten_rows_query, Q.OVERWRITTEN_ROWS_SQL),
    (Q.shard_yield_query, Q.SHARD_YIELD_SQL),
    (Q.exclusion_impact_query, Q.EXCLUSION_IMPACT_SQL),
    (Q.load_exclusions_query, Q.LOAD_EXCLUSIONS_SQL),
    (Q.scan_shard_range_query, Q.SCAN_SHARD_RANGE_SQL),
    (Q.license_mix_query, Q.LICENSE_MIX_SQL),
    (Q.corpus_by_year_query, Q.CORPUS_BY_YEAR_SQL),
    (Q.repo_family_profile_query, Q.REPO_FAMILY_PROFILE_SQL),
    (Q.cross_repo_copies_query, Q.CROSS_REPO_COPIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    got = assert_same(query(spark, base), duck(base), sql)
    assert sum(got.values()) > 0


def test_shard_yield_law(spark, sf001):
    rows = Q.shard_yield_query(spark, sf001).collect()
    for r in rows:
        assert r.classified == r.excluded + r.quarantined + r.kept + r.superseded


def test_approx_distinct_roots_bounds(spark, sf001):
    con = duck(sf001)
    want = {
        r[0]: (r[1], r[2]) for r in con.sql(Q.APPROX_DISTINCT_ROOTS_SQL).fetchall()
    }
    got = {r.family: (r.roots, r.repos) for r in Q.approx_distinct_roots_query(spark, sf001).collect()}
    assert set(got) == set(want)
    for fam, (roots, repos) in want.items():
        for est, exact in zip(got[fam], (roots, repos)):
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_size_quantiles_rank_error(spark, sf001):
    corpus = Q.corpus(spark, sf001).select("family", "n_bytes").collect()
    sizes = {}
    for r in corpus:
        sizes.setdefault(r.family, []).append(r.n_bytes)
    for row in Q.approx_size_quantiles_query(spark, sf001).collect():
        values = sorted(sizes[row.family])
        n = len(values)
        assert row.documents == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sidecars_keep_every_column(spark, sf001):
    import json

    side = Q.metadata_sidecars_query(spark, sf001)
    corpus_paths = {r.corpus_path for r in Q.corpus(spark, sf001).select("corpus_path").collect()}
    rows = side.collect()
    assert {r.sidecar_path[: -len(".json")] for r in rows} == corpus_paths
    cols = set(spark.read.parquet(f"{sf001}/repo_files.parquet").columns)
    for r in rows[:50]:
        obj = json.loads(r.metadata)
        assert set(obj) == cols
        assert obj["content"] is None
        assert isinstance(obj["max_stars_repo_licenses"], list)


def test_gate_counts_code_points(spark):
    pad = "é" * 496
    rows = [(f"s{i}", i, text, "p.xml", "o/r") for i, text in enumerate([
        "x" * 496 + "<TEI>",
        "x" * 497 + "<TEI>",
        pad + "<TEI>",
        "🙂" * 497 + "<TEI>",
        "<!doctype topic PUBLIC 'OASIS'>",
        None,
    ])]
    df = spark.createDataFrame(rows, "shard string, row_idx long, content string, max_stars_repo_path string, max_stars_repo_name string")
    from markloom.operators.extract import classify

    got = [r.passes_gate for r in classify(df).orderBy("row_idx").collect()]
    assert got == [True, False, True, False, False, False]


def test_doctype_rules(spark):
    docs = [
        '<!-- <!DOCTYPE fake PUBLIC "x"> --><!DOCTYPE Topic PUBLIC "-//OASIS//DTD DITA Topic//EN" "t.dtd"><topic/>',
        '﻿<?xml version="1.0"?>\n<!DOCTYPE\n  book PUBLIC\n "-//OASIS//DTD DocBook XML V4.5//EN"\n "docbookx.dtd">',
        '<!DOCTYPE a [ <!ENTITY x "y"> ]><a/>',
        '<root/><!DOCTYPE late PUBLIC "OASIS">',
        '<!DOCTYPE book PUBLIC "-//OASIS//DTD DocBook XML V4.5//EN" "editable.dtd">',
        '<!DOCTYPE TEI.2 SYSTEM "http://www.tei-c.org/Lite/DTD/teixlite.dtd">',
    ]
    rows = [(f"s", i, d, "p.xml", "o/r") for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "shard string, row_idx long, content string, max_stars_repo_path string, max_stars_repo_name string")
    from markloom.operators.extract import classify

    got = [(r.root, r.family) for r in classify(df).orderBy("row_idx").collect()]
    assert got == [
        ("topic", "dita"),
        ("book", "docbook"),
        ("a", None),
        (None, None),
        ("book", "dita"),
        ("tei.2", "tei"),
    ]


def test_quarantine_and_paths(spark):
    from markloom.operators.extract import extract_xml_corpus, quarantine_report

    head = '<!DOCTYPE topic PUBLIC "-//OASIS//DTD DITA Topic//EN" "t.dtd"><topic/>'
    rows = [
        ("s1", 0, head, "./docs//a.dita", "o/r"),
        ("s1", 1, head, None, "o/r"),
        ("s1", 2, head, "a.dita", None),
        ("s1", 3, head, "/abs.dita", "o/r"),
        ("s1", 4, head, "../../x.dita", "o/r"),
        ("s2", 0, head, "docs/a.dita", "o/r"),
        ("s2", 0, head, "docs/a.dita", "o/r"),
    ]
    df = spark.createDataFrame(rows, "shard string, row_idx long, content string, max_stars_repo_path string, max_stars_repo_name string")
    names = spark.createDataFrame([("tip",)], "root string")
    corpus = extract_xml_corpus(df, names).collect()
    assert [(r.corpus_path, r.shard) for r in corpus] == [("xml/dita/topic/o/r/docs/a.dita", "s2")]
    reasons = {r.row_idx: r.reason for r in quarantine_report(df, names).collect()}
    assert reasons == {1: "null_path", 2: "null_repo", 3: "absolute_path", 4: "parent_segment"}
