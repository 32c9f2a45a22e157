"""Element nesting, topic training pairs, license conflicts and the import of a stored tree."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from markloom.operators.corpus_tree import import_corpus_tree, read_sidecar
from markloom.operators.licenses import license_conflicts
from markloom.operators.render import topic_training_pairs
from markloom.plans import xml_corpus as X
from markloom.sources.editions import publish
from tests.conftest import data_root
from tests.oracle import assert_same, duck

HEAD = '<!DOCTYPE topic PUBLIC "-//OASIS//DTD DITA Topic//EN" "t.dtd">'
SOURCE = ("shard string, row_idx long, content string, max_stars_repo_path string, "
          "max_stars_repo_name string, max_stars_repo_licenses array<string>")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_conflicts_match_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(X.license_conflicts_query(spark, base), duck(base), X.LICENSE_CONFLICTS_SQL)


def test_license_conflicts_by_hand(spark):
    text = HEAD + "<topic/>"
    rows = [
        ("s", 0, text, "a.dita", "o/one", ["MIT", "MIT", None]),
        ("s", 0, text, "a.dita", "o/one", ["MIT", "MIT", None]),
        ("s", 1, text, "a.dita", "o/two", ["mit", "GPL-3.0"]),
        ("s", 2, text, None, None, ["BSD"]),
        ("s", 3, text, "a.dita", "o/none", []),
        ("s", 4, text + " ", "b.dita", "o/one", ["MIT"]),
        ("s", 5, None, None, "o/six", ["X"]),
    ]
    names = spark.createDataFrame([("tip",)], "root string")
    got = {r.corpus_path.split("/", 3)[3]: tuple(r)[1:] for r in license_conflicts(spark.createDataFrame(rows, SOURCE), names).collect()}
    assert got == {
        "o/one/a.dita": (["MIT"], ["BSD", "GPL-3.0", "mit"], 1),
        "o/two/a.dita": (["GPL-3.0", "mit"], ["BSD", "MIT"], 1),
        "o/none/a.dita": ([], ["BSD", "GPL-3.0", "MIT", "mit"], 2),
    }


def test_workers_get_topics_in_small_batches(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(64 << 20))
    try:
        docs = spark.range(40, numPartitions=1).select(F.lit("p").alias("corpus_path"), F.lit("topic").alias("root"), F.repeat(F.lit("x"), 200_000).alias("content"))
        topic_training_pairs(docs)
        together = pandas_udf(lambda texts: texts.str.len() * 0 + len(texts), "long")
        assert docs.select(together("content").alias("n")).agg(F.max("n")).first()[0] <= 12
    finally:
        spark.conf.set(limit, before)


def test_topic_training_pairs(spark):
    topic = HEAD + ("<topic id='t'><title>Pump setup</title><body><p>Close the <b>red</b> valve.</p>"
                    "<fig><title>Valve</title></fig><p>Open &amp; rinse.</p></body></topic>")
    docs = [("good.dita", "topic", topic), ("broken.dita", "topic", HEAD + "<topic>"), ("map.dita", "map", "<map/>")]
    got = {r.corpus_path: r for r in topic_training_pairs(spark.createDataFrame(docs, "corpus_path string, root string, content string")).collect()}
    good = got["good.dita"]
    assert (good.outcome, good.stage, good.message) == ("pair", None, None)
    for text in (good.messy.lower(), good.simplified.lower()):
        places = [text.index(w) for w in ("pump setup", "close the", "red", "valve.", "open", "rinse")]
        assert places == sorted(places)
    assert [(got[p].outcome, got[p].stage) for p in ("broken.dita", "map.dita")] == [("failure", "parse"), ("failure", "convert")]
    assert got["broken.dita"].message and got["broken.dita"].messy is None


def test_edition_without_rows_keeps_its_columns(spark, scratch_dir):
    stored = publish(spark.createDataFrame([], "kind string, n long"), scratch_dir, "kind")
    assert set(stored.columns) == {"kind", "n"} and stored.count() == 0


def test_read_sidecar():
    assert read_sidecar(b'{"max_stars_count": 5.0}') == ('{"max_stars_count": 5.0}', 5)
    assert read_sidecar(b'{"max_stars_count": 7}')[1] == 7
    for value in (b"5.5", b"true", b'"5"', b"null", b"1e999", b"1" + b"0" * 5000):
        text, stars = read_sidecar(b'{"max_stars_count": ' + value + b"}")
        assert text and stars is None
    for broken in (b"", b"[1]", b"{'a': 1}", b'{"a": NaN}', b'{"a": 1} x', b'{"a": "\xff"}'):
        assert read_sidecar(broken) == (None, None)


def test_import_corpus_tree(spark):
    files = {
        "xml/dita/topic/o/r/docs/a.dita": b"\xef\xbb\xbf<topic/>",
        "xml/dita/topic/o/r/docs/a.dita.json": b'{"max_stars_count": 3}',
        "xml/tei/tei.2/o/r/b.xml": b"\xff",
        "xml/tei/tei.2/o/r/b.xml.json": b"[]",
        "text/o/r/data.json": b"{}",
        "text/o/r/data.json.json": b"{}",
        "text/o/r/README": b"",
        "xml/__BAD/x/o/r/c.xml": b"<c/>",
        "xml/dita/topic/o/short.dita": b"<c/>",
        "notes.txt": b"n",
    }
    rows = [(p, len(c), bytearray(c)) for p, c in files.items()]
    got = sorted(tuple(r) for r in import_corpus_tree(spark.createDataFrame(rows, "path string, length long, content binary")).collect())
    assert got == [
        ("text/o/r/README", None, None, "o/r", "README", 0, "", "missing", None, None),
        ("text/o/r/data.json", None, None, "o/r", "data.json", 2, "{}", "ok", "{}", None),
        ("xml/dita/topic/o/r/docs/a.dita", "dita", "topic", "o/r", "docs/a.dita", 11, "﻿<topic/>", "ok", '{"max_stars_count": 3}', 3),
        ("xml/tei/tei.2/o/r/b.xml", "tei", "tei.2", "o/r", "b.xml", 1, None, "broken", None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edition_changes_match_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(X.edition_changes_query(spark, base), duck(base), X.EDITION_CHANGES_SQL)
    assert X.edition_changes_query(spark, base, X.extract_xml_corpus_query(spark, base)).count() == 0
