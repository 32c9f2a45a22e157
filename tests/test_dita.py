import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from markloom.plans import xml_corpus as Q_X

NS = 'xmlns:d="http://dita.oasis-open.org/architecture/2005/"'

# The topics below are made up for the tests.


def topic(body, root="concept", extra=""):
    return (
        f'<?xml version="1.0"?>\n<!DOCTYPE {root} PUBLIC "-//OASIS//DTD DITA Concept//EN" "c.dtd">\n'
        f'<{root} id="c" {NS}{extra}><title>T</title><conbody>{body}</conbody></{root}>'
    ).encode()


def tree_rows(base):
    return pq.read_table(os.path.join(base, "tree_files.parquet")).to_pandas()


def selected(base):
    df = tree_rows(base)
    keep = (
        df.path.str.startswith("xml/dita/")
        & (df.path.str.endswith(".dita") | df.path.str.endswith(".xml"))
        & (df.length >= 2048)
    )
    return df[keep]


def test_file_tree_keeps_names_spark_skips(spark, scratch_dir):
    from markloom.sources.file_tree import list_file_tree, read_file_tree, write_file_tree

    # Made-up files with names and contents that the binaryFile source drops.
    rows = [
        (".github/workflow.yml", b"on: push"),
        ("xml/__BAD/a.xml", b"<a>"),
        ("_top", b""),
        ("dir/with:colon.txt", b"\xff\xfe not utf-8"),
        ("dir/sub/empty", b""),
    ]
    files = spark.createDataFrame(rows, "path string, content binary")
    folder = os.path.join(scratch_dir, "tree")
    write_file_tree(files, folder)
    got = {r.path: (r.length, bytes(r.content)) for r in read_file_tree(spark, folder).collect()}
    assert got == {p: (len(c), c) for p, c in rows}
    listing = {r.path: r.length for r in list_file_tree(spark, folder).collect()}
    assert listing == {p: len(c) for p, c in rows}
    # A budget of two entries per task forces the walk over several rounds.
    small = {r.path: r.length for r in list_file_tree(spark, folder, budget=2).collect()}
    assert small == listing


# Made-up documents; the expected output is written out by hand.
DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'


def test_building_the_exclusion_report_does_not_read_the_source(spark, sf001, monkeypatch):
    rows = Q_X.source_rows(spark, sf001).withColumn("content", F.raise_error(F.lit("the source was read")).cast("string"))
    monkeypatch.setattr(Q_X, "source_rows", lambda *args: rows)
    report = Q_X.exclusion_impact_query(spark, sf001)
    with pytest.raises(Exception, match="the source was read"):
        report.collect()
