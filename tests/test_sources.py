"""Shard scans with row identity from file metadata, shard ranges and exclusion lists."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from markloom.sources.shards import (
    read_exclusion_file,
    read_shard_range,
    read_shards,
)
from tests.oracle import spark_rows


def write_shards(table_path, folder, n):
    """Split a table into n shard files named like a published dataset, identity columns dropped."""
    table = pq.read_table(table_path).drop_columns(["shard", "row_idx"])
    os.makedirs(folder)
    step = -(-table.num_rows // n)
    names = []
    for i in range(n):
        name = f"train-{i:05d}-of-{n:05d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(folder, name))
        names.append(name)
    return names


def expected_rows(folder, names, prefix):
    rows = []
    for name in names:
        for idx, r in enumerate(pq.read_table(os.path.join(folder, name)).to_pylist()):
            rows.append((prefix(name), idx, r["max_stars_repo_path"], r["content"]))
    return rows


def test_read_shards_identifies_rows_by_file_and_position(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "shards")
    names = write_shards(os.path.join(sf001, "repo_files.parquet"), folder, 3)
    got = read_shards(spark, folder)
    assert got.filter(~got.shard.contains(folder)).count() == 0
    named = got.withColumn("shard", F.regexp_extract("shard", "([^/]+)$", 1))
    cols = ["shard", "row_idx", "max_stars_repo_path", "content"]
    want = expected_rows(folder, names, lambda n: n)
    assert spark_rows(named, cols) == spark_rows(spark.createDataFrame(want, cols))


def test_shard_range_reads_only_low_indices(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "shards")
    names = write_shards(os.path.join(sf001, "text_rows.parquet"), folder, 4)
    got = read_shard_range(spark, folder, 2)
    cols = ["shard", "row_idx", "max_stars_repo_path", "content"]
    want = expected_rows(folder, names[:2], lambda n: n)
    assert spark_rows(got, cols) == spark_rows(spark.createDataFrame(want, cols))


def test_exclusion_file_is_normalized(spark, scratch_dir):
    # A made-up list file: padding, upper case, blank lines and a repeat.
    path = os.path.join(scratch_dir, "exclude.txt")
    with open(path, "w") as f:
        f.write("  Topic\n\nMAP \n\t\ntopic\nbookmap\n")
    got = sorted(r.root for r in read_exclusion_file(spark, path).collect())
    assert got == ["bookmap", "map", "topic"]
