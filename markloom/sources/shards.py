"""Scans of source-file shards and of the root exclusion list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.functions.paths import shard_index
from markloom.functions.text import strip_ws

CONTENT = "content"
PATH = "max_stars_repo_path"
REPO = "max_stars_repo_name"
SOURCE_COLUMNS = (CONTENT, PATH, REPO)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail while the plan is built when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; it has {df.columns}")
    return df


def with_row_identity(df: DataFrame, base: str | None = None) -> DataFrame:
    """Add ``shard`` and ``row_idx`` from the file metadata when the rows lack them.

    Rows delivered as separate shard files are identified by the file they came
    from and their position in it, which Spark exposes through ``_metadata``.
    """
    if "shard" in df.columns and "row_idx" in df.columns:
        return df
    name = F.col("_metadata.file_path")
    if base:
        name = F.regexp_replace(name, "^.*?" + base.rstrip("/") + "/", "")
    return df.select(
        name.alias("shard"), F.col("_metadata.row_index").alias("row_idx"), *df.columns
    )


def read_shards(spark: SparkSession, *paths: str) -> DataFrame:
    """All rows of one or more shard files or folders, every column kept."""
    df = spark.read.parquet(*paths)
    return require_columns(with_row_identity(df), SOURCE_COLUMNS)


def shards_below(df: DataFrame, top: int, prefix: str | None = None) -> DataFrame:
    """Rows whose shard index (the NNNNN of 'train-NNNNN-of-…') is below ``top``.

    With ``prefix``, the text before the five-digit index, the scan also gets a
    plain comparison that lets it skip row groups of later shards.
    """
    if prefix is not None:
        df = df.filter(F.col("shard") < f"{prefix}{top:05d}")
    return df.filter(shard_index(F.col("shard")) < F.lit(top))


def list_shard_files(spark: SparkSession, folder: str, top: int) -> list[str]:
    """Shard files of a folder with index below ``top``; a listing, no data is read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    import re

    keep = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = re.search(r"train-(\d+)-of-", name)
        if m and int(m.group(1)) < top:
            keep.append(status.getPath().toString())
    return sorted(keep)


def read_shard_range(spark: SparkSession, folder: str, top: int) -> DataFrame:
    """Read only the shard files numbered 0 .. top-1 of a folder of shards."""
    files = list_shard_files(spark, folder, top)
    if not files:
        raise FileNotFoundError(f"no shard below {top} in {folder}")
    df = spark.read.parquet(*files)
    return with_row_identity(df, folder)


def load_exclusions(lines: DataFrame, column: str = "value") -> DataFrame:
    """Root names to exclude: each line trimmed, lower-cased, blanks dropped, distinct."""
    name = F.lower(strip_ws(F.col(column)))
    return lines.select(name.alias("root")).filter(F.col("root") != "").distinct()


def read_exclusion_file(spark: SparkSession, path: str) -> DataFrame:
    """A plain list file, one root name per line."""
    return load_exclusions(spark.read.text(path))
