"""A corpus stored as a directory tree, read and written as a table of files.

Spark's ``binaryFile`` source skips empty files and names starting with '.'
or '_' (so ``.github/`` and quarantine folders vanish) and fails on names
with ':'.  ``read_file_tree`` lists the tree in rounds on the executors
and reads every file there; the Python data source (``markloom_files``)
writes one file per row from the executors.  Both go through
``pyarrow.fs``, so the folder may be local, HDFS or an object store.

Table schema: ``path`` (relative, '/'-separated), ``length`` (bytes),
``content`` (binary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    WriterCommitMessage,
)

SCHEMA = "path string, length bigint, content binary"
FORMAT = "markloom_files"

# A read task gets about this many bytes of files.
TARGET_SPLIT_BYTES = 128 * 1024 * 1024


def _filesystem(uri: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(uri)


class _Written(WriterCommitMessage):
    def __init__(self, files: int):
        self.files = files


class _TreeWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, iterator) -> _Written:
        fs, base = _filesystem(self.root)
        base = base.rstrip("/")
        made = set()
        n = 0
        for row in iterator:
            rel = row["path"]
            if rel.startswith("/") or ".." in rel.split("/"):
                raise ValueError(f"unsafe relative path {rel!r}")
            target = f"{base}/{rel}"
            parent = target.rsplit("/", 1)[0]
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            with fs.open_output_stream(target) as f:
                f.write(bytes(row["content"] or b""))
            n += 1
        return _Written(n)


class FileTreeSource(DataSource):
    """``df.write.format("markloom_files").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def _root(self) -> str:
        root = self.options.get("path")
        if not root:
            raise ValueError("a folder path is required")
        return root

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _TreeWriter(self._root())


def register(spark: SparkSession) -> None:
    from markloom.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FileTreeSource)


def write_file_tree(files: DataFrame, folder: str) -> None:
    """Write each (path, content) row as a file at ``folder/path``, on the executors."""
    register(files.sparkSession)
    files.select("path", "content").write.format(FORMAT).mode("append").save(folder)


LISTING_SCHEMA = "kind string, path string, length bigint"

# A listing task walks its subtrees until it has seen this many entries.
LIST_BUDGET = 100_000

# A read batch holds files up to about this many bytes.
READ_BATCH_BYTES = 64 * 1024 * 1024


def _directory_lister(root: str, budget: int):
    """mapInPandas function: files below each given directory, and directories left to list.

    A task walks the subtrees of its directories breadth-first until it has
    listed ``budget`` entries; directories it has not reached are returned
    for the next level, so small trees take one pass and large ones fan out.
    """

    def list_directories(batches):
        from collections import deque

        import pandas as pd
        from pyarrow import fs as pafs

        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for batch in batches:
            kinds, paths, sizes = [], [], []
            queue, seen = deque(batch["dir"]), 0
            while queue and seen < budget:
                rel = queue.popleft()
                where = f"{base}/{rel}" if rel else base
                for info in fs.get_file_info(pafs.FileSelector(where, recursive=False)):
                    seen += 1
                    name = info.path[len(base) + 1:]
                    if info.type == pafs.FileType.Directory:
                        queue.append(name)
                    elif info.type == pafs.FileType.File:
                        kinds.append("f")
                        paths.append(name)
                        sizes.append(info.size or 0)
            for rel in queue:
                kinds.append("d")
                paths.append(rel)
                sizes.append(None)
            yield pd.DataFrame(
                {"kind": kinds, "path": paths, "length": pd.array(sizes, dtype="Int64")}
            )

    return list_directories


def _file_reader(root: str):
    """mapInPandas function: (path, length) rows to (path, length, content), in bounded batches."""

    def read_files(batches):
        import pandas as pd

        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for batch in batches:
            names, lengths, contents, held = [], [], [], 0
            for name in batch["path"]:
                with fs.open_input_stream(f"{base}/{name}") as f:
                    data = bytes(f.read())
                names.append(name)
                lengths.append(len(data))
                contents.append(data)
                held += len(data)
                if held >= READ_BATCH_BYTES:
                    yield pd.DataFrame({"path": names, "length": lengths, "content": contents})
                    names, lengths, contents, held = [], [], [], 0
            if names:
                yield pd.DataFrame({"path": names, "length": lengths, "content": contents})

    return read_files


def list_file_tree(spark: SparkSession, folder: str, budget: int = LIST_BUDGET) -> DataFrame:
    """(path, length) of every file below ``folder``, listed by the executors.

    The tree is walked in rounds: each directory of the current round is
    walked by some task up to a budget of entries, the files found are kept
    and the directories not reached form the next round.  Each round is
    checkpointed, so the driver only ever holds a row count, never the
    listing.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    from markloom.session import ensure_checkpoint_dir, ship_package

    ensure_checkpoint_dir(spark)
    ship_package(spark)
    width = spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "dir string")
    rounds = []
    while True:
        listed = (
            frontier.repartition(width)
            .mapInPandas(_directory_lister(folder, budget), LISTING_SCHEMA)
            .checkpoint(eager=True)
        )
        rounds.append(listed.filter(F.col("kind") == "f").select("path", "length"))
        frontier = listed.filter(F.col("kind") == "d").select(F.col("path").alias("dir"))
        if frontier.limit(1).count() == 0:
            break
    return reduce(lambda a, b: a.unionByName(b), rounds)


def read_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: hidden, underscore and empty files included.

    Listing and reading both run on the executors; read tasks get about
    ``TARGET_SPLIT_BYTES`` of files each.
    """
    from pyspark.sql import functions as F

    files = list_file_tree(spark, folder)
    total = files.agg(F.sum("length")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-total // TARGET_SPLIT_BYTES))
    return files.repartition(parts).mapInPandas(_file_reader(folder), SCHEMA)
