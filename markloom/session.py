"""Session-level helpers: where tables live and where jobs may keep state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2_000_000

# Settings these jobs are planned around on a large cluster.  Hot keys are
# left to adaptive skew-join splitting where a join is the natural plan;
# stream deduplication keeps every seen path, so its state lives in RocksDB;
# input splits of 256 MiB keep scan tasks few without starving the cores;
# small Arrow batches bound what a Python worker holds at once; checkpoints that
# nothing refers to any more are cleaned up.
RECOMMENDED_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_recommended_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_SETTINGS`` to a session builder; the caller's own settings come after."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one Parquet dataset per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  When that is unset on a local
    master (tests, single-machine runs) a fresh folder is created and set;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster; it is unset"
        )
    value = tempfile.mkdtemp(prefix="markloom-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable target and return it."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


_SHIPPED: set[str] = set()


def keep_batches_small(spark: SparkSession) -> None:
    """Lower the session's limit on the bytes of an Arrow batch to BATCH_BYTES where it is a plain number, as by default.

    Python workers hold a batch several times over while they work on it: its texts,
    what is parsed from them and all results.
    """
    limit = spark.conf.get(ARROW_BYTES).rstrip("bB")
    if limit.isdigit() and int(limit) > BATCH_BYTES:
        spark.conf.set(ARROW_BYTES, str(BATCH_BYTES))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session's application, and keep their batches small.

    Arrow UDFs and the file-tree data source run module functions on the
    executors.  The package is zipped in memory once per application, written
    to the shared folder and added with ``addPyFile``, so workers can import
    it whatever their working directory or installed packages.
    """
    import io
    import uuid
    import zipfile

    from pyarrow import fs as pafs

    keep_batches_small(spark)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    # Written straight to the shared folder, which every executor can read.
    target = f"{shared_dir(spark)}/markloom-{uuid.uuid4().hex}.zip"
    if "://" in target:
        fs, path = pafs.FileSystem.from_uri(target)
    else:
        fs, path = pafs.LocalFileSystem(), target.removeprefix("file:")
    with fs.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
