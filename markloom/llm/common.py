"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.operators.extract import sized_broadcast
from markloom.session import ensure_checkpoint_dir, ship_package

SLICE_BYTES = 4_000_000
MAX_BROADCAST = 100_000


def prepare(spark: SparkSession) -> None:
    """Set the shared checkpoint folder, make this package importable on executors, and keep Arrow batches small."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether CRC-32 of ``key`` as text leaves remainder ``fold``; false for a null key."""
    crc = F.crc32(key.cast("string").cast("binary"))
    return F.coalesce(crc % F.lit(folds) == F.lit(fold), F.lit(False))


def map_batches(
    df: DataFrame, fn: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str
) -> DataFrame:
    """Run ``fn()`` once per task and its result on the Arrow batches of ``df``.

    ``fn`` builds what a task needs (tables, automata) and returns the function
    that turns one batch into one batch.  Batches are cut to about SLICE_BYTES,
    so what a task holds does not depend on how long the texts are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            step = step or fn()
            rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, rows):
                out = step(batch.slice(at, rows))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], crowded: Column, spread: str) -> DataFrame:
    """Add ``found``, a struct of the other columns of ``table``, to each row; null where a key is not there.

    Keys are distinct in ``table`` and not null.  ``crowded`` tells its rows whose key very
    many ``rows`` share: few enough to broadcast, so that these rows meet in no
    single task.  The others join by a shuffle, where crowded rows are spread by ``spread``.
    """
    values = F.struct(*[c for c in table.columns if c not in keys])
    entries = table.select(*keys, values.alias("found"))
    crowd = table.filter(crowded).select(*keys, values.alias("crowd"))
    marked = rows.join(sized_broadcast(crowd, MAX_BROADCAST), keys, "left").withColumn(
        "side", F.when(F.col("crowd").isNotNull(), F.xxhash64(spread).bitwiseOR(F.lit(1))).otherwise(F.lit(0))
    )
    joined = marked.join(entries.withColumn("side", F.lit(0).cast("long")), [*keys, "side"], "left")
    return joined.withColumn("found", F.coalesce("crowd", "found")).drop("side", "crowd")


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def outside(spans: Iterable[tuple], taken: Iterable[tuple]) -> list[tuple]:
    """The (kind, start, end) of ``spans`` that overlap none of ``taken``."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    free = []
    for span in spans:
        before = bisect_right(starts, span[2] - 1) - 1
        if before < 0 or ends[before] <= span[1]:
            free.append(span)
    return free
