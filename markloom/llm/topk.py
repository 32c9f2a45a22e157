"""Exact top-k search by inner product.

Vectors are packed into blocks.  Every block of queries meets every shard of
candidates as one matrix product; each query keeps its best k of that tile by
partial selection.  Tiles lie in a grid of query groups and shard groups, a task
for each cell, so tasks multiply with the tiles.  The lists of tiles are merged
first within groups of shards, then over all groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markloom.llm.common import prepare
from markloom.session import read_table

BLOCK = 2048
# Query blocks and shards on each side of a grid cell.
CELL = 4
SCALE = 64


def integer_vectors(vectors: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component as a long; null for a vector that is null or holds null or non-finite ones."""
    values = vectors.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def _blocks(rows: DataFrame, block: int) -> DataFrame:
    """(block, ids, width, matrix): rows (id, vector) packed by up to ``block``, sorted by id, short vectors zero-filled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def packed(held):
            nonlocal number
            table = pa.Table.from_batches(held).sort_by("id")
            for at in range(0, table.num_rows, block):
                part = table.slice(at, block).combine_chunks()
                lists = part["vector"].combine_chunks()
                sizes = np.diff(lists.offsets.to_numpy())
                width = int(sizes.max(initial=0))
                matrix = np.zeros((len(lists), width), dtype="<i8")
                matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([part["id"].to_numpy().astype("<i8").tobytes()]),
                     pa.array([width], pa.int32()), pa.array([matrix.tobytes()])], ["block", "ids", "width", "matrix"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block:
                yield from packed(held)
                held = []
        if sum(b.num_rows for b in held):
            yield from packed(held)

    return rows.mapInArrow(run, "block long, ids binary, width int, matrix binary")


def tile_top(q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int):
    """(query, candidate, score) arrays of each query's best k candidates other than itself.

    ``c_ids`` ascend.  The candidate's place is folded into the score, so that
    equal scores rank by smaller id and partial selection needs no second look.
    """
    width = min(q.shape[1], c.shape[1])
    q, c = q[:, :width], c[:, :width]
    n = len(c_ids)
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, width) * n
    kind = np.float64 if bound < 2.0**52 else object
    scores = q.astype(kind) @ c.astype(kind).T
    keys = scores * n + (n - 1 - np.arange(n))
    own = q_ids[:, None] == c_ids[None, :]
    lowest = -float("inf")
    keys[own] = lowest
    best = min(k, n)
    at = np.argpartition(keys, n - best, axis=1)[:, n - best:] if kind is np.float64 else np.argsort(keys, axis=1)[:, n - best:]
    rows = np.repeat(np.arange(len(q_ids)), best)
    at = at.ravel()
    kept = ~own[rows, at]
    rows, at = rows[kept], at[kept]
    return q_ids[rows], c_ids[at], scores[rows, at].astype(np.int64)


def _tiles(pairs: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r].as_py() for c in batch.schema.names}
                q_ids, c_ids = (np.frombuffer(row[x], "<i8") for x in ("q_ids", "ids"))
                q = np.frombuffer(row["q_matrix"], "<i8").reshape(len(q_ids), row["q_width"])
                c = np.frombuffer(row["matrix"], "<i8").reshape(len(c_ids), row["width"])
                found = tile_top(q, q_ids, c, c_ids, k)
                part = np.full(len(found[0]), row["part"], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, found)], ["part", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "part int, query_id long, vec_id long, score long")


def _best(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding.  Components become floor(scale * x);
    the score is their integer inner product and must fit a long.  Equal scores
    rank by smaller vec_id.  Rows with a null id, or with a vector that is null
    or holds null or non-finite components, take no part; shorter vectors count
    as filled up with zeros.  Rows of a query's own id are never its result,
    and a repeated row counts once.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), integer_vectors(F.col("embedding"), scale).alias("vector"), is_query.alias("asks")
    ).filter("id is not null and vector is not null").dropDuplicates(["id"])
    rows = rows.checkpoint(eager=True)
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = _blocks(rows.select("id", "vector").repartition(max(1, -(-n // block))), block)
    queries = _blocks(rows.filter("asks").select("id", "vector").repartition(max(1, -(-asking // block))), block)
    parts, q_parts = (max(1, -(-rows_of // (block * CELL))) for rows_of in (n, asking))

    def dealt(groups: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    # Each block of queries is sent once to each group of shards, and the other way round.
    sent = queries.select(
        F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("matrix").alias("q_matrix"),
        dealt(q_parts).alias("q_part"), every(parts).alias("part"),
    ).repartition(parts * q_parts, "part", "q_part")
    met = shards.select("ids", "width", "matrix", dealt(parts).alias("part"), every(q_parts).alias("q_part"))
    tiles = _tiles(met.repartition(parts * q_parts, "part", "q_part").join(sent, ["part", "q_part"]), k)
    merged = _best(_best(tiles, ["query_id", "part"], k), ["query_id"], k)
    return merged.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 most similar vectors for every row whose vec_id is divisible by 20."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
