"""Packing tokenized documents into fixed-length training sequences.

Whole windows are cut off each document first; what is left is a tail shorter
than the window.  Shallow combinations of two or three tail lengths that fill
the window exactly are enumerated, and non-negative least squares chooses how
often to use each so that together they use up the histogram of tail lengths.
The counts are rounded down; each tail takes a place by its rank among tails of
its length.  The tails left over are lined up and cut at every window's end, so
only the very last sequence can be short.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markloom.llm.common import map_batches, prepare
from markloom.llm.subwords import coder_of
from markloom.session import read_table

END_ID = 1
STEPS = 200


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, row, n, ids): ids of each whole text plus ``end_id``, as unsigned 16-bit integers.

    ``row`` numbers the rows of the input, so repeated rows stay apart.
    """

    def start():
        coder = coder_of(tokenizer)
        if coder.size > 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit ids")

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, bounds = coder.encode(batch.column("text"))
            short = np.insert(ids.astype("<u2"), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            raw = pa.py_buffer(short.tobytes())
            offsets = pa.py_buffer((2 * bounds).astype("<i4").tobytes())
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, raw])
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(bounds)), packed],
                ["doc_id", "row", "n", "ids"],
            )

        return step

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    return map_batches(rows, start, "doc_id long, row long, n long, ids binary")


def combinations_filling(window: int, lengths: np.ndarray, stride: int = 32) -> np.ndarray:
    """Rows of up to three of ``lengths`` that sum to ``window`` (0: unused place).

    All pairs are listed, and the triples whose smallest length is among every
    ``stride``-th of the lengths, which keeps the list near window^2 / stride.
    """
    present = np.zeros(window + 1, dtype=bool)
    present[lengths] = True
    a = lengths[(2 * lengths <= window)]
    a = a[present[window - a]]
    pairs = np.stack([a, window - a, np.zeros_like(a)], axis=1)
    triples = []
    for first in lengths[::stride]:
        second = lengths[(lengths >= first) & (first + 2 * lengths <= window)]
        second = second[present[window - first - second]]
        triples.append(np.stack([np.full_like(second, first), second, window - first - second], axis=1))
    return np.concatenate([pairs, *triples]).astype(np.int64)


def solve_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination: NNLS against ``histogram``, rounded down to what is there."""
    if not len(combos):
        return np.zeros(0, dtype=np.int64)
    used = combos > 0
    size = len(histogram)

    def lengths_of(x):
        return np.bincount(combos.ravel(), np.repeat(x, 3) * used.ravel(), minlength=size)

    # Accelerated projected gradient; the step is bounded by the row and column sums.
    step = 1.0 / (3 * np.bincount(combos[used], minlength=size).max())
    x = np.zeros(len(combos))
    y, t = x, 1.0
    for _ in range(steps):
        off = lengths_of(y) - histogram
        off[0] = 0
        new = np.maximum(0, y - step * (off[combos] * used).sum(axis=1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    left = histogram.astype(np.int64).copy()
    counts = np.zeros(len(combos), dtype=np.int64)
    for i in np.argsort(-x, kind="stable"):
        need = np.bincount(combos[i][used[i]], minlength=0)
        lengths = np.flatnonzero(need)
        # Rounded up where the tails are there: fewer are left for cutting.
        counts[i] = min(int(np.ceil(x[i])), int((left[lengths] // need[lengths]).min()))
        left[lengths] -= counts[i] * need[lengths]
    return counts


def places(combos: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(tail, low, high, sequence, offset): ranks low..high-1 of a tail length go to consecutive sequences."""
    taken: dict[int, int] = {}
    out, sequence = [], 0
    for combo, count in zip(combos.tolist(), counts.tolist()):
        if count:
            offset = 0
            for length in filter(None, combo):
                low = taken.get(length, 0)
                out.append((length, low, low + count, sequence, offset))
                taken[length] = low + count
                offset += length
            sequence += count
    return out


def _before(rows: DataFrame, key: list[str], value, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of ``key``, computed bucket by bucket."""
    within = Window.partitionBy(*key, "bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*key, "bucket").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.withColumn("base", F.coalesce(F.sum("total").over(earlier), F.lit(0))).drop("total")
    inside = rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inside.join(base, [*key, "bucket"]).withColumn(name, F.col("inside") + F.col("base")).drop("inside", "base")


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's token ids as little-endian unsigned 16-bit
    integers.  Every row of ``docs`` (doc_id, text) is packed; a null text is
    empty and consists of ``end_id`` alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    tokens = tokenize(docs, tokenizer, end_id).checkpoint(eager=True)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = tokens.select(
        "row", (F.col("n") % window).alias("tail"), F.floor(F.col("n") / window).alias("full"),
        F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"),
    ).checkpoint(eager=True)
    found = sized.filter("tail > 0").groupBy("tail").count().collect()  # fewer rows than the window
    histogram = np.zeros(window + 1)
    for r in found:
        histogram[r["tail"]] = r["count"]
    combos = combinations_filling(window, np.flatnonzero(histogram))
    counts = solve_counts(combos, histogram)
    plan = spark.createDataFrame(
        places(combos, counts) or [(-1, 0, 0, 0, 0)], "tail long, low long, high long, first long, at long"
    )
    # The plan has at most three rows for each combination, whatever the input's size.
    ranked = _before(sized, ["tail"], F.lit(1), "rank").alias("r").join(
        F.broadcast(plan.alias("p")),
        F.expr("r.tail = p.tail and r.rank >= p.low and r.rank < p.high"), "left",
    ).select(
        "r.row", "r.bucket", "r.tail", "r.full", "at", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence"),
    ).checkpoint(eager=True)
    lined = _before(ranked, [], F.col("full"), "whole_before").checkpoint(eager=True)
    lined = _before(lined, [], F.when(F.col("sequence").isNull(), F.col("tail")).otherwise(0), "left_before")
    filled = int(counts.sum())
    wholes = sized.agg(F.sum("full")).first()[0] or 0
    position = lined.select(
        "row", (F.col("whole_before") + filled).alias("whole"),
        F.coalesce("sequence", F.floor(F.col("left_before") / window) + filled + wholes).alias("sequence"),
        F.coalesce("at", F.col("left_before") % window).alias("at"),
    )

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for doc_id, n, raw, whole, sequence, at in zip(*(
                batch.column(c).to_pylist() for c in ("doc_id", "n", "ids", "whole", "sequence", "at")
            )):
                cut = n - n % window
                pieces = [(s, window, whole + s // window, 0) for s in range(0, cut, window)]
                if cut < n:
                    first = min(n - cut, window - at)
                    pieces.append((cut, first, sequence, at))
                    if first < n - cut:
                        pieces.append((cut + first, n - cut - first, sequence + 1, 0))
                out += [(doc_id, s, size, raw[2 * s:2 * (s + size)], n, q, o) for s, size, q, o in pieces]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], _PIECE)

        return step

    return map_batches(tokens.join(position, "row"), start, _PIECE_SCHEMA)


_PIECE = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            crcs = [zlib.crc32(np.frombuffer(b, "<u2").astype("<u4")) for b in batch.column("ids").to_pylist()]
            names = [c if c != "ids" else "ids_crc32" for c in _PIECE]
            at = _PIECE.index("ids")
            columns = [pa.array(crcs, pa.int64()) if i == at else batch.column(i) for i in range(len(_PIECE))]
            return pa.RecordBatch.from_arrays(columns, names)

        return step

    return map_batches(pieces, start, _PIECE_SCHEMA.replace("ids binary", "ids_crc32 long"))


def default_tokenizer() -> str:
    """The word BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, window: int = 2048) -> DataFrame:
    """Packed pieces of ``docs`` with a checksum in place of their ids."""
    return with_checksums(pack(docs, tokenizer or default_tokenizer(), window))


def packed_sequences_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2,048 tokens."""
    return packed_sequences(read_table(spark, sf_dir, "documents"))
