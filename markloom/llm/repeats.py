"""Long byte strings that occur more than once, found by induced suffix sorting.

Sorting every suffix of a large corpus is not needed to find strings of
``length`` bytes that repeat.  Each such string holds an anchor: the ``anchor``
bytes inside it whose hash is smallest.  Only anchors that occur twice matter,
and what surrounds them is cut out and brought together by anchor.

The excerpts around one anchor are aligned, so their suffixes are sorted column
by column from the right: the order at one column is induced from the order at
the next by a stable sort on one byte, and the common-prefix lengths of
neighbours are carried along.  Neighbours that share ``length`` bytes repeat.
Spark's shuffles hold the excerpts on disk between the steps.

An anchor in a line that very many texts carry has too many excerpts for one
task.  There, the strings of ``length`` bytes are hashed one by one and counted
by hash, which spreads them over all tasks whatever they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import map_batches, prepare
from markloom.session import read_table

LENGTH = 200
ANCHOR = 40
# Texts are read in parts of this many string starts, so their length does not matter.
PART_BYTES = 1 << 20
# The filter has about this many slots for each repeated anchor, and 128 MB at most.
SLOTS_EACH = 16
MAX_FILTER_BITS = 30
# An anchor that occurs more often than this is crowded: its strings are counted, not sorted in one task.
CROWDED = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:len(values) - rest], values[rest:]) if rest else values


class Anchors:
    """Finds the anchors of one text after another; keeps the powers it needs."""

    def __init__(self, length: int = LENGTH, anchor: int = ANCHOR):
        self.length, self.anchor = length, anchor
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def find(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, places, first, last): the anchors, and the starts of the strings that each one stands for.

        Every string of ``length`` bytes belongs to the first of its smallest
        hashes, which depends on nothing but the string.
        """
        n, k = len(raw), self.anchor
        if n < self.length:
            return (np.zeros(0, dtype=np.int64),) * 4
        if len(self._up) <= n:
            self._up, self._down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[np.frombuffer(raw, np.uint8)] * self._up[:n])])
        h = (sums[k:] - sums[:-k]) * self._down[:n - k + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        width = self.length - k + 1
        least = _slide(h, width, np.minimum)
        edge = np.zeros(width - 1, dtype=np.uint64)
        chosen = np.flatnonzero(h == _slide(np.concatenate([edge, least, edge]), width, np.maximum))
        # Starts in a row with one smallest hash form a run; an anchor stands for part of one run.
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        last = np.append(first[1:], len(least)) - 1
        values, name = np.unique(least[first], return_inverse=True)
        order = np.argsort(name * n + first)
        own = np.searchsorted(values, h[chosen])
        run = order[np.searchsorted((name * n + first)[order], own * n + chosen, "right") - 1]
        by_hash = np.lexsort((chosen, own))
        before = np.full(len(chosen), -1)
        equal = own[by_hash][1:] == own[by_hash][:-1]
        before[by_hash[1:][equal]] = chosen[by_hash[:-1][equal]]
        low = np.maximum(np.maximum(chosen - width + 1, before + 1), first[run])
        high = np.minimum(chosen, last[run])
        some = low <= high
        return h[chosen][some].view(np.int64), chosen[some], low[some], high[some]


def repeated_starts(groups: np.ndarray, excerpts: list[bytes], lead: np.ndarray, copies: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """For excerpts that hold their group's anchor at ``lead``: excerpt x offset, whether ``length`` bytes repeat.

    Offset o starts ``length - anchor - o`` bytes before the anchor.  ``groups``
    ascend; an excerpt that occurs in several ``copies`` repeats everywhere.
    """
    m, before = len(excerpts), length - anchor
    width = length + before
    table = np.full((m, width), 256, dtype=np.int64)
    for i, (text, at) in enumerate(zip(excerpts, lead.tolist())):
        table[i, before - at:before - at + len(text)] = np.frombuffer(text, np.uint8)
    order, common = np.arange(m), np.zeros(m + 1, dtype=np.int64)
    found = np.zeros((m, before + 1), dtype=bool)
    inside = np.zeros((m, before + 1), dtype=bool)
    for column in range(width - 1, -1, -1):
        byte = table[order, column]
        keys = groups[order] * 512 + byte
        place = np.argsort(keys, kind="stable")
        sorted_keys = keys[place]
        same = np.concatenate([[False], (sorted_keys[1:] == sorted_keys[:-1]) & (byte[place][1:] < 256)])
        shared = common[place]
        # Where other suffixes stood between two new neighbours, the smallest value between them counts.
        apart = np.flatnonzero(same & (np.concatenate([[0], np.diff(place)]) != 1))
        if len(apart):
            bounds = np.stack([place[apart - 1] + 1, place[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, bounds)[::2]
        order = order[place]
        common = np.append(np.where(same, shared + 1, 0), 0)
        if column <= before:
            long = common >= length
            found[order, column] = long[:-1] | long[1:]
            inside[:, column] = (table[:, column] < 256) & (table[:, column + length - 1] < 256)
    return inside & (found | (copies > 1)[:, None])


def _runs(flags: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(start, end) of the bytes covered by strings of ``length`` starting at the set places."""
    at = np.flatnonzero(flags)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > length)
    return list(zip(at[np.concatenate([[0], cut + 1])].tolist(), (at[np.concatenate([cut, [len(at) - 1]])] + length).tolist()))


def text_parts(docs: DataFrame, length: int) -> DataFrame:
    """(key, offset, bytes): each text's UTF-8 bytes in parts that overlap, so that every string of ``length`` lies in one."""
    raw = docs.select("key", F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("raw") - length, F.lit(0)), F.lit(PART_BYTES))
    return raw.select("key", "raw", F.explode(starts).alias("offset")).select(
        "key", F.col("offset").cast("long").alias("offset"),
        F.substring("raw", F.col("offset") + 1, F.lit(PART_BYTES + length - 1)).alias("bytes"),
    )


def _repeated_filter(parts: DataFrame, length: int, anchor: int, crowded: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each hash slot that a repeated anchor falls into, and the sorted hashes of crowded anchors.

    The bits grow with the repeated anchors up to 2 ** MAX_FILTER_BITS; beyond,
    more anchors than needed pass, which costs time and changes nothing.  Of crowded
    anchors there is at most one for each ``crowded`` anchors of the texts.
    """

    def start():
        anchors = Anchors(length, anchor)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [anchors.find(raw)[0] for raw in batch.column("bytes").to_pylist()]
            hashes, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], ["hash", "n"])

        return step

    counted = map_batches(parts.select("bytes"), start, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    repeated = counted.filter("n > 1").checkpoint(eager=True)
    bits = min(MAX_FILTER_BITS, max(10, int(SLOTS_EACH * repeated.count()).bit_length()))
    slots = repeated.select(
        F.col("hash").bitwiseAND((1 << bits) - 1).alias("slot"), F.when(F.col("n") > crowded, F.col("hash")).alias("crowd")
    ).distinct()
    flags, crowds = np.zeros(1 << bits - 3, dtype=np.uint8), [np.zeros(0, dtype=np.int64)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crowd = batch.column("crowd").drop_null().to_numpy().astype("<i8")
            packed = [batch.column("slot").to_numpy().astype("<u4").tobytes(), crowd.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([p]) for p in packed], ["slots", "crowds"])

    for r in slots.mapInArrow(pack, "slots binary, crowds binary").toLocalIterator():
        slot = np.frombuffer(r["slots"], "<u4")
        np.bitwise_or.at(flags, slot >> 3, (128 >> (slot & 7)).astype(np.uint8))
        crowds.append(np.frombuffer(r["crowds"], "<i8"))
    return flags, np.sort(np.concatenate(crowds))


def _counted_repeats(distinct: DataFrame, length: int) -> DataFrame:
    """(hash, excerpt, start, end) like the sorted excerpts give, from counts of each string's hash.

    All strings of an excerpt hold its anchor, so those that repeat cover one range.
    """
    excerpts = distinct.select("hash", "excerpt", "copies", "bytes").checkpoint(eager=True)
    each = excerpts.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)))
    strings = each.select("hash", "excerpt", "copies", "start", F.xxhash64(F.substring("bytes", F.col("start") + 1, F.lit(length))).alias("string"))
    repeated = strings.groupBy("hash", "string").agg(F.sum("copies").alias("n")).filter("n > 1").select("hash", "string")
    return strings.join(repeated, ["hash", "string"]).groupBy("hash", "excerpt").agg(
        F.min("start").cast("long").alias("start"), (F.max("start") + length).cast("long").alias("end")
    )


def repeated_ranges(
    docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, crowded: int = CROWDED
) -> DataFrame:
    """(key, start, end): byte ranges of each text (columns key, text) covered by repeated strings; they may overlap.

    ``crowded`` bounds the excerpts that one task holds for an anchor and does not change results.
    """
    spark = docs.sparkSession
    parts = text_parts(docs, length)
    found = _repeated_filter(parts, length, anchor, crowded)
    any_crowded = len(found[1]) > 0
    kept = spark.sparkContext.broadcast(found)
    before = length - anchor

    def excerpts(whole: bool, crowd: bool | None = None):
        """Excerpts of crowded anchors, of the others, or (None) of both."""
        anchors, (flags, crowds) = Anchors(length, anchor), kept.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for key, offset, raw in zip(*(batch.column(c).to_pylist() for c in ("key", "offset", "bytes"))):
                hashes, places, first, last = anchors.find(raw)
                slot = hashes & (8 * len(flags) - 1)  # the low bits: anchors have small hashes
                hit = (flags[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1
                if crowd is not None and len(crowds):
                    at = np.minimum(np.searchsorted(crowds, hashes), len(crowds) - 1)
                    hit = hit * ((crowds[at] == hashes) == crowd)
                for h, at, low, high in zip(*(x[hit > 0].tolist() for x in (hashes, places, first, last))):
                    cut = raw[low:high + length]
                    name = xxhash.xxh3_64_intdigest(cut, at - low) - (1 << 63)
                    out.append((h, name, at - low, cut) if whole else (h, name, key, offset + low))
            columns = list(zip(*out)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary() if whole else pa.int64()]
            names = ["hash", "excerpt", *(("lead", "bytes") if whole else ("key", "low"))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        return step

    # The texts are read twice: once for the excerpts themselves, which are many
    # bytes but few different ones, and once for where each of them lies.
    def distinct(crowd: bool) -> DataFrame:
        cuts = map_batches(parts, lambda: excerpts(True, crowd), "hash long, excerpt long, lead long, bytes binary")
        return cuts.groupBy("hash", "excerpt").agg(F.count("*").alias("copies"), F.first("lead").alias("lead"), F.first("bytes").alias("bytes"))

    lying = map_batches(parts, lambda: excerpts(False), "hash long, excerpt long, key long, low long")

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def solve(table: pa.Table) -> pa.RecordBatch:
            c = {n: table[n].to_numpy() for n in ("hash", "excerpt", "lead", "copies")}
            groups = np.cumsum(np.concatenate([[0], c["hash"][1:] != c["hash"][:-1]]))
            flags = repeated_starts(groups, table["bytes"].to_pylist(), c["lead"], c["copies"], length, anchor)
            rows = [(c["hash"][i], c["excerpt"][i], s - before + c["lead"][i], e - before + c["lead"][i]) for i in np.flatnonzero(flags.any(1)) for s, e in _runs(flags[i], length)]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [()] * 4)], ["hash", "excerpt", "start", "end"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            hashes = held["hash"].to_numpy()
            whole = int(np.searchsorted(hashes, hashes[-1])) if len(hashes) else 0  # the last anchor may go on
            for at in _cuts(hashes[:whole]):
                yield solve(held.slice(*at))
            held = held.slice(whole)
        if held is not None and held.num_rows:
            yield solve(held)

    sorted_cuts = distinct(False).repartition("hash").sortWithinPartitions("hash").select("hash", "excerpt", "copies", "lead", "bytes")
    repeats = sorted_cuts.mapInArrow(induce, "hash long, excerpt long, start long, end long")
    if any_crowded:
        repeats = repeats.union(_counted_repeats(distinct(True), length))
    return lying.join(repeats, ["hash", "excerpt"]).select(
        "key", (F.col("low") + F.col("start")).alias("start"), (F.col("low") + F.col("end")).alias("end")
    )


def _cuts(hashes: np.ndarray, rows: int = 4096) -> list[tuple[int, int]]:
    """(start, size) of slices of about ``rows`` rows that keep equal hashes together."""
    out, at = [], 0
    while at < len(hashes):
        end = int(np.searchsorted(hashes, hashes[min(at + rows, len(hashes)) - 1], "right"))
        out.append((at, end - at))
        at = end
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Every byte of a text, in UTF-8, that lies in a string of ``length`` bytes
    which also starts elsewhere, in the same text or another, is removed;
    ``kept`` is the rest.  A repeated row repeats all strings of its text.  A
    null text is empty.  For ``crowded`` see ``repeated_ranges``.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(rows, length, crowded=crowded).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept, at, removed, spans = [], 0, 0, 0
                for r in sorted(ranges or [], key=lambda r: (r["start"], r["end"])):
                    if r["start"] > at or not spans:
                        spans += 1
                        kept.append(raw[at:r["start"]])
                        at = r["start"]
                    removed += max(0, r["end"] - at)
                    at = max(at, r["end"])
                kept.append(raw[at:])
                out.append((doc_id, len(raw), removed, spans, b"".join(kept)))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

        return step

    return map_batches(
        rows.join(ranges, "key", "left").select("doc_id", "text", "ranges"), start,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def without_repeats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes, as a SHA-256."""
    left = without_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
