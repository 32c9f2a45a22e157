"""SimHash near-duplicates: fingerprints, multi-index hashing and groups.

A document's 64-bit fingerprint takes, bit by bit, the majority over the
XXH64 hashes of its word shingles.  Fingerprints that differ in at most
``max_bits`` bits are linked.  Links are found with two tables, one per half of
the fingerprint: two fingerprints at distance r or less are within floor(r/2)
bits in the first half or within r - floor(r/2) - 1 bits in the second, so each
fingerprint looks up every value of that small Hamming ball in the half's table
and the complete distance of each match is verified.

Everything after the fingerprints works on distinct values, so copies cost
nothing.  A half shared by very many different fingerprints would make many
matches; members of such a bucket instead look up their whole ball among
complete fingerprints, which finds the same links in linear work.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import map_batches, prepare
from markloom.llm.components import connected_components
from markloom.session import read_table

SEED = 42
HALF = 32
CROWDED = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; zero when it has no word.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text shorter than a shingle is one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of each row's whole text as a signed long."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            fps = np.array(values, dtype=np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, start, "doc_id long, fp long")


def _ball(width: int, radius: int) -> Column:
    """Array of every mask with at most ``radius`` of the lowest ``width`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.lit(m).cast("long") for m in signed])


def linked_fingerprints(fps: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column ``fp``) at most ``max_bits`` apart.

    ``crowded`` is the bucket size from which members look up whole
    fingerprints instead; it changes the plan, not the result.
    """
    halves = [(F.shiftrightunsigned("fp", HALF), max_bits // 2), (F.col("fp").bitwiseAND(2**HALF - 1), max_bits - max_bits // 2 - 1)]
    table = None
    probes = None
    for i, (value, radius) in enumerate(halves):
        if radius < 0:
            continue
        entry = fps.select(F.lit(i).alias("half"), value.alias("value"), F.col("fp").alias("b"))
        probe = fps.select(F.col("fp").alias("a"), value.alias("own"), F.explode(_ball(HALF, radius)).alias("mask"))
        probe = probe.select(F.lit(i).alias("half"), F.col("own").bitwiseXOR(F.col("mask")).alias("value"), "a")
        table = entry if table is None else table.union(entry)
        probes = probe if probes is None else probes.union(probe)
    crowds = (
        table.groupBy("half", "value").agg(F.count("*").alias("n")).filter(F.col("n") > crowded)
        .select("half", "value").checkpoint(eager=True)
    )
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    sparse = table if crowds.isEmpty() else table.join(crowds, ["half", "value"], "left_anti")
    links = probes.join(sparse, ["half", "value"]).filter(near).select("a", "b")
    if not crowds.isEmpty():
        members = table.join(crowds, ["half", "value"], "left_semi").select(F.col("b").alias("m")).distinct()
        around = members.select("m", F.explode(_ball(64, max_bits)).alias("mask")).select(
            "m", F.col("m").bitwiseXOR(F.col("mask")).alias("fp")
        )
        found = around.join(fps.select("fp"), "fp").filter(F.col("m") != F.col("fp"))
        links = links.union(found.select(F.least("m", "fp").alias("a"), F.greatest("m", "fp").alias("b")))
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits, the row's own included.  Null and
    empty texts have fingerprint zero and link like any other; repeated rows
    are each returned; a group whose ids are all null has a null component.
    Other columns are ignored.
    """
    prepare(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint(eager=True)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    links = linked_fingerprints(distinct.select("fp"), max_bits)
    reached = connected_components(links)
    grouped = distinct.join(reached, distinct["fp"] == reached["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
