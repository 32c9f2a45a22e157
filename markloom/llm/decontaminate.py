"""Benchmark passages in training documents, found by spaced-seed hashing.

A spaced seed hashes only some of the words it spans, so a word changed at an
ignored place does not hide a copy.  The two seeds below together hit every
stretch of 15 words in which at most two words were changed.  In shorter items
one word in five may differ, so one of their equal parts is unchanged, and they
are found by runs of that length.  Hashes of the benchmark's words and of the
documents' words are joined, and around each hit the two word sequences are laid
side by side and compared in full.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import prepare
from markloom.session import read_table

# Word offsets that count; the others are ignored.
SEEDS = ((0, 1, 2, 4, 7, 8, 9), (0, 1, 2, 3, 5, 6, 7))
STRETCH = 15
MAX_CHANGED = 2
# Masks for items shorter than STRETCH: runs of one to four words.
RUNS = ((0,), (0, 1), (0, 1, 2), (0, 1, 2, 3))
# In items shorter than STRETCH, one word in this many may differ.
WORDS_PER_CHANGE = 5
BROADCAST_ROWS = 500_000
# Size, as a power of two, of the filter in front of a benchmark too large to broadcast: 64 MB.
FILTER_BITS = 29
# Shorter copies are everyday phrases, no reason to drop a document.
PASSAGE_WORDS = 8


def words(text: Column) -> Column:
    """The lower-case words of a text, split at ASCII white space; null or without a word: one empty word."""
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.split(F.lower(trimmed), r"[ \t-\r]+")


def seed_hashes(words: Column, seed: tuple[int, ...]) -> Column:
    """One hash for each place of ``words`` at which ``seed`` fits; a column reference is read fastest."""
    places = F.sequence(F.lit(0), F.size(words) - F.lit(seed[-1] + 1))
    hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + o) for o in seed]))
    return F.when(F.size(words) > seed[-1], hashes)


def _hashed(rows: DataFrame, place: str, seeds: list[int]) -> DataFrame:
    """The rows once for each of ``seeds`` and each place where it fits, with its hash, in place of ``words``."""
    masks = (*SEEDS, *RUNS)
    hashes = F.array(*[F.struct(F.lit(s).alias("seed"), seed_hashes(F.col("words"), masks[s]).alias("hashes")) for s in seeds])
    return rows.withColumn("by_seed", F.explode(hashes)).select(
        *[c for c in rows.columns if c != "words"], "by_seed.seed", F.posexplode("by_seed.hashes").alias(place, "hash")
    )


def _maybe_in(hashed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``hashed`` whose hash shares its first bits with one that is wanted.

    The bits that occur are a bitmap of fixed size, so it can be broadcast
    however many hashes are wanted, and few other rows reach the join.
    """
    def spot(side: DataFrame) -> DataFrame:
        bits = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
        return side.withColumns({"bucket": F.bitmap_bucket_number(bits), "bit": F.bitmap_bit_position(bits)})

    bitmaps = spot(wanted).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = spot(hashed).join(F.broadcast(bitmaps), "bucket")
    return near.filter(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*hashed.columns)


def _small(rows: DataFrame, limit: int) -> DataFrame:
    """``rows``, to be broadcast only if they were counted to be few."""
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, stretch: int = STRETCH, max_changed: int = MAX_CHANGED
) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, n_equal): the longest copy of each item in each document.

    A copy is where at least ``stretch`` words of a document and an item lie
    side by side with at most ``max_changed`` differences in each such
    stretch.  Items shorter than 15 words must fit as a whole, with a difference
    for every five words at most.  ``n_words`` runs from the first
    equal word of such a stretch to the last.  Rows that share an id are reported
    together; rows without an id, and null texts, never are.
    """
    prepare(docs.sparkSession)
    n = F.size("words")
    fewer = F.least(F.lit(max_changed), F.floor(n / WORDS_PER_CHANGE)).cast("int")
    items = benchmark.filter("item_id is not null").select("item_id", words(F.col("text")).alias("words")).distinct()
    items = items.filter(F.get("words", 0) != "").withColumn(
        "allowed", F.when(n < STRETCH, fewer).otherwise(F.lit(max_changed))
    ).checkpoint(eager=True)
    # With c words changed, one of c + 1 equal parts is as it was.
    part = F.floor(n / (F.col("allowed") + 1)).cast("int")
    run = F.when(n < STRETCH, F.least(part, F.lit(len(RUNS)))).otherwise(F.lit(0))
    every = list(range(len(SEEDS) + len(RUNS)))
    fits = F.when(F.col("run") == 0, F.col("seed") < len(SEEDS)).otherwise(
        (F.col("seed") == F.col("run") + len(SEEDS) - 1) & (F.col("item_place") % F.col("run") == 0)
    )
    wanted = _hashed(items.select("item_id", run.alias("run"), "words"), "item_place", every).filter(fits)
    wanted = wanted.select("item_id", "item_place", "seed", "hash").distinct().checkpoint(eager=True)
    used = sorted(r["seed"] for r in wanted.select("seed").distinct().collect())  # six at most
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("words"))
    hashed = _hashed(rows, "place", used or every[:1])
    if wanted.count() > BROADCAST_ROWS:
        hashed = _maybe_in(hashed, wanted)
    aligned = (
        hashed.join(_small(wanted, BROADCAST_ROWS), ["seed", "hash"])
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct().checkpoint(eager=True)
    )
    hit = rows.join(_small(aligned.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi")
    beside = hit.withColumnRenamed("words", "doc_words").join(aligned, "doc_id").join(_small(items, BROADCAST_ROWS), "item_id")
    at = lambda i: F.when(i + F.col("shift") >= 0, F.get("doc_words", (i + F.col("shift")).cast("int")))
    equal = F.transform("words", lambda w, i: F.when(w == at(i), 1).otherwise(0))
    compared = beside.select(
        "doc_id", "item_id", "shift", "allowed", equal.alias("equal"), F.least(F.size("words"), F.lit(stretch)).alias("span")
    )
    starts = F.filter(
        F.sequence(F.lit(1), F.size("equal") - F.col("span") + 1),
        lambda i: _total(F.slice("equal", i, F.col("span"))) >= F.col("span") - F.col("allowed"),
    )
    matched = compared.withColumn("starts", starts).filter(F.size("starts") > 0).select(
        "doc_id", "item_id", (F.col("shift") + F.element_at("starts", 1) - 1).alias("start_word"),
        F.slice("equal", F.element_at("starts", 1), F.element_at("starts", -1) - F.element_at("starts", 1) + F.col("span")).alias("equal"),
    )
    # Words that differ at either end are not part of the copy.
    before, after = F.array_position("equal", F.lit(1)) - 1, F.array_position(F.reverse("equal"), F.lit(1)) - 1
    copies = matched.select(
        "doc_id", "item_id", (F.col("start_word") + before).alias("start_word"),
        (F.size("equal") - before - after).alias("n_words"), _total(F.col("equal")).alias("n_equal"),
    )
    longest = F.max(F.struct("n_words", "n_equal", (-F.col("start_word")).alias("place"))).alias("best")
    return copies.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("best.place")).cast("long").alias("start_word"),
        F.col("best.n_words").cast("long").alias("n_words"), F.col("best.n_equal").cast("long").alias("n_equal"),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage of eight words or more; rows without an id stay."""
    leaks = leaked_passages(docs, benchmark).filter(F.col("n_words") >= PASSAGE_WORDS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def leaked_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with up to two changed words in any fifteen."""
    return leaked_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
