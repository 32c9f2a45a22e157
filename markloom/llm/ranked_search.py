"""Ranked search for documents by the words of a query, exact and with skipping.

A term's impact on a document depends only on the two, so a document's score is a
sum of impacts.  Documents are indexed in shards: for every term the documents
that hold it and its highest impact, and for pairs of common terms the documents
that hold both and their highest joint impact.

A query's terms are taken from the highest impact down.  The k-th best score so
far is a threshold; once the terms that are left cannot reach it together,
documents that hold only those are skipped.  Pairs tighten that bound, since two
terms seldom reach their highest impacts in one document.  What the skipped terms
add to the documents already met is looked up, again only while it can matter.

Queries are searched in blocks of a bounded number of terms, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markloom.llm.common import map_batches, prepare
from markloom.session import read_table

# Terms of the queries that are searched at once.
BLOCK_TERMS = 1_000_000
# A shard ends after this many documents or postings.
SHARD_DOCS = 65_536
SHARD_POSTINGS = 8_000_000
# Terms of a shard whose pairs are intersected.
PAIRED = 48

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts in one array, empty strings between some of them, and the bounds of each text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case.  No byte of a longer character is ASCII, so bytes can be folded.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    folded = (data.to_pybytes() if data else b"")[bounds[0]:bounds[-1]].translate(_FOLD)
    clean = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(folded))
    words = pc.split_pattern(clean, " ")
    return words.flatten().dictionary_encode(), words.offsets.to_numpy() - words.offsets[0].as_py()


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Blocks of documents with the counts of their terms in ``vocabulary``.

    A row holds, as integers: ``ids`` and ``sizes`` (terms with repeats) of the
    documents with at least one term, and ``doc``, ``term`` and ``count`` of each
    term of the vocabulary in a document; ``docs`` and ``words`` are totals.
    """

    def start():
        known = pa.array(vocabulary, pa.string())

        def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            words, bounds = split_terms(batch.column("text"))
            used = pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False) > 0
            terms = pc.fill_null(pc.index_in(words.dictionary, value_set=known), -1).to_numpy(zero_copy_only=False)
            at = words.indices.to_numpy(zero_copy_only=False)
            sizes = np.diff(np.concatenate([[0], np.cumsum(used[at])])[bounds])
            filled = sizes > 0
            if not filled.any():
                return None
            doc = np.repeat(np.cumsum(filled) - 1, np.diff(bounds))
            term = terms[at]
            pairs, counts = np.unique(doc[term >= 0] * len(known) + term[term >= 0], return_counts=True)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[filled]
            columns = [ids, sizes[filled], pairs // max(1, len(known)), pairs % max(1, len(known)), counts]
            packed = [pa.array([c.astype("<i8").tobytes()]) for c in columns]
            totals = [pa.array([int(v)]) for v in (filled.sum(), sizes.sum())]
            return pa.RecordBatch.from_arrays(packed + totals, ["ids", "sizes", "doc", "term", "count", "docs", "words"])

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(
        rows.filter("doc_id is not null"), start,
        "ids binary, sizes binary, doc binary, term binary, count binary, docs long, words long",
    )


def impacts(weight: np.ndarray, tf: np.ndarray, size: np.ndarray, docs: int, words: int) -> np.ndarray:
    """What terms of these weights, counts and document sizes add to a score."""
    kind = np.int64 if 90 * int(size.max(initial=0)) * docs < 2**63 else object
    norm = (10 + 90 * size.astype(kind) * docs // words).astype(np.int64)
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm))


class Shard:
    """Documents with the impacts of their terms, by term."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int, paired: int = PAIRED):
        order = np.lexsort((doc, term))
        self.ids, self._doc, self._impact = ids, doc[order], impact[order]
        self._bounds = np.searchsorted(term[order], np.arange(terms + 1))
        sizes = np.diff(self._bounds)
        self.highest = np.zeros(terms, np.int64)
        np.maximum.at(self.highest, term, impact)
        # The joint impacts of pairs of the commonest terms, whose lists are the ones worth skipping.
        common = np.argsort(-sizes, kind="stable")[:paired]
        common = common[sizes[common] > 1]
        self._row = {int(t): i for i, t in enumerate(common)}
        self._dense = np.zeros((len(common), len(ids)), np.int64)
        for t, row in zip(common, self._dense):
            docs, values = self.postings(t)
            row[docs] = values
        self._joint = np.zeros((len(common), len(common)), np.int64)
        for i, row in enumerate(self._dense):
            both = np.flatnonzero(row)
            others = self._dense[i + 1:, both]
            self._joint[i, i + 1:] = np.where(others > 0, others + row[both], 0).max(axis=1, initial=0)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self._bounds[term], self._bounds[term + 1])
        return self._doc[at], self._impact[at]

    def impact_on(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The impact of ``term`` on each of ``docs``, zero where it does not occur."""
        if term in self._row:
            return self._dense[self._row[term], docs]
        held, values = self.postings(term)
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, values[at], 0)

    def pair_bound(self, a: int, b: int) -> int:
        """The most that terms ``a`` and ``b`` add to one document."""
        high = int(self.highest[a]), int(self.highest[b])
        if a not in self._row or b not in self._row:
            return sum(high)
        i, j = sorted((self._row[a], self._row[b]))
        return max(*high, int(self._joint[i, j]))

    def bounds(self, terms: list[int]) -> list[int]:
        """The most that the first 0, 1, 2, ... of ``terms`` add to one document, neighbours bound as pairs where that is less."""
        out = [0]
        for i, t in enumerate(terms):
            bound = out[i] + int(self.highest[t])
            out.append(min(bound, out[i - 1] + self.pair_bound(terms[i - 1], t)) if i else bound)
        return out

    def search(self, terms: np.ndarray, k: int, threshold: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of all documents that can be among the best k with a score of ``threshold`` or more."""
        terms = sorted((int(t) for t in terms if self.highest[t]), key=lambda t: self.highest[t])
        most = self.bounds(terms)
        score = np.zeros(len(self.ids), np.int64)
        left = len(terms)
        while left and most[left] >= threshold:
            left -= 1
            docs, values = self.postings(terms[left])
            score[docs] += values
            if len(docs) >= k:
                threshold = max(threshold, int(np.partition(score[docs], len(docs) - k)[len(docs) - k]))
        found = np.flatnonzero(score)
        while True:
            found = found[score[found] + most[left] >= threshold]
            if not left:
                return self.ids[found], score[found]
            left -= 1
            score[found] += self.impact_on(terms[left], found)


def _search_shards(counts: DataFrame, queries: list[np.ndarray], weights: np.ndarray, docs: int, words: int, k: int) -> DataFrame:
    """(query, doc_id, score): the best k documents of each task for every query."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        held: list[list[np.ndarray]] = []

        def built():
            first = np.cumsum([0] + [len(b[0]) for b in held])
            ids, sizes, doc, term, tf = (np.concatenate(c) for c in zip(*held))
            doc = doc + np.repeat(first[:-1], [len(b[2]) for b in held])
            return Shard(ids, doc, term, impacts(weights[term], tf, sizes[doc], docs, words), len(weights))

        for batch in batches:
            for i in range(batch.num_rows):
                held.append([np.frombuffer(batch.column(c)[i].as_py(), "<i8") for c in ("ids", "sizes", "doc", "term", "count")])
                if sum(len(b[0]) for b in held) >= SHARD_DOCS or sum(len(b[2]) for b in held) >= SHARD_POSTINGS:
                    yield built()
                    held.clear()
        if held:
            yield built()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for shard in shards(batches):
            for q, terms in enumerate(queries):
                ids, scores = best[q]
                more = shard.search(terms, k, int(scores[-1]) if len(ids) == k else 1)
                if len(more[0]):
                    ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        if len(query):
            ids, scores = (np.concatenate(c) for c in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return counts.select("ids", "sizes", "doc", "term", "count").mapInArrow(run, "query long, doc_id long, score long")


def _best(rows: DataFrame, k: int, *by: str | Column) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _document_frequencies(counts: DataFrame, terms: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(terms, np.int64)
        for batch in batches:
            for raw in batch.column("term").to_pylist():
                df += np.bincount(np.frombuffer(raw, "<i8"), minlength=terms)
        met = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(df[met])], ["term", "df"])

    df = np.zeros(terms, np.int64)
    for r in counts.select("term").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[r[0]] = r[1]  # at most BLOCK_TERMS rows, or those of one query
    return df


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item's text best.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Terms that are rare
    among documents weigh more, repeats in a document add ever less, and long
    documents count for less.  Only scores above zero are returned; equal scores
    rank by smaller doc_id.  Rows of ``items`` with one item_id, null included, are
    one query.  Repeated rows of ``docs`` are documents of their own; rows without
    a doc_id take no part, and texts without a term match nothing.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, bounds = split_terms(batch.column("text"))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds)))
            return pa.RecordBatch.from_arrays([batch.column("item_id").take(rows), words.cast(pa.string())], ["item_id", "term"])

        return step

    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    asked = map_batches(asked, start, "item_id long, term string").filter("term != ''").distinct().checkpoint(eager=True)
    blocks = -(-asked.count() // block_terms)
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(
            F.collect_list("term").alias("terms")
        ).collect()
        vocabulary = sorted({t for r in rows for t in r["terms"]})
        number = {t: i for i, t in enumerate(vocabulary)}
        counts = count_terms(docs, vocabulary).checkpoint(eager=True)
        n_docs, n_words = counts.agg(F.sum("docs"), F.sum("words")).first()
        if not n_docs:
            break
        weights = np.array([
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in _document_frequencies(counts, len(vocabulary))
        ], np.int64)
        queries = [np.array([number[t] for t in r["terms"]]) for r in rows]
        best = _search_shards(counts, queries, weights, n_docs, n_words, k)
        best = _best(_best(best, k, "query", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "query")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query long, item_id long")
        best = best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.union(best)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found


def ranked_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=10)
