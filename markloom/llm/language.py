"""Language identification by prediction by partial matching.

For every language a tree of byte contexts up to three bytes long is counted
over sample texts.  A symbol that a context has not seen costs an escape to
the next shorter context.  With the counts frozen, the exact code length of a
text under each language is a sum over its bytes, and the language with the
shortest code wins.  Only contexts that were seen are kept, so a model's size
follows its texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import in_fold, map_batches, prepare
from markloom.session import read_table

# Texts that each language is learned from.
FIT_ROWS = 1500
UNKNOWN = "und"
_PAD = b"\n\n\n"


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all lower-cased texts, each after three line breaks, and where each text starts and ends."""
    coded = [_PAD + t.lower().encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(c) for c in coded])
    starts = np.concatenate([[0], ends[:-1]]) + len(_PAD)
    return np.frombuffer(b"".join(coded), np.uint8), np.stack([starts, ends])


def _grams(raw: np.ndarray) -> np.ndarray:
    """Every four bytes in a row as one number."""
    b = raw.astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number lies among the ascending ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """Code lengths in bits of a byte after up to three others, for the contexts that were seen."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in range(4):
            seen, at = np.unique(grams & np.uint32(256**(order + 1) - 1), return_inverse=True)
            n = np.bincount(at, counts)
            contexts, of = np.unique(seen >> np.uint32(8), return_inverse=True)
            # Seen symbols share n / (n + d), the others escape with d / (n + d).
            distinct = np.bincount(of)
            total = np.bincount(of, n) + distinct
            self.orders.append((
                seen, -np.log2(n / total[of]).astype(np.float32), contexts, -np.log2(distinct / total).astype(np.float32)
            ))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each of ``grams`` after the three before it."""
        out = np.zeros(len(grams), np.float32)
        open_ = np.arange(len(grams))
        for order in (3, 2, 1, 0):
            seen, bits, contexts, escapes = self.orders[order]
            tail = grams[open_] & np.uint32(256**(order + 1) - 1)
            at, hit = _found(seen, tail)
            out[open_[hit]] += bits[at[hit]]
            open_, tail = open_[~hit], tail[~hit]
            at, known = _found(contexts, tail >> np.uint32(8))
            out[open_[known]] += escapes[at[known]]
        out[open_] += 8
        return out


@dataclass
class LanguageModel:
    """A context tree for each language."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits needed for each text (rows) under each language (columns)."""
        raw, (starts, ends) = _joined(texts)
        at, grams = pd.factorize(_grams(raw))
        totals = np.empty((len(texts), len(self.trees)))
        for i, tree in enumerate(self.trees):
            sums = np.concatenate([[0.0] * 4, np.cumsum(tree.bits(grams)[at], dtype=np.float64)])
            totals[:, i] = sums[ends] - sums[starts]
        return totals


def build_model(counts: dict[str, dict[bytes, int]]) -> LanguageModel:
    """Freeze the statistics: ``counts`` has, by language, how often each four bytes in a row were seen."""
    languages = sorted(counts)
    return LanguageModel(languages, [
        ContextTree(np.frombuffer(b"".join(counts[k]), ">u4").astype(np.uint32), np.fromiter(counts[k].values(), float, len(counts[k])))
        for k in languages
    ])


def fit_languages(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel | None:
    """Learn from about ``fit_rows`` texts of each value of ``lang``, chosen by a hash of the id; None without any."""
    prepare(docs.sparkSession)
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, fit_rows / n))])
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2.0**53 < share[F.col("lang")]

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                by_language.setdefault(lang, []).append(text)
            langs, grams, counts = [], [], []
            for lang, texts in by_language.items():
                raw, (starts, ends) = _joined(texts)
                inside = np.ones(len(raw) - 3, dtype=bool)
                for back in range(3):  # what ends in the next text's line breaks
                    inside[np.maximum(ends[:-1] - 3 + back, 0)] = False
                found, n = np.unique(_grams(raw)[inside], return_counts=True)
                langs += [lang] * len(found)
                grams.append(found.astype(np.int64))
                counts.append(n)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(np.concatenate(grams)), pa.array(np.concatenate(counts))], ["lang", "gram", "n"])

        return step

    counted = map_batches(known.filter(drawn).select("text", "lang"), start, "lang string, gram long, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    counts: dict[str, dict[bytes, int]] = {k: {} for k in sizes}
    for lang, gram, n in zip(rows["lang"], rows["gram"], rows["n"]):
        counts[lang][gram.to_bytes(4, "big")] = n
    counts = {k: v for k, v in counts.items() if v}
    return build_model(counts) if counts else None


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``und`` and 0 for a text that is null or has no letter.

    A letter is a character that Unicode counts as one, so numbers such as ``²`` are none.
    The score is the share of the best language when each is weighted by two
    to the power of minus its code length.  Equal lengths go to the first name.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)  # the contexts seen in FIT_ROWS texts of each language

    def start():
        model = shared.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            if known:
                bits = model.code_lengths([texts[i] for i in known])
                best = bits.argmin(1)
                scores[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, b in zip(known, best.tolist()):
                    names[i] = model.languages[b]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, start, "doc_id long, lang_pred string, score double")


def identified_languages(docs: DataFrame) -> DataFrame:
    """The language of every row, learned only from rows outside the held-out third."""
    held_out: Column = in_fold(F.col("doc_id"), 3, 1)
    predicted = predict_languages(docs, fit_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def identified_languages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document."""
    return identified_languages(read_table(spark, sf_dir, "documents"))
