"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters to lower case without accents, look-alike
letters of other scripts and digits written for letters to the letter meant,
marks and invisible characters inside words to nothing, everything else but
letters to spaces.  An Aho-Corasick automaton then finds the lexicon's
terms.  Matches inside an exception phrase do not count, the weights of the
rest are summed and set against the text's length, and a logistic curve turns
both figures into a score.

The lexicon, its weights, the exception phrases and the curve are learned from
labelled rows: a term is a whole word or the beginning of words, and its weight
is the log odds of meeting it in a toxic text.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import in_fold, map_batches, prepare, texts
from markloom.session import read_table

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝαβεικνορτυχγη", "abekmhopctyxijsdqwabeiknoptuxyn"))
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

# Bounds of the fit: labelled rows of each class, terms kept, rows a term needs.
FIT_ROWS = 4000
MAX_TERMS = 5000
MIN_ROWS = 4
PREFIXES = range(4, 9)
MIN_WEIGHT = 3.0


class _Folding(dict):
    """What each character of a decomposed text becomes, filled as characters are met; None drops one."""

    def __missing__(self, code: int) -> str | None:
        c = chr(code).lower()
        c = SUBSTITUTES.get(c) or LOOKALIKES.get(c, c)
        # Combining marks and invisible characters would split a word.
        unseen = unicodedata.category(chr(code))[0] == "M" or unicodedata.category(chr(code)) == "Cf"
        self[code] = None if unseen else c if c.isalpha() else " "
        return self[code]


_FOLD = _Folding()


def fold(text: str) -> str:
    """The text as the lexicon sees it, with a space at both ends."""
    return f" {unicodedata.normalize('NFKD', text).translate(_FOLD)} "


@dataclass
class ToxicityModel:
    """Term weights, exception phrases and the curve (bias, total weight, density)."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-6.0, 0.0, 0.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def matches(automaton, folded: str) -> list[tuple[int, int, float]]:
    """(start, end, weight) of each term outside all exception phrases."""
    if not len(automaton):
        return []
    hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(folded)]
    spared = [(s, e) for s, e, w in hits if w is None]
    terms = [h for h in hits if h[2] is not None]
    if not spared:
        return terms
    covered = np.zeros(len(folded) + 1, dtype=bool)
    for s, e in spared:
        covered[s:e] = True
    return [h for h in terms if not covered[h[0] + 1:h[1] - 1].all()]


def features(hits: list[tuple[int, int, float]], folded: str) -> tuple[float, float]:
    """Total weight, and weight per 100 words, both on a log scale."""
    total = sum(h[2] for h in hits)
    return float(np.log1p(total)), float(np.log1p(100 * total / (1 + folded.count(" "))))


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n}


def _sample(docs: DataFrame, labels: DataFrame, fit_rows: int) -> tuple[DataFrame, np.ndarray]:
    """(text, toxic) of at most ``fit_rows`` labelled rows of each class, chosen by a hash of the id.

    With them comes how many labelled rows of its class, clean and toxic, each one stands for.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
        chosen = part if chosen is None else chosen.union(part)
    n = {r["toxic"]: r["count"] for r in known.filter("toxic in (0, 1)").groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    stands_for = np.array([max(1.0, n.get(value, 0) / fit_rows) for value in (0, 1)])
    # At most 2 * fit_rows rows of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), stands_for


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Ridge logistic regression by Newton steps over rows that count ``weight`` times."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)]) * weight.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curved = x.T @ (x * (weight * (p * (1 - p) + 1e-9))[:, None]) + penalty
        w = w + np.linalg.solve(curved, x.T @ (weight * (y - p)) - penalty @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows without a label, or with a null one, are not used.  Without labelled
    rows of both classes the lexicon is empty and every score is near zero.
    """
    prepare(docs.sparkSession)
    rows, stands_for = _sample(docs, labels, fit_rows)
    rows = rows.checkpoint(eager=True)
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel()

    def counter():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = (Counter(), Counter())
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
                counts[toxic].update(_terms(fold(text)))
            terms = [t for t, k in counts[1].items()]
            return pa.RecordBatch.from_arrays(
                [pa.array(terms + list(counts[0])), pa.array([counts[1][t] for t in terms] + [0] * len(counts[0])),
                 pa.array([0] * len(terms) + list(counts[0].values()))], ["term", "toxic", "clean"])

        return step

    needed = max(MIN_ROWS, n[1] // 500)
    counted = map_batches(rows, counter, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    odds = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    best = (
        counted.filter(F.col("toxic") >= needed).withColumn("weight", odds)
        .filter(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc("weight"), "term").limit(MAX_TERMS).collect()
    )
    # A beginning stands for all longer terms that it opens.
    weights: dict[str, float] = {}
    for r in sorted(best, key=lambda r: (len(r["term"]), r["term"])):
        if not any(r["term"][:k] in weights for k in range(2, len(r["term"]))):
            weights[r["term"]] = r["weight"]
    model = ToxicityModel(weights)

    def phrases():
        found = model.automaton()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
                folded = fold(text)
                hits = matches(found, folded)
                seen = set()
                for s, e, _ in hits:
                    stop = folded.find(" ", e - 1)
                    after = folded.find(" ", stop + 1)
                    before = folded.rfind(" ", 0, s)
                    if after > stop + 1:
                        seen.add(folded[s:after + 1])
                    if 0 <= before < s - 1:
                        seen.add(folded[before:stop + 1])
                out.append((toxic, *features(hits, folded), sorted(seen)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)][:3] + [pa.array([r[3] for r in out], pa.list_(pa.string()))], ["toxic", "total", "density", "phrases"])

        return step

    scored = map_batches(rows, phrases, "toxic long, total double, density double, phrases array<string>").checkpoint(eager=True)
    # Phrases around a term that clean texts use and toxic ones do not.
    spared = (
        scored.select("toxic", F.explode("phrases").alias("phrase")).groupBy("phrase")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("n") >= needed) & (F.col("toxic") * 10 <= F.col("n")))
        .orderBy(F.desc("n"), "phrase").limit(MAX_TERMS).collect()
    )
    model.exceptions = [r["phrase"] for r in spared if r["phrase"] not in weights]
    points = np.array(scored.select("toxic", "total", "density").collect(), dtype=float)
    # Toxic rows are rarer among all labelled rows than in the sample.
    model.curve = tuple(float(v) for v in _logistic(points[:, 1:], points[:, 0], stands_for[points[:, 0].astype(int)]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted, n_terms) for every row; a null text counts as empty."""
    prepare(docs.sparkSession)

    def start():
        found = model.automaton()
        bias, by_total, by_density = model.curve

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores, counts = [], []
            for text in texts(batch):
                folded = fold(text)
                hits = matches(found, folded)
                total, density = features(hits, folded)
                margin = bias + by_total * total + by_density * density
                scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
                counts.append(len(hits))
            s = np.array(scores)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(s), pa.array((s >= 0.5).astype("i4")), pa.array(counts)],
                ["doc_id", "score", "predicted", "n_terms"])

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, start, "doc_id long, score double, predicted int, n_terms long")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``, learning only from those outside the held-out fifth."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_toxicity(docs.select("doc_id", "text").filter(~held_out), labels.filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_terms")


def toxicity_scores_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
