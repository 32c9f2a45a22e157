"""How words continue, subword by subword, counted over all training texts.

A word is a path of subword ids, and each place of the path is a node with the
number of words that pass it and that end there.  The next id of a word then
has the probability (passing + PRIOR * p) / (all + PRIOR), where ``p`` is what
another model expects without knowing the word.  Common words thus follow their
counts, unknown ones are spelled by the other model, and the probabilities of
all ways to go on or to end add up to one.

A word's log probability is a sum over its nodes, each of which needs only its own
counts.  Those of frequent nodes are looked up in a table of bounded size; what the
others add is found by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markloom.llm.common import map_batches
from markloom.llm.subwords import coder_of

PRIOR = 5.0
# Bound of the table that tasks receive; the counts of other nodes are joined.
NODES = 1_000_000


def word_paths(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, parent, depth) of each id, for words of ``sizes`` ids that lie one after the other.

    A node is the 64-bit hash of a word's ids up to there, a word's first parent is 0.
    """
    starts = np.cumsum(sizes) - sizes
    depth = np.arange(len(ids)) - np.repeat(starts, sizes)
    x = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + depth.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
    before = np.repeat(sums[starts], sizes)
    return (sums[1:] - before).view(np.int64), (sums[:-1] - before).view(np.int64), depth


def count_nodes(words: DataFrame, tokenizer: str) -> DataFrame:
    """(node, parent, id, n, ends) over the distinct ``words`` (word, n)."""

    def start():
        coder = coder_of(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, bounds = coder.encode(batch.column("word"))
            sizes = np.diff(bounds)
            node, parent, depth = word_paths(ids, sizes)
            n = np.repeat(batch.column("n").to_numpy(), sizes)
            ends = np.where(depth == np.repeat(sizes, sizes) - 1, n, 0)
            seen, first, at = np.unique(node, return_index=True, return_inverse=True)
            sums = [np.zeros(len(seen), np.int64) for _ in range(2)]
            np.add.at(sums[0], at, n)
            np.add.at(sums[1], at, ends)
            columns = [seen, parent[first], ids[first].astype(np.int64), *sums]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "parent", "id", "n", "ends"])

        return step

    counted = map_batches(words.select("word", "n"), start, "node long, parent long, id long, n long, ends long")
    return counted.groupBy("node", "parent", "id").agg(F.sum("n").alias("n"), F.sum("ends").alias("ends"))


def most_frequent(counted: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """The rows with the highest counts ``n``, at most ``limit``, and whether these are all.

    The lowest count is read off a histogram with narrow steps, so nothing is sorted.
    """
    step = F.floor(8 * F.log2("n"))
    kept, lowest = 0, None
    for r in counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 512 rows
        kept += r["count"]
        if kept > limit:
            return counted.filter(F.lit(False) if lowest is None else step >= lowest), False
        lowest = r["step"]
    return counted, True


@dataclass
class WordTree:
    """Frequent nodes sorted by hash, with the words that pass and that end there; and each id's chance to end a word.

    ``complete`` tells that no counted node is missing.
    """

    nodes: np.ndarray
    passing: np.ndarray
    ending: np.ndarray
    stops: np.ndarray
    complete: bool

    def expect(self, ids: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """What the log probability of words of ``sizes`` ids takes from each of their nodes.

        ``first`` marks the first ids, which the other model expects alone.  Any
        other id has log(passing + spelled * p), where p is what the other model
        expects.  Every id adds ``fixed``.  ``node`` is its hash, ``known``
        whether the table has it, and ``stop`` the weight of ending there
        without counts, infinite where the word goes on.
        """
        node, _, depth = word_paths(ids, sizes)
        at = np.minimum(np.searchsorted(self.nodes, node), max(0, len(self.nodes) - 1))
        known = self.nodes[at] == node if len(self.nodes) else np.zeros(len(node), dtype=bool)
        pick = lambda values: np.where(known, values[at], 0.0) if len(values) else np.zeros(len(node))
        passing, stops = pick(self.passing), self.stops[ids]
        last = depth == np.repeat(sizes, sizes) - 1
        ended = np.where(last, np.log(pick(self.ending) + PRIOR * stops), 0.0)
        return {
            "first": depth == 0, "passing": passing, "spelled": PRIOR * (1 - np.concatenate([[0.0], stops])[:-1]),
            "fixed": ended - np.log(passing + PRIOR), "node": node, "known": known, "stop": np.where(last, PRIOR * stops, np.inf),
        }


def counts_add(spelled: str, stop: str) -> Column:
    """What a node's counts ``n`` and ``ends`` add to a log probability that was reckoned without them.

    ``spelled`` is the weight of its id without counts, infinite for first ids.
    """
    return F.log1p(F.col("n") / F.col(spelled)) - F.log1p(F.col("n") / PRIOR) + F.log1p(F.col("ends") / F.col(stop))


def collect_tree(nodes: DataFrame, stops: np.ndarray, limit: int = NODES) -> WordTree:
    """The most frequent of the counted ``nodes``, at most ``limit``; ``stops`` is each id's chance to end a word."""
    frequent, complete = most_frequent(nodes.select("node", "n", "ends"), limit)
    top = frequent.toArrow()
    order = np.argsort(top["node"].to_numpy())
    node, n, ends = (top[c].to_numpy()[order] for c in ("node", "n", "ends"))
    return WordTree(node, n.astype(float), ends.astype(float), stops, complete)
