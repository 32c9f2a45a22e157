"""Copies across a corpus: repository clusters linked by identical files, and
near-duplicate document pairs.

Both reduce content to fixed-size digests before any shuffle.  Clusters are
connected components found by iterative min-label propagation over the
bipartite (content, repository) graph, restricted to contents that two or
more repositories share; each round is two partial
aggregations and two joins (propagation, then a jump to the label's own
label), and the labels are checkpointed to the shared folder so lineage
stays short and a lost executor only redoes one round.

Near duplicates use MinHash with banding: documents are first collapsed to
distinct contents, each band of the signature is a bucket key, candidate
pairs come from bucket equality, and every candidate is verified with the
exact Jaccard index of the 64-bit shingle hashes.  Pairs within a bucket and
within a set of byte-identical documents come from a blocked self-join, so a
hot bucket or a large set of copies is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from markloom.functions.text import WS, content_digest
from markloom.session import ensure_checkpoint_dir, ship_package

def repository_edges(rows: DataFrame, repo: str = "max_stars_repo_name") -> DataFrame:
    """Distinct (digest, repo) pairs over rows with content and repository."""
    kept = rows.filter(F.col("content").isNotNull() & F.col(repo).isNotNull())
    digest = content_digest(F.col("content"))
    return kept.select(digest.alias("digest"), F.col(repo).alias("repo")).distinct()


def connected_repositories(edges: DataFrame) -> DataFrame:
    """(repo, cluster): the smallest repository name of each connected component.

    Every round gives each content the smallest label among its repositories,
    then each repository the smallest label among its contents, and then
    jumps: a repository takes its new label's stored label when smaller.
    Labels are always names within the component and only decrease, so the
    loop ends, with the component minimum, when a round changes nothing;
    jumping makes long chains of forks settle in a number of rounds that
    grows with the logarithm of the chain length, not the length.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("repo").distinct().withColumn("label", F.col("repo")).checkpoint(eager=True)
    while True:
        by_digest = (
            edges.join(labels, "repo")
            .groupBy("digest")
            .agg(F.min("label").alias("dlabel"))
        )
        proposed = (
            edges.join(by_digest, "digest")
            .groupBy("repo")
            .agg(F.min("dlabel").alias("new_label"))
        )
        spread = labels.join(proposed, "repo", "left").select(
            "repo", F.col("label").alias("old"),
            F.least("label", F.coalesce("new_label", "label")).alias("label"),
        )
        # The jump reads the previous round's stored labels, so this round's
        # joins run once.  A hot label has one row on the right; adaptive
        # execution splits its many members on the left.
        targets = labels.select(F.col("repo").alias("label"), F.col("label").alias("jumped"))
        updated = (
            spread.join(targets, "label", "left")
            .select(
                "repo",
                F.least("label", F.coalesce("jumped", "label")).alias("label"),
                "old",
            )
            .withColumn("_moved", F.col("label") < F.col("old"))
            .drop("old")
            .checkpoint(eager=True)
        )
        moved = updated.filter("_moved").limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            break
    return labels.withColumnRenamed("label", "cluster")


def copy_clusters(rows: DataFrame, repo: str = "max_stars_repo_name") -> DataFrame:
    """One row per repository: its cluster (smallest member name) and cluster size.

    Only contents held by two or more repositories can link anything, so the
    iterated graph keeps just those edges; most files belong to one
    repository, and their repositories, if linked by nothing else, are
    clusters of one without entering the loop.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    edges = repository_edges(rows, repo).checkpoint(eager=True)
    shared = (
        edges.groupBy("digest").agg(F.count("*").alias("_n")).filter(F.col("_n") >= 2).select("digest")
    )
    linked = connected_repositories(edges.join(shared, "digest", "left_semi"))
    clusters = edges.select("repo").distinct().join(linked, "repo", "left").select(
        "repo", F.coalesce(F.col("cluster"), F.col("repo")).alias("cluster")
    )
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    return clusters.join(sizes, "cluster").select(
        F.col("repo").alias(repo), "cluster", "size"
    )


# --- near duplicates -------------------------------------------------------------

SHINGLE_WORDS = 5
# 20 bands of 5 hashes: a pair at Jaccard 0.8 shares a band with probability
# 1 - (1 - 0.8^5)^20 > 0.999; at 0.5 with probability 0.47, and such
# candidates are then dropped by the exact check.
BANDS = 20
ROWS_PER_BAND = 5
# Buckets up to this size are compared pair by pair.
CROWDED = 32
# Versions of one text are linked to its pivot from this similarity on: two of
# them at 0.8 to each other may both be further from the pivot.
PIVOT_SIMILARITY = 0.6


def words(content: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(content, f"{WS}+"), lambda w: w != F.lit(""))


def shingle_hashes(words: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct 64-bit hashes of the k-word shingles of a ``words`` array column.

    Pass a column reference, not an expression: the array is read once per
    shingle inside the lambda.
    """
    starts = F.sequence(F.lit(1), F.size(words) - F.lit(k - 1))
    shingles = F.when(
        F.size(words) >= k,
        F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, k), " "))),
    ).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(shingles)


def _hash_params(n: int, seed: int = 7):
    """Odd multipliers and offsets of ``n`` multiply-add hash functions on 64-bit words."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63, size=n, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63, size=n, dtype=np.uint64)
    return a[:, None], b[:, None]


def minhash_bands(hashes: np.ndarray, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> list[int]:
    """Bucket keys of one document: per band, a mix of ``rows`` MinHash values."""
    a, b = _hash_params(bands * rows)
    with np.errstate(over="ignore"):
        values = a * hashes.astype(np.uint64)[None, :] + b
        mins = values.min(axis=1).reshape(bands, rows)
        mix = np.uint64(0x9E3779B97F4A7C15)
        key = np.zeros(bands, dtype=np.uint64)
        for r in range(rows):
            key = (key ^ mins[:, r]) * mix
        key = key ^ np.arange(bands, dtype=np.uint64)
    return key.view(np.int64).tolist()


@pandas_udf(ArrayType(LongType()))
def _band_keys(sh: pd.Series) -> pd.Series:
    return pd.Series([minhash_bands(np.asarray(h, dtype=np.int64).view(np.uint64)) for h in sh])


def band_keys(hashes: Column) -> Column:
    """Array of BANDS bucket keys computed from a document's shingle hashes."""
    return _band_keys(hashes)


def _grouped(members: DataFrame, crowded: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of documents that share a ``key``, and the (key, digest, pivot) rows of keys with more than ``crowded``."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("pivot")).filter("n > 1")
    sized = members.join(sizes, "key").checkpoint(eager=True)
    few = sized.filter(F.col("n") <= crowded).select("key", "digest")
    pairs = few.withColumnRenamed("digest", "da").join(few.withColumnRenamed("digest", "db"), "key").filter("da < db")
    return pairs.select("da", "db"), sized.filter(F.col("n") > crowded).select("key", "digest", "pivot")


def candidate_pairs(buckets: DataFrame, threshold: float, crowded: int = CROWDED) -> DataFrame:
    """(da, db, limit): pairs worth comparing, with the similarity from which they belong together.

    ``buckets`` has digest, band and bucket.  The number of pairs grows with the
    number of documents, however many of them are alike: members of small
    buckets are paired with each other; those of a crowded one only where they
    share a second bucket.  Where even that is crowded, nearly all members are
    versions of one text, and each is compared with one of them, the pivot.
    """
    keyed = buckets.select("digest", "band", F.xxhash64("band", "bucket").alias("key"))
    pairs, crowds = _grouped(keyed.select("key", "digest"), crowded)
    pairs = pairs.withColumn("limit", F.lit(threshold))
    if not crowds.isEmpty():
        second = keyed.select("digest", F.col("key").alias("other"))
        both = crowds.select("digest", "key").join(second, "digest").filter("key != other").select(
            F.xxhash64(F.least("key", "other"), F.greatest("key", "other")).alias("key"), "digest"
        ).distinct()
        more, versions = _grouped(both, crowded)
        pairs = pairs.union(more.withColumn("limit", F.lit(threshold))).union(
            versions.filter("pivot < digest").select("pivot", "digest", F.lit(min(threshold, PIVOT_SIMILARITY)))
        )
    return pairs.groupBy("da", "db").agg(F.min("limit").alias("limit"))


def near_duplicate_clusters(docs: DataFrame, threshold: float = 0.8, key: str = "corpus_path") -> DataFrame:
    """One row per document: its cluster (smallest member key) and the cluster's size.

    Documents whose shingle sets have a Jaccard index of ``threshold`` or more
    are linked, directly or through others; among very many versions of one text,
    links to a common version may be as weak as PIVOT_SIMILARITY.  Shingle hashes are computed once
    per document and checkpointed; candidates, the exact check and the
    clustering work on distinct contents, so identical documents cost one row
    each.  Documents too short for a shingle are clusters of one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    base = (
        docs.select(F.col(key).alias("path"), content_digest(F.col("content")).alias("digest"),
                    words(F.col("content")).alias("_w"))
        .filter(F.size("_w") >= SHINGLE_WORDS)
        .select("path", "digest", shingle_hashes(F.col("_w")).alias("sh"))
        .checkpoint(eager=True)
    )
    distinct_docs = base.dropDuplicates(["digest"]).select("digest", "sh")
    buckets = distinct_docs.select(
        "digest", F.posexplode(band_keys(F.col("sh"))).alias("band", "bucket")
    ).checkpoint(eager=True)
    candidates = candidate_pairs(buckets, threshold)
    # The Jaccard index is at most the ratio of the smaller set to the larger,
    # so candidates whose shingle counts differ too much are dropped exactly,
    # before the join that brings in the shingle arrays themselves.
    counts = distinct_docs.select("digest", F.size("sh").alias("n"))
    na = counts.select(F.col("digest").alias("da"), F.col("n").alias("na"))
    nb = counts.select(F.col("digest").alias("db"), F.col("n").alias("nb"))
    ratio = F.least("na", "nb") / F.greatest("na", "nb")
    plausible = candidates.join(na, "da").join(nb, "db").filter(ratio >= F.col("limit")).select("da", "db", "limit")
    sa = distinct_docs.select(F.col("digest").alias("da"), F.col("sh").alias("sha"))
    sb = distinct_docs.select(F.col("digest").alias("db"), F.col("sh").alias("shb"))
    inter = F.size(F.array_intersect("sha", "shb"))
    jaccard = inter / (F.size("sha") + F.size("shb") - inter)
    similar = (
        plausible.join(sa, "da").join(sb, "db")
        .filter(jaccard.cast("double") >= F.col("limit"))
    )
    similar = similar.select("da", "db").checkpoint(eager=True)
    link = F.concat_ws("/", "da", "db")
    ends = similar.select(link.alias("digest"), F.explode(F.array("da", "db")).alias("repo"))
    joined = connected_repositories(ends).select(F.col("repo").alias("digest"), F.col("cluster").alias("_joined"))
    member = base.select("path", "digest").join(joined, "digest", "left").select(
        "path", F.coalesce("_joined", "digest").alias("_group")
    )
    groups = member.groupBy("_group").agg(F.min("path").alias("cluster"), F.count("*").alias("size"))
    named = member.join(groups, "_group").select(F.col("path").alias(key), "cluster", "size")
    return docs.select(key).join(named, key, "left").select(
        key, F.coalesce("cluster", key).alias("cluster"), F.coalesce("size", F.lit(1)).alias("size")
    )
