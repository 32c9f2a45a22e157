"""Documents whose identical text was also published under other licenses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markloom.functions.text import content_digest
from markloom.operators.extract import CONTENT, path_winners, xml_candidates
from markloom.sources.shards import REPO

LICENSES = "max_stars_repo_licenses"


def license_conflicts(src: DataFrame, names: DataFrame) -> DataFrame:
    """Corpus documents with copies under licenses that their own repository does not name.

    Copies are all source rows of equal content.  Documents of one text that name
    the same licenses get the same answer, so copies are compared with those few
    license lists and not with every document; only digests and names are shuffled.
    """
    own = F.array_sort(F.array_distinct(F.array_compact(F.coalesce(LICENSES, F.array().cast("array<string>")))))
    accepted = xml_candidates(src, names).filter("reason is null").select(
        "corpus_path", "shard", "row_idx", content_digest(F.col(CONTENT)).alias("digest"), own.alias("own_licenses")
    )
    documents = path_winners(accepted, "digest", "own_licenses").select("corpus_path", "_w.digest", "_w.own_licenses")
    published = (
        src.filter(F.col(CONTENT).isNotNull())
        .select(content_digest(F.col(CONTENT)).alias("digest"), F.col(REPO).alias("repo"), F.explode(LICENSES).alias("license"))
        .filter("license is not null")
        .distinct()
    )
    others = (
        documents.select("digest", "own_licenses").distinct()
        .join(published, "digest")
        .filter(~F.array_contains("own_licenses", F.col("license")))
        .groupBy("digest", "own_licenses")
        .agg(F.array_sort(F.collect_set("license")).alias("other_licenses"), F.count_distinct("repo").alias("repos"))
    )
    return documents.join(others, ["digest", "own_licenses"]).select("corpus_path", "own_licenses", "other_licenses", "repos")
