"""Queries over the text subset of a source dump: the README corpus and its profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.functions.paths import file_name
from markloom.operators import extract as X
from markloom.plans.sql_common import norm_path, parent_seg
from markloom.plans.xml_corpus import TEXT_TABLE, source_rows
from markloom.session import shared_dir
from markloom.sources.editions import publish
from markloom.sources.shards import PATH, REPO


def extract_readme_corpus_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """README files of the text shards, one row per text/{repo}/{path}."""
    return X.extract_readme_corpus(source_rows(spark, base_dir, TEXT_TABLE))


README_CANDIDATES_SQL = f"""
with cand as (
  select *,
    case when max_stars_repo_name is null then 'null_repo'
         when starts_with(max_stars_repo_path, '/') then 'absolute_path'
         when {parent_seg('max_stars_repo_path')} or {parent_seg('max_stars_repo_name')}
              then 'parent_segment' end as reason
  from text_rows
  where length(content) >= 200
    and contains(lower(regexp_extract(max_stars_repo_path, '([^/]*)$', 1)), 'readme')
),
readmes as (
  select *, {norm_path("'text/' || max_stars_repo_name || '/' || max_stars_repo_path")} as corpus_path
  from cand where reason is null
  qualify row_number() over (partition by corpus_path order by shard desc, row_idx desc) = 1
)
"""

EXTRACT_README_CORPUS_SQL = (
    README_CANDIDATES_SQL
    + """
select corpus_path, max_stars_repo_name, max_stars_repo_path, shard, row_idx,
       length(content) as n_chars, content
from readmes
"""
)


def publish_readme_corpus(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Store README files, metadata and quarantined rows as the new edition of the corpus in ``folder``."""
    rows = X.readme_store(source_rows(spark, base_dir, TEXT_TABLE))
    return publish(rows, folder, "stored_as").select(*[c for c in X.STORED_COLUMNS if c in rows.columns])


def publish_readme_corpus_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the README corpus in the shared folder and return everything the store holds."""
    return publish_readme_corpus(spark, base_dir, f"{shared_dir(spark)}/readme-corpus")


def readme_sidecars_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON sidecar of each README corpus file: its source row, content present but null."""
    return X.readme_sidecars(source_rows(spark, base_dir, TEXT_TABLE))


def readme_quarantine(src: DataFrame) -> DataFrame:
    """README rows that cannot be stored safely, with their reason and source row."""
    return X.readme_candidates(src).filter(F.col("reason").isNotNull()).drop("corpus_path")


def readme_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """README rows accepted by name and length that cannot be stored at a safe path.

    One row per distinct (shard, row_idx), with the repository, the path and
    the first reason that applies.
    """
    rows = readme_quarantine(source_rows(spark, base_dir, TEXT_TABLE))
    return rows.select("shard", "row_idx", REPO, PATH, "reason").dropDuplicates(
        ["shard", "row_idx"]
    )


README_QUARANTINE_SQL = (
    README_CANDIDATES_SQL
    + """
select distinct shard, row_idx, max_stars_repo_name, max_stars_repo_path, reason
from cand where reason is not null
"""
)


def readme_name_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, characters and repositories per lower-cased README file name."""
    corpus = extract_readme_corpus_query(spark, base_dir)
    return (
        corpus.select(F.lower(file_name(F.col(PATH))).alias("name"), "n_chars", REPO)
        .groupBy("name")
        .agg(
            F.count("*").alias("files"),
            F.sum("n_chars").alias("chars"),
            F.count_distinct(REPO).alias("repos"),
        )
    )


README_NAME_PROFILE_SQL = (
    README_CANDIDATES_SQL
    + """
select lower(regexp_extract(max_stars_repo_path, '([^/]*)$', 1)) as name, count(*) as files,
       cast(sum(length(content)) as bigint) as chars, count(distinct max_stars_repo_name) as repos
from readmes group by 1
"""
)
