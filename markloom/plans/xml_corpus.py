"""Queries over the XML subset of a source dump: classification, extraction and profiles.

Each ``*_query`` function takes a session and the folder that holds the
``repo_files`` and ``excluded_roots`` tables and returns a lazy DataFrame.
The matching ``*_SQL`` constants state the same results in DuckDB SQL over
tables registered under those names; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.operators import extract as X
from markloom.functions.text import content_digest, header_gate
from markloom.operators.licenses import license_conflicts
from markloom.plans.sql_common import CLASSIFIED, EXCLUSIONS, XML_CANDIDATES
from markloom.session import read_table, shared_dir
from markloom.sources.editions import publish
from markloom.sources.file_tree import read_file_tree, write_file_tree
from markloom.sources.shards import PATH, REPO, load_exclusions, shards_below, with_row_identity

SOURCE_TABLE = "repo_files"
TEXT_TABLE = "text_rows"
EXCLUSION_TABLE = "excluded_roots"


def source_rows(spark: SparkSession, base_dir: str, table: str = SOURCE_TABLE) -> DataFrame:
    return with_row_identity(read_table(spark, base_dir, table))


def exclusion_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_exclusions(read_table(spark, base_dir, EXCLUSION_TABLE))


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_xml_corpus(source_rows(spark, base_dir), exclusion_names(spark, base_dir))


# --- extraction ---------------------------------------------------------------


def extract_xml_corpus_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per corpus path of the classified markup corpus."""
    return corpus(spark, base_dir)


EXTRACT_XML_CORPUS_SQL = (
    XML_CANDIDATES
    + """
select corpus_path, family, root, max_stars_repo_name, max_stars_repo_path, shard, row_idx,
       octet_length(encode(content)) as n_bytes, content
from corpus
"""
)


def family_root_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and bytes of each (family, root) in the extracted corpus."""
    return (
        corpus(spark, base_dir)
        .groupBy("family", "root")
        .agg(F.count("*").alias("documents"), F.sum("n_bytes").alias("bytes"))
    )


FAMILY_ROOT_SUMMARY_SQL = (
    XML_CANDIDATES
    + """
select family, root, count(*) as documents, cast(sum(octet_length(encode(content))) as bigint) as bytes
from corpus group by family, root
"""
)


def classify_source_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate result, DOCTYPE, root and family of every distinct source row."""
    rows = X.classify(source_rows(spark, base_dir)).select(
        "shard", "row_idx", "passes_gate", "doctype", "root", "family"
    )
    return rows.dropDuplicates(["shard", "row_idx"])


CLASSIFY_SOURCE_ROWS_SQL = (
    CLASSIFIED
    + """
select distinct shard, row_idx, passes_gate, doctype, root, family from typed2
"""
)


def doctype_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct DOCTYPE texts with their root, family, row count and gated count."""
    rows = classify_source_rows_query(spark, base_dir).filter(F.col("doctype").isNotNull())
    return rows.groupBy("doctype").agg(
        F.first("root").alias("root"),
        F.first("family").alias("family"),
        F.count("*").alias("rows"),
        F.count_if("passes_gate").alias("gated"),
    )


DOCTYPE_CATALOG_SQL = (
    CLASSIFIED
    + """
, d as (select distinct shard, row_idx, passes_gate, doctype, root, family from typed2)
select doctype, any_value(root) as root, any_value(family) as family, count(*) as rows,
       count(*) filter (where passes_gate) as gated
from d where doctype is not null group by doctype
"""
)


def quarantine_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted documents that cannot be stored safely, with the first reason."""
    return X.quarantine_report(source_rows(spark, base_dir), exclusion_names(spark, base_dir))


QUARANTINE_REPORT_SQL = (
    XML_CANDIDATES
    + """
select distinct shard, row_idx, family, root, reason from cand where reason is not null
"""
)


def overwritten_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows that lose their corpus path to a later row."""
    return X.overwritten_rows(source_rows(spark, base_dir), exclusion_names(spark, base_dir))


OVERWRITTEN_ROWS_SQL = (
    XML_CANDIDATES
    + """
, d as (select distinct shard, row_idx, corpus_path, content from accepted),
w as (select corpus_path, shard as winner_shard, row_idx as winner_row_idx, content as wc from corpus)
select d.shard, d.row_idx, d.corpus_path, w.winner_shard, w.winner_row_idx,
       coalesce(d.content = w.wc, false) as same_content
from d join w using (corpus_path)
where (d.shard, d.row_idx) <> (w.winner_shard, w.winner_row_idx)
"""
)


def publish_xml_corpus(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Store documents, metadata and quarantined rows as the new edition of the corpus in ``folder``."""
    rows = X.xml_store(source_rows(spark, base_dir), exclusion_names(spark, base_dir))
    return publish(rows, folder, "stored_as", "family").select(*X.STORED_COLUMNS)


def publish_xml_corpus_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the markup corpus in the shared folder and return everything the store holds."""
    return publish_xml_corpus(spark, base_dir, f"{shared_dir(spark)}/xml-corpus")


def edition_changes_query(spark: SparkSession, base_dir: str, old: DataFrame | None = None) -> DataFrame:
    """What a new edition of the corpus would add, change and remove, so that only that is converted again.

    ``old`` is the earlier edition (corpus_path, content).  By default it is what
    all shards but the last gave before any root was excluded.
    """
    rows = source_rows(spark, base_dir)
    if old is None:
        last = rows.agg(F.max("shard")).first()[0]
        before = X.document_versions(rows.filter(F.col("shard") < last))
    else:
        before = old.select("corpus_path", F.octet_length("content").alias("n_bytes"), content_digest(F.col("content")).alias("digest"))
    return X.edition_changes(before, X.document_versions(rows, exclusion_names(spark, base_dir)))


EDITION_CHANGES_SQL = f"""
select corpus_path,
       case when o.content is null then 'added' when n.content is null then 'removed' else 'changed' end as change,
       octet_length(encode(o.content)) as old_bytes, octet_length(encode(n.content)) as new_bytes
from ({XML_CANDIDATES.replace("from repo_files", "from repo_files where shard < (select max(shard) from repo_files)")
       .replace(EXCLUSIONS, EXCLUSIONS + " and false")} select corpus_path, content from corpus) o
full join ({XML_CANDIDATES} select corpus_path, content from corpus) n using (corpus_path)
where o.content is distinct from n.content
"""


def export_corpus(spark: SparkSession, base_dir: str, folder: str) -> str:
    """Write the corpus and its JSON sidecars as a directory tree below ``folder``; return the tree's path.

    Every export is a tree of its own, so nothing of an earlier one is left in
    it.  Files are written by the executors; paths are
    xml/{family}/{root}/{repo}/{path} and the same plus '.json'.
    """
    tree = f"{folder}/export-{uuid.uuid4().hex}"
    write_file_tree(X.corpus_files(source_rows(spark, base_dir), exclusion_names(spark, base_dir)), tree)
    return tree


def write_corpus_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the corpus to a fresh folder in the shared folder and read the whole tree back."""
    return read_file_tree(spark, export_corpus(spark, base_dir, f"{shared_dir(spark)}/corpus-trees"))


def metadata_sidecars_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON sidecar of each corpus document, its content field null."""
    return X.metadata_sidecars(source_rows(spark, base_dir), exclusion_names(spark, base_dir))


def shard_yield_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard, how many distinct rows survive each extraction stage."""
    stages = X.source_stages(source_rows(spark, base_dir), exclusion_names(spark, base_dir))
    return stages.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.count_if("gated").alias("gated"),
        F.count_if("classified").alias("classified"),
        F.count_if("excluded").alias("excluded"),
        F.count_if("quarantined").alias("quarantined"),
        F.count_if("kept").alias("kept"),
        F.count_if("superseded").alias("superseded"),
    )


SHARD_YIELD_SQL = (
    XML_CANDIDATES
    + """
, d as (select distinct shard, row_idx, passes_gate, family, root from typed2),
c as (select distinct shard, row_idx, reason from cand),
a as (select distinct shard, row_idx, corpus_path from accepted),
k as (select distinct shard, row_idx from corpus)
select d.shard, count(*) as rows,
  count(*) filter (where passes_gate) as gated,
  count(*) filter (where passes_gate and family is not null) as classified,
  count(*) filter (where passes_gate and family is not null and root in (select root from excl)) as excluded,
  count(*) filter (where c.reason is not null) as quarantined,
  count(*) filter (where k.shard is not null) as kept,
  count(*) filter (where a.shard is not null and k.shard is null) as superseded
from d
left join c using (shard, row_idx)
left join a using (shard, row_idx)
left join k using (shard, row_idx)
group by d.shard
"""
)


def exclusion_impact_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per excluded name, how many classified distinct rows it removes."""
    names = exclusion_names(spark, base_dir)
    classified = (
        X.gated_and_classified(source_rows(spark, base_dir))
        .select("shard", "row_idx", "root", "family")
        .dropDuplicates(["shard", "row_idx"])
    )
    hits = classified.join(X.sized_broadcast(names, X.MAX_BROADCAST_NAMES), "root", "left_semi")
    counts = hits.groupBy("root").agg(
        F.count("*").alias("rows"), F.count_distinct("family").alias("families")
    )
    return names.join(counts, "root", "left").select(
        "root",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("families"), F.lit(0)).alias("families"),
    )


EXCLUSION_IMPACT_SQL = (
    CLASSIFIED
    + f"""
, excl as ({EXCLUSIONS}),
c as (select distinct shard, row_idx, root, family from typed2 where passes_gate and family is not null)
select e.root, count(c.shard) as rows, count(distinct c.family) as families
from excl e left join c on c.root = e.root group by e.root
"""
)


def load_exclusions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalized set of root names to exclude."""
    return exclusion_names(spark, base_dir)


LOAD_EXCLUSIONS_SQL = EXCLUSIONS


def scan_shard_range_query(
    spark: SparkSession, base_dir: str, subset: str = "xml", top: int = 3
) -> DataFrame:
    """Every row of the first ``top`` numbered shards of one subset."""
    table = {"xml": SOURCE_TABLE, "text": TEXT_TABLE}[subset]
    rows = shards_below(source_rows(spark, base_dir, table), top, f"data/{subset}/train-")
    return rows.select("shard", "row_idx", PATH, REPO, "content")


SCAN_SHARD_RANGE_SQL = """
select shard, row_idx, max_stars_repo_path, max_stars_repo_name, content from repo_files
where cast(nullif(regexp_extract(shard, 'train-(\\d+)-of-', 1), '') as bigint) < 3
"""


# --- corpus profiles ------------------------------------------------------------


def winners_with_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.xml_winners(source_rows(spark, base_dir), exclusion_names(spark, base_dir))


def license_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family, how many corpus documents carry each repository license."""
    docs = winners_with_source(spark, base_dir).select(
        "family", "corpus_path", "max_stars_repo_licenses"
    )
    licenses = F.when(
        F.size("max_stars_repo_licenses") > 0, F.array_distinct("max_stars_repo_licenses")
    ).otherwise(F.array(F.lit("none")))
    exploded = docs.select("family", F.explode(licenses).alias("license"))
    return exploded.groupBy("family", "license").agg(F.count("*").alias("documents"))


LICENSE_MIX_SQL = (
    XML_CANDIDATES
    + """
, l as (
  select family, unnest(case when len(max_stars_repo_licenses) > 0
                             then list_distinct(max_stars_repo_licenses) else ['none'] end) as license
  from corpus
)
select family, license, count(*) as documents from l group by family, license
"""
)


def corpus_by_year_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus documents per family and the UTC year its repository first got stars."""
    docs = winners_with_source(spark, base_dir)
    year = F.year(
        F.to_utc_timestamp(F.col("max_stars_repo_stars_event_min_datetime"), spark.conf.get("spark.sql.session.timeZone"))
    )
    return (
        docs.select("family", year.cast("int").alias("year"))
        .groupBy("family", "year")
        .agg(F.count("*").alias("documents"))
    )


CORPUS_BY_YEAR_SQL = (
    XML_CANDIDATES
    + """
select family, cast(extract(year from timezone('UTC', max_stars_repo_stars_event_min_datetime)) as integer) as year,
       count(*) as documents
from corpus group by all
"""
)


def repo_family_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and family: documents, bytes and distinct roots."""
    return (
        corpus(spark, base_dir)
        .groupBy(REPO, "family")
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_bytes").alias("bytes"),
            F.count_distinct("root").alias("roots"),
        )
    )


REPO_FAMILY_PROFILE_SQL = (
    XML_CANDIDATES
    + """
select max_stars_repo_name, family, count(*) as documents,
       cast(sum(octet_length(encode(content))) as bigint) as bytes, count(distinct root) as roots
from corpus group by all
"""
)


def cross_repo_copies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """File contents found under two or more repositories.

    Rows are grouped by the SHA-256 digest of the content plus its length, so
    the shuffle carries digests rather than whole files.
    """
    rows = (
        source_rows(spark, base_dir)
        .filter(F.col("content").isNotNull() & F.col(REPO).isNotNull())
        .select(
            "shard",
            "row_idx",
            "hexsha",
            REPO,
            content_digest(F.col("content")).alias("_digest"),
            F.octet_length("content").alias("_len"),
        )
        .dropDuplicates(["shard", "row_idx"])
    )
    groups = rows.groupBy("_digest", "_len").agg(
        F.min("hexsha").alias("hexsha"),
        F.count_distinct(REPO).alias("repos"),
        F.count("*").alias("rows"),
        F.min(REPO).alias("first_repo"),
    )
    return groups.filter(F.col("repos") >= 2).select("hexsha", "repos", "rows", "first_repo")


CROSS_REPO_COPIES_SQL = """
with d as (select distinct shard, row_idx, hexsha, max_stars_repo_name, content from repo_files
           where content is not null and max_stars_repo_name is not null)
select min(hexsha) as hexsha, count(distinct max_stars_repo_name) as repos, count(*) as rows,
       min(max_stars_repo_name) as first_repo
from d group by content having count(distinct max_stars_repo_name) >= 2
"""


def license_conflicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus documents whose text was also published under licenses their repository does not name."""
    return license_conflicts(source_rows(spark, base_dir), exclusion_names(spark, base_dir))


LICENSE_CONFLICTS_SQL = (
    XML_CANDIDATES
    + """,
documents as (
  select corpus_path, content,
         list_sort(list_distinct(list_filter(coalesce(max_stars_repo_licenses, []), lambda x: x is not null))) as own_licenses
  from corpus
),
published as (
  select distinct content, max_stars_repo_name as repo, unnest(max_stars_repo_licenses) as license
  from repo_files where content is not null
)
select corpus_path, own_licenses, list_sort(list(distinct license)) as other_licenses, count(distinct repo) as repos
from documents join published using (content)
where license is not null and not list_contains(own_licenses, license)
group by corpus_path, own_licenses
"""
)


# --- sketches -------------------------------------------------------------------

# Theta sketches keep every hash while a group holds fewer than 2^lg_k distinct
# values, so small counts are exact; above that the relative error is about
# 1/sqrt(2^lg_k), 0.8% at lg_k = 14.
THETA_LG_K = 14


def approx_distinct_roots_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family, estimated distinct roots and repositories among gated rows."""
    docs = X.gated_and_classified(source_rows(spark, base_dir)).select("family", "root", REPO)
    return docs.groupBy("family").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("root", THETA_LG_K)).alias("roots"),
        F.theta_sketch_estimate(F.theta_sketch_agg(REPO, THETA_LG_K)).alias("repos"),
    )


APPROX_DISTINCT_ROOTS_SQL = (
    CLASSIFIED
    + """
select family, count(distinct root) as roots, count(distinct max_stars_repo_name) as repos
from typed2 where passes_gate and family is not null group by family
"""
)

# KLL sketch size: k = 2000 keeps the normalized rank error near 0.1%, well
# inside the 1% that the size report needs.
KLL_K = 2000


def approx_size_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family: exact document count and estimated p50, p90, p99 of n_bytes."""
    docs = corpus(spark, base_dir).select("family", "n_bytes")
    sketch = F.kll_sketch_agg_bigint("n_bytes", KLL_K)
    agg = docs.groupBy("family").agg(F.count("*").alias("documents"), sketch.alias("_s"))
    return agg.select(
        "family",
        "documents",
        *(
            F.kll_sketch_get_quantile_bigint("_s", F.lit(q)).alias(name)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))
        ),
    )


# --- copies -----------------------------------------------------------------------


def copy_clusters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories grouped into components linked by identical file contents."""
    from markloom.operators.copies import copy_clusters

    return copy_clusters(source_rows(spark, base_dir))


def near_duplicate_clusters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of each corpus document, linked where 5-word shingle sets have Jaccard index >= 0.8."""
    from markloom.operators.copies import near_duplicate_clusters

    return near_duplicate_clusters(corpus(spark, base_dir).select("corpus_path", "content"))


def family_classifier_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted markup family of every distinct gated row, learned from labeled rows."""
    from markloom.operators.family_model import family_predictions

    src = source_rows(spark, base_dir)
    gated = (
        X.classify(X.spread_if_narrow(src.filter(header_gate(F.col("content")))))
        .select("shard", "row_idx", "family", "content")
    )
    return family_predictions(gated).select("shard", "row_idx", "labeled", "predicted")
