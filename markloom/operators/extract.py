"""Extraction of a classified markup corpus and a README corpus from source shards.

The work is a scan, built-in filters, a broadcast anti join against the small
exclusion list and one shuffle by corpus path to keep the latest version of
each path.  No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markloom.functions.paths import (
    file_name,
    join_path,
    quarantine_reason,
)
from markloom.functions.text import (
    content_digest,
    doctype_family,
    doctype_root,
    doctype_text,
    header_gate,
)
from markloom.sources.shards import CONTENT, PATH, REPO, SOURCE_COLUMNS, require_columns

# The exclusion list is broadcast only while it stays below this many names.
MAX_BROADCAST_NAMES = 200_000

# Minimum README length, in characters.
README_MIN_CHARS = 200

CORPUS_COLUMNS = (
    "corpus_path",
    "family",
    "root",
    REPO,
    PATH,
    "shard",
    "row_idx",
    "n_bytes",
    CONTENT,
)

README_COLUMNS = (
    "corpus_path",
    REPO,
    PATH,
    "shard",
    "row_idx",
    "n_chars",
    CONTENT,
)


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the planner picks a
    shuffle join instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin the rows when the input arrives in fewer partitions than cores.

    A Parquet row group is never split, so a dump delivered as a few large
    files is read by a few tasks; the per-row regular expressions after the
    scan then run on those tasks alone.  A large dump already has many input
    splits and is left as it is, so no extra shuffle is added at scale.
    Streams are left as they are: each micro-batch is planned on its own.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_doctype(df: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Add the DOCTYPE text, evaluated once per row (only where ``only_if`` holds, if given).

    The value comes out of a one-element ``inline``: a filter on a generated
    column stays above the generator, so the optimizer cannot copy the
    regular expression into every pushed-down predicate that uses it (family,
    root and path checks would otherwise each evaluate it again).
    """
    text = doctype_text(F.col(CONTENT))
    if only_if is not None:
        text = F.when(only_if, text)
    doctype = F.struct(text.alias("doctype"))
    return df.select("*", F.inline(F.array(doctype)))


def classify(df: DataFrame, gated_only: bool = False) -> DataFrame:
    """Add passes_gate, doctype, root and family to every source row.

    With ``gated_only`` the DOCTYPE is read only from rows that pass the
    gate (null elsewhere), for jobs that ignore the family of other rows.
    """
    with_gate = df.withColumn("passes_gate", header_gate(F.col(CONTENT)))
    typed = with_doctype(with_gate, F.col("passes_gate") if gated_only else None)
    return typed.withColumn("root", doctype_root(F.col("doctype"))).withColumn(
        "family", doctype_family(F.col("doctype"))
    )


def gated_and_classified(src: DataFrame) -> DataFrame:
    """Rows that pass the header gate and get a family; the regex runs on gated rows only."""
    require_columns(src, SOURCE_COLUMNS)
    gated = spread_if_narrow(src.filter(header_gate(F.col(CONTENT))))
    typed = with_doctype(gated).withColumn("family", doctype_family(F.col("doctype"))).withColumn(
        "root", doctype_root(F.col("doctype"))
    )
    return typed.filter(F.col("family").isNotNull())


def exclude_roots(docs: DataFrame, names: DataFrame) -> DataFrame:
    """Drop documents whose root is one of ``names`` (a one-column ``root`` frame)."""
    right = sized_broadcast(names.select("root"), MAX_BROADCAST_NAMES)
    return docs.join(right, on="root", how="left_anti")


def flag_excluded(docs: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``excluded``: whether the document's root is one of ``names``."""
    right = sized_broadcast(
        names.select("root").withColumn("excluded", F.lit(True)), MAX_BROADCAST_NAMES
    )
    return docs.join(right, on="root", how="left").withColumn(
        "excluded", F.coalesce(F.col("excluded"), F.lit(False))
    )


def with_xml_corpus_path(docs: DataFrame) -> DataFrame:
    """Add the quarantine reason and the corpus path xml/{family}/{root}/{repo}/{path}."""
    reason = quarantine_reason(F.col(PATH), F.col(REPO), F.col("root"))
    path = join_path("xml", F.col("family"), F.col("root"), F.col(REPO), F.col(PATH))
    return docs.withColumn("reason", reason).withColumn(
        "corpus_path", F.when(reason.isNull(), path)
    )


def xml_candidates(src: DataFrame, names: DataFrame) -> DataFrame:
    """Gated, classified, not excluded rows with reason and corpus path; all source columns kept."""
    return with_xml_corpus_path(exclude_roots(gated_and_classified(src), names))


def latest_per_path(df: DataFrame, key: str = "corpus_path") -> DataFrame:
    """One row per ``key``: the greatest shard, then row_idx, wins.

    Repeated deliveries of one row tie and collapse to one.  Spark turns the
    rank-1 filter into a per-partition limit before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("shard").desc(), F.col("row_idx").desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def xml_winners(src: DataFrame, names: DataFrame) -> DataFrame:
    """Winning source rows of the corpus, every source column kept, plus n_bytes.

    The size is computed before the shuffle, so reports that need only sizes
    and keys never move document content across the network.
    """
    accepted = xml_candidates(src, names).filter(F.col("reason").isNull())
    return latest_per_path(accepted.withColumn("n_bytes", F.octet_length(F.col(CONTENT))))


def extract_xml_corpus(src: DataFrame, names: DataFrame) -> DataFrame:
    """Classified markup corpus: one row per corpus path."""
    return xml_winners(src, names).select(*CORPUS_COLUMNS)


def quarantined_rows(src: DataFrame, names: DataFrame) -> DataFrame:
    """Accepted documents that cannot be stored safely, with their reason and source row."""
    return xml_candidates(src, names).filter(F.col("reason").isNotNull()).drop("corpus_path")


def quarantine_report(src: DataFrame, names: DataFrame) -> DataFrame:
    """One row per distinct quarantined (shard, row_idx)."""
    rows = quarantined_rows(src, names).select("shard", "row_idx", "family", "root", "reason")
    return rows.dropDuplicates(["shard", "row_idx"])


def path_winners(accepted: DataFrame, *extra: str) -> DataFrame:
    """One row per corpus_path: the greatest (shard, row_idx) as ``_w``, with ``extra`` fields.

    A partial aggregation: each map task keeps one candidate per path, so a
    path that holds a large share of all rows does not gather them in one task.
    """
    best = F.max(F.struct("shard", "row_idx", *extra)).alias("_w")
    return accepted.groupBy("corpus_path").agg(best)


def overwritten_rows(src: DataFrame, names: DataFrame) -> DataFrame:
    """Accepted rows that lose to a later row with the same corpus path.

    Content is reduced to its length and SHA-256 digest before any shuffle;
    equal digests stand for equal content.  Repeated rows are combined map-side
    first, and both the winner aggregation and the join read that one shuffle,
    so the source is scanned once.  Each loser is joined to its path's single
    winner row, which adaptive execution can split when one path holds many
    losers.
    """
    accepted = (
        xml_candidates(src, names)
        .filter(F.col("reason").isNull())
        .select(
            "corpus_path",
            "shard",
            "row_idx",
            F.octet_length(F.col(CONTENT)).alias("_len"),
            content_digest(F.col(CONTENT)).alias("_sha"),
        )
        .dropDuplicates(["shard", "row_idx"])
    )
    winners = path_winners(accepted, "_len", "_sha")
    losers = accepted.join(winners, "corpus_path").filter(
        (F.col("shard") != F.col("_w.shard")) | (F.col("row_idx") != F.col("_w.row_idx"))
    )
    same = (F.col("_len") == F.col("_w._len")) & F.col("_sha").eqNullSafe(F.col("_w._sha"))
    return losers.select(
        "shard",
        "row_idx",
        "corpus_path",
        F.col("_w.shard").alias("winner_shard"),
        F.col("_w.row_idx").alias("winner_row_idx"),
        F.coalesce(same, F.lit(False)).alias("same_content"),
    )


def document_versions(src: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """(corpus_path, n_bytes, digest) of each document that extraction of ``src`` gives; no text is shuffled.

    Without ``names`` no root is excluded.
    """
    docs = gated_and_classified(src)
    accepted = with_xml_corpus_path(docs if names is None else exclude_roots(docs, names)).filter("reason is null")
    sized = accepted.select(
        "corpus_path", "shard", "row_idx", F.octet_length(CONTENT).alias("n_bytes"), content_digest(F.col(CONTENT)).alias("digest")
    )
    return path_winners(sized, "n_bytes", "digest").select("corpus_path", "_w.n_bytes", "_w.digest")


def edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The documents that differ between two editions (corpus_path, n_bytes, digest), and how."""
    sides = [df.select("corpus_path", F.struct("n_bytes", "digest").alias(side)) for side, df in (("old", old), ("new", new))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides[0].join(sides[1], "corpus_path", "full").filter(~F.col("old.digest").eqNullSafe(F.col("new.digest"))).select(
        "corpus_path", change.alias("change"),
        F.col("old.n_bytes").cast("bigint").alias("old_bytes"), F.col("new.n_bytes").cast("bigint").alias("new_bytes"),
    )


def sidecar_json(columns: list[str]) -> Column:
    """The source row as a JSON object, the content key present with a null value."""
    fields = [F.lit(None).cast("string").alias(c) if c == CONTENT else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def metadata_sidecars(src: DataFrame, names: DataFrame) -> DataFrame:
    """Each corpus document's source row as JSON, content present but null."""
    winners = xml_winners(src, names)
    return winners.select(
        F.concat(F.col("corpus_path"), F.lit(".json")).alias("sidecar_path"),
        sidecar_json(src.columns).alias("metadata"),
    )


def corpus_files(src: DataFrame, names: DataFrame) -> DataFrame:
    """The exported corpus as a table of files: (path, content) in UTF-8 bytes.

    Each document is stored at its corpus path and its sidecar at that path
    plus '.json'; both come from one pass over the winning rows.
    """
    winners = xml_winners(src, names)
    # A repository may have replaced a file by a folder of the same name.  The
    # file then moves out of the folder's way; its sidecar keeps the path.
    parts = F.split("corpus_path", "/")
    folders = winners.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("corpus_path")
    ).distinct().withColumn("_folder", F.lit(True))
    aside = F.concat(F.lit("xml/__BAD/path_is_folder/"), F.sha2("corpus_path", 256))
    winners = winners.join(folders, "corpus_path", "left").withColumn(
        "corpus_path", F.when(F.col("_folder"), aside).otherwise(F.col("corpus_path"))
    )
    files = F.array(
        F.struct(
            F.col("corpus_path").alias("path"),
            F.encode(F.col(CONTENT), "UTF-8").alias("content"),
        ),
        F.struct(
            F.concat(F.col("corpus_path"), F.lit(".json")).alias("path"),
            F.encode(sidecar_json(src.columns), "UTF-8").alias("content"),
        ),
    )
    return winners.select(F.inline(files))


STORED_COLUMNS = (
    "shard", "row_idx", "stored_as", "corpus_path", "family", "root", "reason", CONTENT, "metadata",
)


def _store(candidates: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a corpus store: source text, metadata and, for rows that are no documents, the reason.

    Documents compete for their path.  A quarantined row has none and competes
    only with repeated deliveries of itself, under a key that no path equals, so
    one ranking serves both and the source is read once.
    """
    own = F.concat(F.lit("\u0000"), F.col("shard"), F.lit("#"), F.col("row_idx").cast("string"))
    kept = latest_per_path(candidates.withColumn("_key", F.coalesce("corpus_path", own)), "_key")
    stored_as = F.when(F.col("reason").isNull(), "document").otherwise("quarantine")
    rows = kept.withColumns({"stored_as": stored_as, "metadata": sidecar_json(columns)})
    return rows.select(*[c for c in STORED_COLUMNS if c in rows.columns])


def xml_store(src: DataFrame, names: DataFrame) -> DataFrame:
    """Everything a markup corpus store holds: its documents and its quarantined rows."""
    return _store(xml_candidates(src, names), src.columns)


def readme_store(src: DataFrame, min_chars: int = README_MIN_CHARS) -> DataFrame:
    """Everything a README corpus store holds: its files and its quarantined rows."""
    return _store(readme_candidates(src, min_chars), src.columns)


def source_stages(src: DataFrame, names: DataFrame) -> DataFrame:
    """Per distinct (shard, row_idx): which extraction stage the row reached.

    Columns: shard, row_idx, gated, classified, excluded, quarantined, kept,
    superseded.  Content is dropped before the shuffles.
    """
    require_columns(src, SOURCE_COLUMNS)
    narrow = classify(src, gated_only=True).select(
        "shard", "row_idx", "passes_gate", "family", "root", PATH, REPO
    )
    distinct_rows = narrow.dropDuplicates(["shard", "row_idx"])
    flagged = flag_excluded(distinct_rows, names)
    staged = with_xml_corpus_path(flagged).select(
        "shard",
        "row_idx",
        F.col("passes_gate").alias("gated"),
        (F.col("passes_gate") & F.col("family").isNotNull()).alias("classified"),
        "excluded",
        "reason",
        "corpus_path",
    )
    accepted_flag = (
        F.col("classified") & ~F.col("excluded") & F.col("reason").isNull()
    )
    # Only accepted rows compete for a path.  The others get a key of their own
    # that matches no path, so that they do not pile up under one null key.
    key = F.coalesce(
        F.when(accepted_flag, F.col("corpus_path")),
        F.concat(F.lit("\u0000"), F.col("shard"), F.lit("#"), F.col("row_idx").cast("string")),
    )
    winners = path_winners(staged.filter(accepted_flag)).withColumnRenamed("corpus_path", "_key")
    is_winner = (F.col("shard") == F.col("_w.shard")) & (F.col("row_idx") == F.col("_w.row_idx"))
    ranked = staged.withColumn("_key", key).join(winners, "_key", "left").withColumn(
        "_rank", F.when(accepted_flag, F.when(is_winner, F.lit(1)).otherwise(F.lit(2)))
    )
    return ranked.select(
        "shard",
        "row_idx",
        "gated",
        "classified",
        (F.col("classified") & F.col("excluded")).alias("excluded"),
        (F.col("classified") & ~F.col("excluded") & F.col("reason").isNotNull()).alias(
            "quarantined"
        ),
        (F.col("_rank") == 1).alias("kept"),
        (F.col("_rank") > 1).alias("superseded"),
    )


def readme_candidates(src: DataFrame, min_chars: int = README_MIN_CHARS) -> DataFrame:
    """Text rows long enough whose file name contains 'readme', with reason and path."""
    require_columns(src, SOURCE_COLUMNS)
    name = F.lower(file_name(F.col(PATH)))
    picked = src.filter(
        (F.length(F.col(CONTENT)) >= min_chars) & name.contains("readme")
    )
    reason = quarantine_reason(F.col(PATH), F.col(REPO))
    path = join_path("text", F.col(REPO), F.col(PATH))
    return picked.withColumn("reason", reason).withColumn(
        "corpus_path", F.when(reason.isNull(), path)
    )


def extract_readme_corpus(src: DataFrame, min_chars: int = README_MIN_CHARS) -> DataFrame:
    """README corpus: one row per text/{repo}/{path}."""
    accepted = readme_candidates(src, min_chars).filter(F.col("reason").isNull())
    winners = latest_per_path(accepted.withColumn("n_chars", F.length(F.col(CONTENT))))
    return winners.select(*README_COLUMNS)


def readme_sidecars(src: DataFrame, min_chars: int = README_MIN_CHARS) -> DataFrame:
    """Each README's source row as JSON, content present but null."""
    accepted = readme_candidates(src, min_chars).filter(F.col("reason").isNull())
    winners = latest_per_path(accepted)
    return winners.select(
        F.concat(F.col("corpus_path"), F.lit(".json")).alias("sidecar_path"),
        sidecar_json(src.columns).alias("metadata"),
    )
