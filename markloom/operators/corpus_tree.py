"""Reading a stored corpus tree back as one table of documents with their metadata.

A corpus tree holds ``xml/{family}/{root}/{owner}/{name}/{path}`` and
``text/{owner}/{name}/{path}``; beside each document lies its JSON sidecar, named
like the document plus '.json'.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from markloom.session import ship_package

BAD_DOCUMENTS = "xml/__BAD/"
SIDECAR = ".json"


def _number(digits: str) -> int | float:
    return int(digits) if len(digits) < 20 else float(digits)


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def read_sidecar(data: bytes) -> tuple[str | None, int | None]:
    """A sidecar's text and its max_stars_count; the text is None unless it is a JSON object in UTF-8."""
    try:
        text = bytes(data).decode("utf-8")
        found = json.loads(text, parse_int=_number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(found, dict):
        return None, None
    stars = found.get("max_stars_count")
    whole = isinstance(stars, (int, float)) and not isinstance(stars, bool) and abs(stars) < 2**63 and stars == int(stars)
    return text, int(stars) if whole else None


def _sidecar_udf():
    """Arrow UDF: a sidecar's bytes -> its text and max_stars_count."""

    @pandas_udf("struct<metadata:string, max_stars_count:bigint>")
    def run(content: pd.Series) -> pd.DataFrame:
        read = [read_sidecar(c) for c in content]
        return pd.DataFrame({
            "metadata": pd.Series([r[0] for r in read], dtype="object"),
            "max_stars_count": pd.Series([r[1] for r in read], dtype="Int64"),
        })

    return run.asNondeterministic()


def import_corpus_tree(files: DataFrame) -> DataFrame:
    """One row per document of the tree ``files`` (path, length, content).

    Files outside both layouts, sidecars and quarantined documents are left out.
    ``content`` is null where the bytes are not UTF-8.  ``metadata_status`` is 'ok',
    'missing' (no sidecar) or 'broken' (the sidecar is no JSON object).
    """
    ship_package(files.sparkSession)
    path, parts = F.col("path"), F.split("path", "/")
    is_xml = path.startswith("xml/") & ~path.startswith(BAD_DOCUMENTS) & (F.size(parts) >= 6)
    is_text = path.startswith("text/") & (F.size(parts) >= 4)
    owner = F.when(is_xml, F.lit(4)).otherwise(F.lit(2))
    documents = files.filter(is_xml | is_text).select(
        "path",
        F.when(is_xml, F.get(parts, 1)).alias("family"),
        F.when(is_xml, F.get(parts, 2)).alias("root"),
        F.array_join(F.slice(parts, owner, F.lit(2)), "/").alias("repo"),
        F.array_join(F.slice(parts, owner + 2, F.size(parts)), "/").alias("source_path"),
        F.col("length").cast("bigint").alias("n_bytes"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )
    # Both joins are on the path, so each document's text is shuffled once.
    sidecar_paths = files.select(F.concat("path", F.lit(SIDECAR)).alias("path"))
    sidecars = files.filter(path.endswith(SIDECAR)).select(
        F.left("path", F.length("path") - len(SIDECAR)).alias("path"), _sidecar_udf()("content").alias("s"), F.lit(True).alias("found")
    )
    joined = documents.join(sidecar_paths, "path", "left_anti").join(sidecars, "path", "left")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("s.metadata").isNull(), "broken").otherwise("ok")
    return joined.select(
        F.col("path").alias("corpus_path"), "family", "root", "repo", "source_path", "n_bytes", "content",
        status.alias("metadata_status"), "s.metadata", "s.max_stars_count",
    )
