"""Queries over raw web pages (the ``web_docs`` table: path, html).

Simplified HTML, the text-preservation check, leftover-name audits, default
and seeded "messy" Markdown, and the (messy, simplified) training pairs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from markloom.operators import render as RD
from markloom.operators.extract import spread_if_narrow
from markloom.operators import simplify as S
from markloom.session import read_table, shared_dir

PAGES_TABLE = "web_docs"


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page table, spread so that parsing runs on every core.

    A Parquet row group is read by one task, so a table of a few large files
    is spread round-robin before parsing; a table that already yields a
    partition per core is read as it is, without shuffling every page.
    """
    return spread_if_narrow(read_table(spark, base_dir, PAGES_TABLE))


def prune_html_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """First pass: pages without object/samp/nav/meta/figure and title/alt/nav attributes."""
    return S.prune_html(pages(spark, base_dir))


def simplify_html_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second pass: layout wrappers unwrapped, presentation attributes gone."""
    return S.simplify_html(pages(spark, base_dir))


def simplification_check_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages whose second pass deletes non-blank text."""
    return S.simplification_check(pages(spark, base_dir))


def simplify_html_corpus_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simplified HTML beside each page, with the check and leftover names."""
    return S.simplify_html_corpus(pages(spark, base_dir))


def run_simplify_html_corpus(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every simplified page at its out_path below ``out_dir``; return the report.

    The result is written once as Parquet next to the files so the Python
    pass runs once; the report and the file tree are both read from it.
    """
    report_path = os.path.join(out_dir, "_report.parquet")
    S.simplify_html_corpus(pages(spark, base_dir)).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    S.write_simplified(report, out_dir)
    return report


def unknown_attributes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.unknown_attributes(simplify_html_corpus_query(spark, base_dir))


def element_vocabulary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.element_vocabulary(simplify_html_query(spark, base_dir))


def host_simplification_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.host_simplification_audit(simplify_html_corpus_query(spark, base_dir))


def sample_styles_query(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """One reproducible Markdown style per '.html' page."""
    return RD.sample_styles(read_table(spark, base_dir, PAGES_TABLE), seed)


def markup_training_pairs_query(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    return RD.markup_training_pairs(pages(spark, base_dir), seed)


def messy_markdown_corpus_query(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Every '.html' page in its seeded messy style, with the '.messy' path it is stored at."""
    return RD.messy_corpus(pages(spark, base_dir), seed)


def run_messy_markdown_corpus(spark: SparkSession, base_dir: str, out_dir: str,
                              seed: int = 0) -> DataFrame:
    """Write every page's messy text at its messy_path below ``out_dir``; return the table.

    The rendered table is stored once as Parquet beside the files, so pages
    are rendered once and both the files and the returned table read it.
    """
    table_path = os.path.join(out_dir, "_messy.parquet")
    RD.messy_corpus(pages(spark, base_dir), seed).write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    RD.write_messy_corpus(table, out_dir)
    return table


def run_markup_training_pairs(spark: SparkSession, base_dir: str, out_path: str | None = None,
                              seed: int = 0) -> DataFrame:
    """Write the training pairs as one Parquet table and return it as read back."""
    out_path = out_path or f"{shared_dir(spark)}/training-pairs-{uuid.uuid4().hex}"
    RD.write_training_pairs(markup_training_pairs_query(spark, base_dir, seed), out_path)
    return spark.read.parquet(out_path)


def _draw_sql(option: str) -> str:
    return f"cast(('0x' || substr(md5('0:' || path || ':{option}'), 1, 8))::ubigint as bigint)"


def _pick_sql(option: str, choices) -> str:
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, bool):
            return "true" if v else "false"
        return "'" + v + "'"

    items = ", ".join(lit(v) for v in choices)
    return f"([{items}])[({_draw_sql(option)} % {len(choices)}) + 1]"


SAMPLE_STYLES_SQL = (
    "select path, "
    + ", ".join(
        (
            f"cast(40 + {_draw_sql('wrap_width')} % 81 as integer) as wrap_width"
            if name == "wrap_width"
            else "'^' as sup_symbol"
            if name == "sup_symbol"
            else f"{_pick_sql(name, RD.STYLE_CHOICES[name])} as {name}"
        )
        for name in RD.STYLE_COLUMNS
    )
    + " from web_docs where ends_with(path, '.html')"
)
