"""HTML simplification: two rewriting passes over each page, a text check and audits.

Pass 1 (prune) deletes page parts that have no plain-text form.  Pass 2
(simplify) deletes layout-only elements, unwraps wrappers and strips
presentation attributes.  Pass 2 should only remove layout, so the text it
deletes is recorded; a page whose removed text is not all white space is
flagged.  One Arrow-batched Python call parses each page once and returns
every product as a struct, and the reports are built from that struct with
ordinary explode / distinct / groupBy.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from markloom.functions import markup as M
from markloom.session import ship_package

# Pass 1: elements deleted with their contents, then attributes deleted.
PRUNE_ELEMENTS = ("object", "samp", "nav", "meta", "figure")
PRUNE_ATTRIBUTES = ("title", "alt", "nav")

# Pass 2: elements deleted with their contents, elements unwrapped (children
# kept in place), and presentation attributes deleted (exact names).
DROP_ELEMENTS = ("area", "link", "br", "map")
UNWRAP_ELEMENTS = ("div", "section", "span", "main", "article", "sup", "sub", "u")
DROP_ATTRIBUTES = (
    "class", "id", "lang", "style", "dir", "border", "compact", "shape", "name",
    "usemap", "target", "data", "rel", "role", "headers", "height", "width",
)

# Attributes expected to stay, left out of the leftover-attribute report.
KNOWN_ATTRIBUTES = ("charset", "href", "src", "type")


@dataclass(frozen=True)
class Rules:
    prune_elements: tuple = PRUNE_ELEMENTS
    prune_attributes: tuple = PRUNE_ATTRIBUTES
    drop_elements: tuple = DROP_ELEMENTS
    unwrap_elements: tuple = UNWRAP_ELEMENTS
    drop_attributes: tuple = DROP_ATTRIBUTES
    known_attributes: tuple = KNOWN_ATTRIBUTES


RESULT_TYPE = (
    "struct<pruned:string, pruned_elements:array<string>, pruned_attributes:array<string>,"
    " simplified:string, elements:array<string>, attributes:array<string>,"
    " leftover:array<string>, removed_text:string>"
)


def prune_tree(tree: M.El, rules: Rules = Rules()) -> M.El:
    return M.rewrite(
        tree,
        delete=frozenset(rules.prune_elements),
        drop_attrs=frozenset(rules.prune_attributes),
    )


def simplify_tree(pruned: M.El, rules: Rules = Rules(), removed: list | None = None) -> M.El:
    return M.rewrite(
        pruned,
        delete=frozenset(rules.drop_elements),
        unwrap=frozenset(rules.unwrap_elements),
        drop_attrs=frozenset(rules.drop_attributes),
        removed=removed,
    )


def simplify_page(html: str, rules: Rules = Rules()) -> dict:
    """Both passes over one page, with vocabularies and the text pass 2 removed.

    ``leftover`` has the element.attribute pairs whose attribute is none of
    ``rules.known_attributes``; the attribute is compared whole, dots included.
    """
    pruned = prune_tree(M.parse_html(html), rules)
    removed: list[str] = []
    simplified = simplify_tree(pruned, rules, removed)
    p_elements, p_attributes = M.vocabulary(pruned)
    elements, attributes = M.vocabulary(simplified)
    return {
        "pruned": M.serialize(pruned),
        "pruned_elements": p_elements,
        "pruned_attributes": M.dotted(p_attributes),
        "simplified": M.serialize(simplified),
        "elements": elements,
        "attributes": M.dotted(attributes),
        "leftover": M.dotted([p for p in attributes if p[1] not in rules.known_attributes]),
        "removed_text": M.remove_ws("".join(removed)),
    }


def simplification_udf(rules: Rules = Rules()):
    """Arrow UDF: html -> RESULT_TYPE struct.

    Marked non-deterministic so that the optimizer never duplicates the call
    when several output fields are selected or filtered on.
    """

    @pandas_udf(RESULT_TYPE)
    def run(html: pd.Series) -> pd.DataFrame:
        rows = [simplify_page(h or "", rules) for h in html]
        return pd.DataFrame(rows, columns=list(_FIELDS))

    return run.asNondeterministic()


_FIELDS = (
    "pruned", "pruned_elements", "pruned_attributes", "simplified", "elements",
    "attributes", "leftover", "removed_text",
)

def page_rows(pages: DataFrame, include_simplified: bool = False) -> DataFrame:
    """Pages to simplify: '.html' paths, by default without earlier '.simplified.html' output."""
    path = F.col("path")
    keep = path.endswith(".html")
    if not include_simplified:
        keep = keep & ~path.endswith(".simplified.html")
    return pages.filter(keep)


def simplified_pages(pages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """path plus the struct column ``s`` holding every simplification product."""
    ship_package(pages.sparkSession)
    udf = simplification_udf(rules)
    return page_rows(pages).select("path", udf(F.col("html")).alias("s"))


def simplified_path(path: Column) -> Column:
    """Output path: the final '.html' replaced by '.simplified.html'."""
    return F.regexp_replace(path, r"\.html$", ".simplified.html")


def prune_html(pages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    s = simplified_pages(pages, rules)
    return s.select(
        "path",
        F.col("s.pruned").alias("pruned"),
        F.col("s.pruned_elements").alias("elements"),
        F.col("s.pruned_attributes").alias("attributes"),
    )


def simplify_html(pages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    s = simplified_pages(pages, rules)
    return s.select(
        "path",
        F.col("s.simplified").alias("simplified"),
        F.col("s.elements").alias("elements"),
        F.col("s.attributes").alias("attributes"),
    )


def preserved_flag(strict: bool = False) -> Column:
    """Whether the second pass removed no text; with ``strict`` a page that lost text fails the job.

    The failure is raised inside the kept column itself, so the optimizer
    cannot prune the check away.
    """
    kept = F.col("s.removed_text") == F.lit("")
    if not strict:
        return kept
    message = F.concat(
        F.lit("simplification removed text from "), F.col("path"), F.lit(": "),
        F.col("s.removed_text"),
    )
    return F.when(kept, F.lit(True)).otherwise(F.raise_error(message))


def simplification_check(pages: DataFrame, rules: Rules = Rules(), strict: bool = False) -> DataFrame:
    """Per page: whether the second pass kept all text, and the text it removed."""
    s = simplified_pages(pages, rules)
    return s.select(
        "path",
        preserved_flag(strict).alias("preserved"),
        F.col("s.removed_text").alias("removed_text"),
    )


def simplify_html_corpus(pages: DataFrame, rules: Rules = Rules(), strict: bool = False) -> DataFrame:
    """Simplified page, output path, preservation flag and leftover names per page."""
    s = simplified_pages(pages, rules)
    return s.select(
        "path",
        simplified_path(F.col("path")).alias("out_path"),
        F.col("s.simplified").alias("simplified"),
        preserved_flag(strict).alias("preserved"),
        F.col("s.elements").alias("elements"),
        F.col("s.leftover").alias("attributes"),
    )


def unknown_attributes(corpus: DataFrame) -> DataFrame:
    """Distinct leftover 'element.attribute' pairs over a simplify_html_corpus result."""
    pairs = corpus.select(F.explode("attributes").alias("element_attribute"))
    return pairs.distinct()


def element_vocabulary(simplified: DataFrame) -> DataFrame:
    """Distinct leftover element names, with how many pages hold each."""
    names = simplified.select(F.explode("elements").alias("element"))
    return names.groupBy("element").agg(F.count("*").alias("pages"))


def host_simplification_audit(corpus: DataFrame) -> DataFrame:
    """Per host: pages, pages losing text, distinct leftover attribute kinds.

    Each page becomes one row per leftover pair, or a single row without one;
    the page itself is counted at its first row, so one pass over the pages
    feeds one aggregation.
    """
    host = F.get(F.split(F.col("path"), "/"), 1)
    rows = corpus.select(host.alias("host"), "preserved", F.posexplode_outer("attributes").alias("pos", "pair"))
    page = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return rows.groupBy("host").agg(
        F.count_if(page).alias("pages"),
        F.count_if(page & ~F.col("preserved")).alias("not_preserved"),
        F.count_distinct("pair").alias("attribute_kinds"),
    )


def write_simplified(corpus: DataFrame, out_dir: str) -> None:
    """Store each simplified page at its out_path below ``out_dir``, as a table of files."""
    from markloom.sources.file_tree import write_file_tree

    files = corpus.select(
        F.col("out_path").alias("path"), F.encode(F.col("simplified"), "UTF-8").alias("content")
    )
    write_file_tree(files, out_dir)
