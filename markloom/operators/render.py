"""Markdown renditions of web pages: the default style, seeded random styles and
(messy Markdown, simplified HTML) training pairs.

Style draws are built-in expressions (MD5 of 'seed:key:option'), so they are
reproducible, independent of partitioning and cost no Python.  Rendering is
one Arrow-batched Python call per batch of pages.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from markloom.functions import dita as D
from markloom.functions import markdown as MD
from markloom.functions import markup as M
from markloom.functions.paths import without_last_suffix
from markloom.operators import simplify as S
from markloom.operators.convert import stage_and_message
from markloom.session import ship_package

BOOLEANS = (True, False)

# Option lists of the messy-Markdown styles, each drawn uniformly.
STYLE_CHOICES = {
    "autolinks": BOOLEANS,
    "bullets": ("*", "+", "-", "--", "**", "++", "-*", "+*", "*-", "**-", "++-"),
    "default_title": BOOLEANS,
    "escape_asterisks": BOOLEANS,
    "escape_underscores": BOOLEANS,
    "heading_style": ("atx", "atx_closed", "SETEXT", "UNDERLINED"),
    "strong_em_symbol": ("*", "_", "~"),
    "sub_symbol": ("~", "_"),
    "capitalize_bold": BOOLEANS,
    # Four prefixes, then "plain" five times out of nine.
    "blockquote_style": (">", ">>", "    ", "  ", None, None, None, None, None),
}
WRAP_MIN, WRAP_SPAN = 40, 81
SUP_SYMBOL = "^"

STYLE_COLUMNS = (
    "autolinks", "bullets", "default_title", "escape_asterisks", "escape_underscores",
    "heading_style", "strong_em_symbol", "wrap_width", "sub_symbol", "sup_symbol",
    "capitalize_bold", "blockquote_style",
)

# Elements left out of messy Markdown.
MESSY_SKIPPED = frozenset(("script", "style", "title"))


def draw(seed: int, key: Column, option: str) -> Column:
    """Unsigned integer of the first 8 hex digits of md5('{seed}:{key}:{option}')."""
    text = F.concat(F.lit(f"{seed}:"), key, F.lit(f":{option}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(seed: int, key: Column, option: str, choices) -> Column:
    values = F.array(*[F.lit(v) for v in choices])
    if all(v is None or isinstance(v, str) for v in choices):
        values = values.cast("array<string>")
    index = F.pmod(draw(seed, key, option), F.lit(len(choices))).cast("int")
    return F.get(values, index)


def style_columns(key: Column, seed: int = 0, overrides: dict | None = None) -> list[Column]:
    """One column per style option, drawn from ``key`` unless overridden."""
    overrides = overrides or {}
    cols = []
    for name in STYLE_COLUMNS:
        if name in overrides:
            value = overrides[name]
            col = F.lit(value)
            if value is None:
                col = col.cast("string")
        elif name == "wrap_width":
            col = (F.lit(WRAP_MIN) + F.pmod(draw(seed, key, name), F.lit(WRAP_SPAN))).cast("int")
        elif name == "sup_symbol":
            col = F.lit(SUP_SYMBOL)
        else:
            col = pick(seed, key, name, STYLE_CHOICES[name])
        cols.append(col.alias(name))
    return cols


def sample_styles(pages: DataFrame, seed: int = 0, overrides: dict | None = None) -> DataFrame:
    """One seeded style per '.html' page, keyed by its path."""
    html = pages.filter(F.col("path").endswith(".html"))
    return html.select("path", *style_columns(F.col("path"), seed, overrides))


_PAIR_TYPE = "struct<messy:string, simplified:string, preserved:boolean>"


def _render_messy(tree: M.El, style: dict) -> str:
    return MD.render(tree, {k: v for k, v in style.items() if k != "wrap_width"}, MESSY_SKIPPED).strip()


@pandas_udf(StringType())
def _messy(html: pd.Series, style: pd.DataFrame) -> pd.Series:
    styles = style.to_dict("records")
    return pd.Series([_render_messy(M.parse_html(h or ""), s) for h, s in zip(html, styles)])


def _pair(html: str, style: dict) -> tuple[str, str, bool]:
    """Messy text, simplified page and whether the second pass kept all text, from one parse."""
    tree, removed = M.parse_html(html), []
    messy = _render_messy(tree, style)
    simplified = S.simplify_tree(S.prune_tree(tree), removed=removed)
    return messy, M.serialize(simplified), not M.remove_ws("".join(removed))


def _pair_udf():
    """Arrow UDF: (html, style) -> messy text and simplified page, from one parse of each page."""

    @pandas_udf(_PAIR_TYPE)
    def run(html: pd.Series, style: pd.DataFrame) -> pd.DataFrame:
        rows = [_pair(h or "", s) for h, s in zip(html, style.to_dict("records"))]
        return pd.DataFrame(rows, columns=["messy", "simplified", "preserved"])

    return run.asNondeterministic()


def messy_markdown(pages: DataFrame, seed: int = 0, overrides: dict | None = None) -> DataFrame:
    """Each page rendered in its own seeded style; the style columns are kept."""
    ship_package(pages.sparkSession)
    styled = pages.select("path", "html", *style_columns(F.col("path"), seed, overrides))
    style = F.struct(*[F.col(c) for c in STYLE_COLUMNS])
    return styled.withColumn("messy", _messy(F.col("html"), style))


def messy_corpus(pages: DataFrame, seed: int = 0, overrides: dict | None = None) -> DataFrame:
    """Every '.html' page, simplified output included, in its seeded style.

    ``messy_path`` is where the text is stored: the page path with its last
    suffix replaced by '.messy'.
    """
    html = S.page_rows(pages, include_simplified=True)
    messy = messy_markdown(html, seed, overrides)
    target = F.concat(without_last_suffix(F.col("path")), F.lit(".messy"))
    return messy.select("path", target.alias("messy_path"), *STYLE_COLUMNS, "messy")


def write_messy_corpus(corpus: DataFrame, out_dir: str) -> None:
    """Store each page's messy text at its messy_path below ``out_dir``, from the executors."""
    from markloom.sources.file_tree import write_file_tree

    files = corpus.select(
        F.col("messy_path").alias("path"), F.encode(F.col("messy"), "UTF-8").alias("content")
    )
    write_file_tree(files, out_dir)


def markup_training_pairs(pages: DataFrame, seed: int = 0) -> DataFrame:
    """(messy Markdown, simplified HTML) of each page, with its preservation flag."""
    ship_package(pages.sparkSession)
    styled = S.page_rows(pages).select("path", "html", *style_columns(F.col("path"), seed))
    style = F.struct(*[F.col(c) for c in STYLE_COLUMNS])
    pairs = styled.withColumn("p", _pair_udf()(F.col("html"), style))
    return pairs.select("path", "p.messy", "p.simplified", "p.preserved", "heading_style", "bullets")


def _topic_pair_udf():
    """Arrow UDF: (DITA text, style) -> messy text and simplified HTML, or the error that prevents them."""

    @pandas_udf("struct<messy:string, simplified:string, error:string>")
    def run(content: pd.Series, style: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, s in zip(content, style.to_dict("records")):
            topic = D.convert_document(text.encode("utf-8"), normalize=False, markdown=False)
            pair = _pair(topic["html"], s)[:2] if topic["html"] else (None, None)
            rows.append((*pair, next(iter(topic["errors"]), None)))
        return pd.DataFrame(rows, columns=["messy", "simplified", "error"])

    return run.asNondeterministic()


def topic_training_pairs(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(messy Markdown, simplified HTML) of each DITA document (corpus_path, root, content).

    ``outcome`` is 'pair', or 'failure' with the stage and message of what went wrong.
    """
    ship_package(docs.sparkSession)
    styled = docs.select("corpus_path", "root", "content", *style_columns(F.col("corpus_path"), seed))
    style = F.struct(*[F.col(c) for c in STYLE_COLUMNS])
    made = styled.withColumn("p", _topic_pair_udf()(F.col("content"), style)).select("*", "p.*")
    stage, message = stage_and_message("error")
    return made.select(
        F.when(F.col("error").isNull(), "pair").otherwise("failure").alias("outcome"),
        "corpus_path", "root", "messy", "simplified", "heading_style", "bullets", stage.alias("stage"), message.alias("message"),
    )


def write_training_pairs(pairs: DataFrame, out_path: str) -> None:
    """Store the pairs as one Parquet table."""
    pairs.write.mode("overwrite").parquet(out_path)
