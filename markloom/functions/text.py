"""Column expressions that read document text: the header gate and DOCTYPE sniffing.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts: Java's \s misses most of the
# Unicode ones, so the class adds the separators and the C0/C1 controls.
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
NON_WS = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]"

# How many characters (code points) of a document the header gate looks at.
GATE_WINDOW = 500

# Markers that let a document through the header gate, all case-sensitive:
# a DOCTYPE together with the OASIS owner id, a TEI root, or an NLM public id.
GATE_DOCTYPE = "<!DOCTYPE"
GATE_OASIS = "OASIS"
GATE_TEI = "<TEI"
GATE_NLM = "//NLM//DTD"

# The first DOCTYPE declaration of the prolog: an optional byte-order mark,
# then only white space, processing instructions and comments before it.  The
# captured text runs to the first unquoted '[' (internal subset) or '>'.
# Possessive quantifiers keep the match linear on long prologs.
DOCTYPE_PATTERN = (
    r"(?is)\A\x{FEFF}?(?:\s++|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE\s++"
    r"((?:[^>\[\"']++|\"[^\"]*+\"|'[^']*+')*+)"
)

# Family keywords, tested in this order against the lower-cased DOCTYPE; the
# first one contained wins.
FAMILY_MARKERS = (
    ("dita", "dita"),
    ("docbook", "docbook"),
    ("jats", "jats"),
    ("www.tei-c.org", "tei"),
    ("html", "html"),
)

FAMILIES = tuple(family for _, family in FAMILY_MARKERS)


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def remove_ws(col: Column) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(col, f"{WS}+", "")


def header_gate(content: Column, window: int = GATE_WINDOW) -> Column:
    """True when the first ``window`` characters carry a markup header; false for null."""
    head = F.substring(content, 1, window)
    hit = (
        (head.contains(GATE_DOCTYPE) & head.contains(GATE_OASIS))
        | head.contains(GATE_TEI)
        | head.contains(GATE_NLM)
    )
    return F.coalesce(hit, F.lit(False))


def doctype_text(content: Column) -> Column:
    """Lower-cased, trimmed text of the prolog's DOCTYPE, or null when there is none."""
    raw = F.regexp_extract(content, DOCTYPE_PATTERN, 1)
    return F.nullif(F.lower(strip_ws(raw)), F.lit(""))


def doctype_root(doctype: Column) -> Column:
    """First white-space-delimited word of a DOCTYPE text."""
    return F.nullif(F.regexp_extract(doctype, f"^{WS}*({NON_WS}+)", 1), F.lit(""))


def doctype_family(doctype: Column) -> Column:
    """Markup family named by a DOCTYPE text, or null."""
    expr = None
    for marker, family in FAMILY_MARKERS:
        cond = doctype.contains(marker)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr


def valid_text(content: Column) -> Column:
    """Binary content as a string, with undecodable bytes replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def content_digest(content: Column) -> Column:
    """SHA-256 of the content's bytes as 32 binary bytes.

    Used wherever contents must compare exactly: no two different contents
    are known to share a SHA-256 digest, unlike MD5, whose collisions are
    published as files.  The fixed-size key is what crosses a shuffle.
    """
    return F.unhex(F.sha2(content, 256))
