import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from markloom.functions import markup as M
from markloom.operators import simplify as S
from markloom.plans import web_pages as W
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def simplify(html):
    return S.simplify_page(html)


# Small pages below are made up for the tests.


def test_example_from_rules():
    r = simplify('<div><p class="c">a<br>b<sup>2</sup></p></div>')
    assert r["simplified"] == "<p>ab2</p>"
    assert r["elements"] == ["p"]
    assert r["attributes"] == []
    assert r["removed_text"] == ""


def test_pass_one_deletes_elements_and_attributes():
    r = simplify(
        '<p title="t" alt="a" nav="n" id="x">keep<object>o</object><samp>s</samp>'
        "<nav>n</nav><meta charset=utf-8><figure>f</figure></p>"
    )
    assert r["pruned"] == '<p id="x">keep</p>'
    assert r["pruned_attributes"] == ["p.id"]
    assert r["simplified"] == "<p>keep</p>"


def test_pass_two_keeps_script_style_title_footer_comments_doctype():
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head>"
        "<body><!-- c --><script>if (a < b) x = '</p>';</script><footer>f</footer></body></html>"
    )
    r = simplify(page)
    assert r["simplified"].startswith("<!DOCTYPE html>")
    for part in ("<title>T</title>", "<!-- c -->", "<footer>f</footer>", "</p>';</script>"):
        assert part in r["simplified"]
    assert r["elements"] == ["body", "footer", "head", "html", "script", "style", "title"]


def test_removed_text_and_exact_attribute_names():
    r = simplify('<p data="d" data-x="y">a<map><area>in area</area> map text</map>b</p>')
    assert r["simplified"] == '<p data-x="y">ab</p>'
    assert r["removed_text"] == "inareamaptext"
    assert r["attributes"] == ["p.data-x"]


def test_unclosed_and_stray_tags():
    tree = M.parse_html("<p><b>one<p>two</i></b>three")
    assert M.serialize(tree) == "<p><b>one<p>two</p></b>three</p>"


def tree(root):
    """Elements as (tag, attributes, children), other markup as (kind, data), text as it is."""
    return [
        n if isinstance(n, str) else (n.kind, n.data) if isinstance(n, M.Other) else (n.tag, dict(n.attrs), tree(n))
        for n in root.children
    ]


@pytest.mark.parametrize("page, expected", [
    ("<p>x<script>abc</p>y", [("p", {}, ["x", ("script", {}, ["abc</p>y"])])]),
    ("<map>a<style>lost</STYLE >b", [("map", {}, ["a", ("style", {}, ["lost"]), "b"])]),
    ("<SCRIPT>a</scripts></script\n>b", [("script", {}, ["a</scripts>"]), "b"]),
    ("<a B=1 c='2' d = \"3\" e f=>x</a>", [("a", {"b": "1", "c": "2", "d": "3", "e": None, "f": ""}, ["x"])]),
    ("<p title=\"a>b\">x</p>", [("p", {"title": "a>b"}, ["x"])]),
    ("<p id=\"a>b", [("p", {"id": '"a'}, ["b"])]),
    ("<p/>a<br>b</br>c", [("p", {}, []), "a", ("br", {}, []), "bc"]),
    ("1 < 2 <3 &lt;&amp;&nope; <b", ["1 < 2 <3 <&&nope; <b"]),
    ("a<!-- b -->c<!-->d<!-- e", ["a", ("!--", " b "), "c", ("!--", ""), "d", ("!--", " e")]),
    ("<!DOCTYPE html><?x y?><![CDATA[<z>]]></>a</ q>", [("!", "DOCTYPE html"), ("?", "x y?"), ("cdata", "<z>"), "a", ("!--", " q")]),
])
def test_parsed_trees(page, expected):
    root = M.parse_html(page)
    assert tree(root) == expected
    assert tree(M.parse_html(M.serialize(root))) == expected


@pytest.mark.parametrize("piece", [
    "<a ", "<a b='", "<a b=\">", "<a x='\">", "<p><b>", "<!--", "<![CDATA[", "</x", "a</x>", "< ", "<script>", "</script ", "<span>a</span>",
])
def test_pages_are_simplified_in_linear_time(piece):
    def seconds(n):
        begun = time.process_time()
        simplify(piece * n)
        return time.process_time() - begun

    assert seconds(20_000) < 2
    # Ten times as long takes far less than a hundred times as long.
    assert seconds(100_000) < 30 * max(seconds(10_000), 0.02)


def test_text_of_an_unclosed_script_is_removed_text():
    assert simplify("<map>a<script>lost")["removed_text"] == "alost"


tags = st.sampled_from(["div", "p", "span", "b", "br", "map", "area", "u", "nav", "a", "sup"])
attrs = st.sampled_from(['', ' class="c"', ' href="h"', ' title="t"', ' data-x="1"', ' id=i'])
texts = st.text(alphabet="ab <>&\n", max_size=4)
pieces = st.one_of(
    st.builds(lambda t, a: f"<{t}{a}>", tags, attrs),
    st.builds(lambda t: f"</{t}>", tags),
    texts,
)


@settings(max_examples=200, deadline=None)
@given(st.lists(pieces, max_size=30))
def test_simplify_is_idempotent_and_serialization_reparses(parts):
    page = "".join(parts)
    once = simplify(page)
    twice = simplify(once["simplified"])
    assert twice["simplified"] == once["simplified"]
    assert twice["removed_text"] == ""
    pruned = S.prune_tree(M.parse_html(page))
    assert M.serialize(M.parse_html(M.serialize(pruned))) == M.serialize(pruned)


def pages_table(base):
    return pq.read_table(os.path.join(base, "web_docs.parquet")).to_pandas()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_simplify_corpus_matches_per_page_function(spark, folder):
    base = os.path.join(data_root(), folder)
    df = pages_table(base)
    df = df[df.path.str.endswith(".html") & ~df.path.str.endswith(".simplified.html")]
    want = {}
    for path, html in zip(df.path, df.html):
        r = simplify(html)
        attrs = [a for a in r["attributes"] if a.split(".")[-1] not in S.KNOWN_ATTRIBUTES]
        out = path[: -len(".html")] + ".simplified.html"
        want[path] = (out, r["simplified"], r["removed_text"] == "", tuple(r["elements"]), tuple(attrs))
    got = {
        r.path: (r.out_path, r.simplified, r.preserved, tuple(r.elements), tuple(r.attributes))
        for r in W.simplify_html_corpus_query(spark, base).collect()
    }
    assert got == want

    vocab = Counter(e for v in want.values() for e in v[3])
    got_vocab = {r.element: r.pages for r in W.element_vocabulary_query(spark, base).collect()}
    assert got_vocab == dict(vocab)
    unknown = {a for v in want.values() for a in v[4]}
    got_unknown = {r.element_attribute for r in W.unknown_attributes_query(spark, base).collect()}
    assert got_unknown == unknown

    hosts = {}
    for path, v in want.items():
        h = hosts.setdefault(path.split("/")[1], [0, 0, set()])
        h[0] += 1
        h[1] += not v[2]
        h[2].update(v[4])
    got_hosts = {
        r.host: (r.pages, r.not_preserved, r.attribute_kinds)
        for r in W.host_simplification_audit_query(spark, base).collect()
    }
    assert got_hosts == {k: (a, b, len(c)) for k, (a, b, c) in hosts.items()}


def test_sample_styles_match_sql(spark, sf001):
    got = assert_same(W.sample_styles_query(spark, sf001), duck(sf001), W.SAMPLE_STYLES_SQL)
    assert sum(got.values()) > 0


def test_style_overrides_replace_single_options(spark, sf001):
    from markloom.operators import render as RD

    pages = spark.read.parquet(os.path.join(sf001, "web_docs.parquet"))
    base = {r.path: r for r in RD.sample_styles(pages).collect()}
    over = {r.path: r for r in RD.sample_styles(pages, overrides={"bullets": "-"}).collect()}
    for path, row in over.items():
        assert row.bullets == "-"
        assert row.heading_style == base[path].heading_style


def test_training_pairs_do_not_depend_on_partitioning(spark, sf001):
    from markloom.operators import render as RD

    pages = spark.read.parquet(os.path.join(sf001, "web_docs.parquet"))
    one = {tuple(r) for r in RD.markup_training_pairs(pages.coalesce(1)).collect()}
    many = {tuple(r) for r in RD.markup_training_pairs(pages.repartition(7)).collect()}
    assert one == many and len(one) > 0


def test_strict_check_fails_on_lost_text(spark):
    # Made-up pages: the second one keeps text inside a deleted 'map' element.
    pages = spark.createDataFrame(
        [("ok.html", "<p>a<br>b</p>"), ("lost.html", "<p>a<map>gone</map></p>")],
        "path string, html string",
    )
    rows = {r.path: r for r in S.simplification_check(pages).collect()}
    assert rows["ok.html"].preserved and not rows["lost.html"].preserved
    assert rows["lost.html"].removed_text == "gone"
    with pytest.raises(Exception, match="lost.html"):
        S.simplification_check(pages, strict=True).collect()
    only_ok = pages.filter("path = 'ok.html'")
    assert S.simplify_html_corpus(only_ok, strict=True).first().preserved


@pytest.mark.parametrize("page, simplified, leftover", [
    ("a<![foo[ x ]]>b", "a<!--[foo[ x ]]-->b", []),
    ("<p><![CDATA[x<b>]]></p>", "<p><![CDATA[x<b>]]></p>", []),
    ("<a x.href=1 y.z=2 href=3>t</a>", '<a x.href="1" y.z="2" href="3">t</a>', ["a.x.href", "a.y.z"]),
    ("<b>x</i></b>y</b>", "<b>x</b>y", []),
])
def test_rules_by_hand(page, simplified, leftover):
    r = simplify(page)
    assert (r["simplified"], r["leftover"]) == (simplified, leftover)
    assert simplify(r["simplified"])["simplified"] == simplified


def test_stray_end_tags_parse_quickly():
    import time

    start = time.perf_counter()
    M.parse_html("<p>" * 20_000 + "</i>" * 20_000)
    assert time.perf_counter() - start < 1


def test_pages_are_parsed_once(spark, sf001):
    for query in (W.host_simplification_audit_query, W.markup_training_pairs_query):
        plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
