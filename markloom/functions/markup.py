"""A small document tree for HTML pages: lenient parsing, rewriting and serialization.

These run inside Arrow-batched Python tasks, one page at a time.  All walks
use explicit stacks, so pages with thousands of unclosed elements nest as
deep as they like without hitting Python's recursion limit.

Parsing rules: names are lower-cased, ``script`` and ``style`` hold raw
text, nothing is closed implicitly, an end tag closes up to the nearest open
element of that name, stray end tags are ignored, and everything still open
closes at the end.  Void elements never take children.  Reading takes time in
proportion to the page's length, whatever it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from html import escape, unescape
from itertools import chain, groupby, pairwise

# Elements that never have content (the HTML void elements).
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))

_WS = re.compile(r"\s+")


class El:
    """An element: lower-case tag, attributes as (name, value) pairs, children."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs=None, children=None):
        self.tag = tag
        self.attrs = attrs if attrs is not None else []
        self.children = children if children is not None else []


class Other:
    """A comment ('!--'), declaration ('!'), processing instruction ('?') or CDATA section ('cdata')."""

    __slots__ = ("kind", "data")

    def __init__(self, kind: str, data: str):
        self.kind = kind
        self.data = data


def append_child(children: list, node) -> None:
    """Append, merging adjacent text as a parser would."""
    if isinstance(node, str):
        if not node:
            return
        if children and isinstance(children[-1], str):
            children[-1] += node
            return
    children.append(node)


# Where markup begins; any other '<' is text.
_MARKUP = re.compile(r"<(?=[a-zA-Z!?]|/.)", re.DOTALL)
_TAG_NAME = re.compile(r"[a-zA-Z][^\t\n\r\f />]*+")
_BETWEEN = re.compile(r"[\s/]*+")
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/=>]*+)(\s*+=\s*+)?")
_UNQUOTED = re.compile(r"[^\s>]*+")
_RAW_END = {tag: re.compile(rf"</(?={tag}[\s/>])", re.IGNORECASE) for tag in RAW_TEXT}


def join_texts(children: list) -> None:
    """Merge neighbouring strings into one, in place."""
    if any(isinstance(a, str) and isinstance(b, str) for a, b in pairwise(children)):
        groups = groupby(children, lambda n: isinstance(n, str))
        children[:] = chain.from_iterable(["".join(g)] if text else g for text, g in groups)


class _Page:
    """Reads a page from start to end, looking at each character a bounded number of times."""

    def __init__(self, text: str):
        self.text = text
        self.root = El("#document")
        self.stack = [self.root]
        self.open = Counter()
        # A quotation mark after its last place in the page opens no value.
        self.last = {q: text.rfind(q) for q in "'\">"}

    def parse(self) -> El:
        text, at = self.text, 0
        while at < len(text):
            found = _MARKUP.search(text, at)
            end = found.start() if found else len(text)
            self.add_text(text[at:end])
            at = self.markup(end) if found else end
        while self.stack:
            join_texts(self.stack.pop().children)
        return self.root

    def add_text(self, data: str) -> None:
        if data:
            self.stack[-1].children.append(unescape(data))

    def markup(self, at: int) -> int:
        """Read the markup that begins at ``at`` and return where it ends."""
        text = self.text
        if text.startswith("<!--", at):
            # Comments may be as short as '<!-->'.
            return self.other("!--", at + 4, "-->", at + 2)
        if text.startswith("<![CDATA[", at):
            return self.other("cdata", at + 9, "]]>")
        if text[at + 1] == "?":
            return self.other("?", at + 2, ">")
        if text[at + 1] == "!":
            return self.other("!" if text[at + 2:at + 9].lower() == "doctype" else "!--", at + 2, ">")
        if text[at + 1] == "/":
            return self.end_tag(at)
        return self.start_tag(at)

    def other(self, kind: str, start: int, close: str, search_from: int | None = None) -> int:
        end = self.text.find(close, start if search_from is None else search_from)
        if end < 0:
            end = len(self.text)
        self.stack[-1].children.append(Other(kind, self.text[start:end]))
        return min(max(end, search_from or 0) + len(close), len(self.text))

    def end_tag(self, at: int) -> int:
        name = _TAG_NAME.match(self.text, at + 2)
        if not name:
            return at + 3 if self.text[at + 2] == ">" else self.other("!--", at + 2, ">")
        end = self.text.find(">", name.end()) if at < self.last[">"] else -1
        if end < 0:
            return self.unfinished(at)
        tag = name[0].lower()
        while self.open[tag]:
            closed = self.stack.pop()
            join_texts(closed.children)
            self.open[closed.tag] -= 1
            if closed.tag == tag:
                break
        return end + 1

    def start_tag(self, at: int) -> int:
        text = self.text
        if at > self.last[">"]:
            return self.unfinished(at)
        name = _TAG_NAME.match(text, at + 1)
        attrs, after = [], name.end()
        while True:
            start = _BETWEEN.match(text, after).end()
            if start == len(text):
                return self.unfinished(at)
            if text[start] == ">":
                break
            attribute = _ATTRIBUTE.match(text, start)
            after, value = attribute.end(), None
            if attribute[2]:
                quote = text[after:after + 1]
                if quote in ("'", '"') and after < self.last[quote]:
                    end = text.index(quote, after + 1)
                    value, after = text[after + 1:end], end + 1
                else:
                    value = _UNQUOTED.match(text, after)[0]
                    after += len(value)
                value = unescape(value)
            attrs.append((attribute[1].lower(), value))
        node = El(name[0].lower(), attrs)
        self.stack[-1].children.append(node)
        if node.tag in VOID or text[start - 1] == "/" and start > after:
            return start + 1
        self.stack.append(node)
        self.open[node.tag] += 1
        return self.raw_text(node.tag, start + 1) if node.tag in RAW_TEXT else start + 1

    def raw_text(self, tag: str, at: int) -> int:
        """The text of a script or style: up to its end tag, or to the end of the page."""
        found = _RAW_END[tag].search(self.text, at)
        end = found.start() if found else len(self.text)
        if end > at:
            self.stack[-1].children.append(self.text[at:end])
        return end

    def unfinished(self, at: int) -> int:
        """A tag in which the page ends is text."""
        self.add_text(self.text[at:])
        return len(self.text)


def parse_html(text: str) -> El:
    """Parse a page leniently into a '#document' element."""
    return _Page(text).parse()


_END = object()


def rewrite(
    root: El,
    delete: frozenset = frozenset(),
    unwrap: frozenset = frozenset(),
    drop_attrs: frozenset = frozenset(),
    removed: list | None = None,
) -> El:
    """A new tree without ``delete`` subtrees, ``unwrap`` wrappers and ``drop_attrs``.

    Text of deleted subtrees is appended to ``removed`` in document order.
    """
    out = El(root.tag, list(root.attrs))
    stack = [(iter(root.children), out.children, True)]
    while stack:
        rest, dst, whole = stack[-1]
        node = next(rest, _END)
        if node is _END:
            stack.pop()
            if whole:
                join_texts(dst)
            continue
        if isinstance(node, El):
            if node.tag in delete:
                if removed is not None:
                    removed.extend(texts(node))
            elif node.tag in unwrap:
                stack.append((iter(node.children), dst, False))
            else:
                copy = El(node.tag, [(k, v) for k, v in node.attrs if k not in drop_attrs])
                dst.append(copy)
                stack.append((iter(node.children), copy.children, True))
        else:
            dst.append(node)
    return out


def walk(root: El):
    """Every node below ``root`` in document order (pre-order)."""
    stack = [iter(root.children)]
    while stack:
        node = next(stack[-1], _END)
        if node is _END:
            stack.pop()
            continue
        yield node
        if isinstance(node, El):
            stack.append(iter(node.children))


def texts(root: El):
    return [n for n in walk(root) if isinstance(n, str)]


def vocabulary(root: El) -> tuple[list[str], list[tuple[str, str]]]:
    """Sorted distinct element names and (element, attribute) pairs below ``root``."""
    names, pairs = set(), set()
    for node in walk(root):
        if isinstance(node, El):
            names.add(node.tag)
            pairs.update((node.tag, k) for k, _ in node.attrs)
    return sorted(names), sorted(pairs)


def dotted(pairs: list[tuple[str, str]]) -> list[str]:
    """The pairs as sorted 'element.attribute' names."""
    return sorted({f"{tag}.{k}" for tag, k in pairs})


def _open_tag(node: El, close_void: bool) -> str:
    parts = [node.tag]
    for k, v in node.attrs:
        parts.append(k if v is None else f'{k}="{escape(v, quote=True)}"')
    return "<" + " ".join(parts) + ("/>" if close_void else ">")


def _other(node: Other) -> str:
    if node.kind == "!--":
        return f"<!--{node.data}-->"
    if node.kind == "!":
        return f"<!{node.data}>"
    if node.kind == "?":
        return f"<?{node.data}>"
    return f"<![CDATA[{node.data}]]>"


def serialize(root: El) -> str:
    """HTML text of the children of ``root``; it parses back to the same tree."""
    out: list[str] = []
    stack = [(iter(root.children), root)]
    while stack:
        it, parent = stack[-1]
        node = next(it, _END)
        if node is _END:
            stack.pop()
            if parent is not root:
                out.append(f"</{parent.tag}>")
            continue
        if isinstance(node, str):
            out.append(node if parent.tag in RAW_TEXT else escape(node, quote=False))
        elif isinstance(node, Other):
            out.append(_other(node))
        elif node.tag in VOID:
            out.append(_open_tag(node, True))
        else:
            out.append(_open_tag(node, False))
            stack.append((iter(node.children), node))
    return "".join(out)


def remove_ws(text: str) -> str:
    return _WS.sub("", text)
