"""Extract the main text of web pages from the distribution of text over their lines.

Markup is stripped into lines, one for each block element. Menus, adverts and the like, known by their elements
or by what their classes, ids and roles say, leave no lines. Of the others, the number of characters outside links
is summed over windows of neighbouring lines. The text reaches from the surge before the first dense window to the dive
after the last, where a window holds nothing but links; what lies between is kept whole. If a page marks its article,
only lines inside count, and any window with text outside links is dense enough.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts

#: Lines of a window, and the characters it needs on pages that don't mark their article.
WINDOW, LEAST_CHARACTERS = 3, 60

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold the article's text.
_BESIDE = frozenset("head nav footer aside form select button dialog menu object audio video canvas".split())
#: Words in a class, id or role that say the same of any element.
_SAYS_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion recommended related replies search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
_SAYS_COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that may stand beside those in a name, as in `site-footer`; with any other, as in `has-sidebar`, it says nothing.
_NEUTRAL = frozenset(
    "area bar block bottom box buttons container content inner left links list main outer page primary right secondary "
    "section site top wrap wrapper".split()
)
#: Elements that leave an open head, or an open paragraph, as it is.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_IN_PARAGRAPH = _INLINE | frozenset("button canvas audio video object select option input textarea label iframe svg".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _is_beside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _BESIDE:
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    said: set[str] = set()
    for kind, *value in _NAMED.findall(attributes):
        # ids of an article's headings and sections are targets of links; only comments are told by theirs
        target = in_article and kind.lower() == "id" and (name in _HEADINGS or name == "section")
        telling = _SAYS_BESIDE if not target else _SAYS_COMMENTS if name == "section" else frozenset()
        words = [frozenset(_PARTS.findall(n)) for n in "".join(value).lower().split()]
        said.update(w for n in words if n <= telling | _NEUTRAL for w in n)
    if name == "article":
        return not said.isdisjoint(("comment", "comments", "ad", "advert", "promo", "related"))
    return not said.isdisjoint(_SAYS_BESIDE) or bool(_HIDDEN.search(attributes))


def _left_out(html: str, tokens: list[re.Match]) -> dict[int, tuple[int, int]]:
    """For each token that opens an element beside the article, the token and the place in the page where it has ended.

    Elements also end where HTML closes them without a tag. One that holds all articles of the page is kept, and so
    is one that holds most of the text of a page without articles, whatever it is called.
    """
    stack: list[tuple[str, int, bool]] = []
    opened: Counter[str] = Counter()
    ends: dict[int, tuple[int, int]] = {}
    texts, articles = [0], [0]  # characters and articles before each token
    at = 0

    def close(name: str, i: int, by_tag: bool = False) -> None:
        while stack:
            top, start, beside = stack.pop()
            opened[top] -= 1
            if beside:
                before = tokens[i].start() if i < len(tokens) else len(html)
                ends[start] = (i + 1, tokens[i].end()) if by_tag and top == name else (i, before)
            if top == name:
                return

    for i, token in enumerate(tokens):
        texts.append(texts[-1] + len(html[at : token.start()].strip()))
        at = token.end()
        name = (token["name"] or "").lower()
        articles.append(articles[-1] + (name in ("article", "main") and not token["close"]))
        if not name:
            continue
        if token["close"]:
            if opened[name]:
                close(name, i, by_tag=True)
            continue
        if opened["head"] and name not in _IN_HEAD:
            close("head", i)
        if opened["p"] and name not in _IN_PARAGRAPH:
            close("p", i)
        if name == "li" and opened["li"] and next(n for n, _, _ in reversed(stack) if n in ("li", "ul", "ol", "menu")) == "li":
            close("li", i)
        if name not in _VOID:
            stack.append((name, i, _is_beside(name, token["attributes"], opened["article"] + opened["main"] > 0)))
            opened[name] += 1
    close("", len(tokens))
    texts.append(texts[-1] + len(html[at:].strip()))
    articles.append(articles[-1])

    def holds_the_page(start: int, end: int) -> bool:
        name = tokens[start]["name"].lower()
        if name in _BESIDE and name != "form" or _HIDDEN.search(tokens[start]["attributes"]):
            return False
        if articles[-1]:
            return name not in ("article", "main") and articles[end] - articles[start + 1] == articles[-1]
        return 2 * (texts[min(end + (end == len(tokens)), len(texts) - 1)] - texts[start + 1]) > texts[-1]

    return {start: end for start, end in ends.items() if not holds_the_page(start, end[0])}


def _lines(html: str) -> tuple[list[tuple[str, int, bool]], bool]:
    """Each line's text, its characters outside links and whether an article holds it; whether there is an article."""
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    plain = links = articles = 0
    header = None  # depth of the element whose headings alone count
    tokens = list(_TOKEN.finditer(html))
    left_out, until = _left_out(html, tokens), 0
    heading = marked = False
    at = 0

    def flush() -> None:
        nonlocal plain
        line = " ".join("".join(text).split())
        if line:
            lines.append((line, plain, articles > 0))
        text.clear()
        plain = 0

    for i, token in enumerate(tokens):
        if i < until:
            continue
        if at < token.start() and (heading or not header):
            piece = unescape(html[at : token.start()])
            text.append(piece)
            plain += 0 if links else len("".join(piece.split()))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closing = bool(token["close"])
        if name not in _INLINE:
            flush()
        if i in left_out:
            flush()
            until, at = left_out[i]
        elif name == "a":
            links = 0 if closing else 1
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
            marked = True
        elif name == "header":
            depth = (header or 0) + (-1 if closing else 1)
            header = max(0, depth) or None
        elif name in _HEADINGS:
            heading = not closing and articles > 0
    if at < len(html) and not header:
        text.append(unescape(html[at:]))
        plain += 0 if links else len(text[-1].strip())
    flush()
    return lines, marked


def main_text(html: str) -> str:
    """The text of a page's article, blocks joined by one space; empty if it has none."""
    lines, marked = _lines(html)
    if marked:
        inside = [line for line in lines if line[2]]
        lines, marked = (inside, True) if inside else (lines, False)
    if not lines:
        return ""
    weights = [plain for _, plain, _ in lines]
    blocks = [sum(weights[i : i + WINDOW]) for i in range(max(1, len(weights) - WINDOW + 1))]
    least = 1 if marked else LEAST_CHARACTERS
    dense = [i for i, b in enumerate(blocks) if b >= least] or [max(range(len(blocks)), key=blocks.__getitem__)]
    first, last = dense[0], dense[-1]
    while first and blocks[first - 1]:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1]:
        last += 1
    kept = [i for i in range(first, min(last + WINDOW, len(lines))) if weights[i]]
    if marked:
        # single links at either end of an article belong to it, also if it holds nothing else
        begin = 0 if first == 0 or not kept else kept[0]
        end = len(lines) if last == len(blocks) - 1 or not kept else kept[-1] + 1
        return " ".join(text for text, _, _ in lines[begin:end])
    return " ".join(text for text, _, _ in lines[kept[0] : kept[-1] + 1]) if kept else ""


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replace the markup of each row by `text_column`, its main text; null markup gives an empty text."""
    names = [c for c in pages.columns if c not in (html_column, text_column)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h or "") for h in batch[html_column].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), texts], [*names, text_column])

    schema = pages.select(*names).withColumn(text_column, F.lit("").cast("string")).schema
    return map_texts(pages.select(*dict.fromkeys([*names, html_column])), extract, schema)
