"""The main text of web pages, told from the rest with a style tree per site."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_hexdigest, xxh64_intdigest

from salesforge.llm.tables import stored
from salesforge.llm.url_rules import url_host

#: A branch of unknown use goes if a site shows it on this many pages or more
#: with content of less than this entropy (0: always the same, 1: never).
LEAST_PAGES = 5
LEAST_ENTROPY = 0.5

# Elements whose content is no text of the page.
_UNREAD = {"script", "style", "noscript", "template", "iframe", "object", "canvas", "audio", "video", "textarea", "title"}
# Formulas and drawings: their elements part words, not blocks, and some are not shown.
_DRAWN = {"math", "svg"}
_NOT_SHOWN = {"annotation", "annotation-xml", "defs", "desc", "metadata"}
# Elements that never hold main text, and names of classes, ids and roles that say the same.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"} | _UNREAD
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup"
    " promo promoted recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription tags teaser toolbar topbar widget widgets".split()
)
# Words that add nothing about content: "related-posts" and "site-footer" say the same as
# "related" and "footer", but "share-price" and "notice-period" name a subject.
_PLAIN_WORDS = set(
    "area bar block box btn button buttons container content entries entry global group icon icons inner item items left link links list main"
    " outer page panel policy post posts right row section site slot stories text thread top bottom unit user users web wrap wrapper".split()
)
# Running text is never judged by its id, which is often made from its first words.
_JUDGED_BY_CLASS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Names such as "has-sidebar" or "sidebar-layout" tell what an element holds, not what it is.
_HOLDS = re.compile(r"(?<!\S)(?:(?:has|with|no|without)[-_]\S*|\S*layout\S*)", re.I)
_MAIN = {"article", "main"}
_MAIN_NAMES = set("article content entry main post story".split())
# Elements inside a block of text; all others begin and end one.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr q ruby rt rp s samp"
    " small source span strike strong sub sup time track tt u var wbr".split()
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end when the next of their kind begins; a paragraph also ends at any other block.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "tbody", "thead", "tr", "td", "th", "hr"}

# Comments and declarations, tags, tags with an open quote or cut off at the end, and text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)", re.S
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: How far the markup puts text aside: not at all; as an article, or as a part with a
#: main part's name, inside a wrapper whose name says menu, comments or the like; inside
#: such a wrapper; inside an element that never holds main text.
CLEAR, WRAPPED_ARTICLE, WRAPPED_PART, NAMED_ASIDE, ASIDE = range(5)


class Block:
    """A block of text: its branch of the page, and what the markup says of it."""

    __slots__ = ("branch", "aside", "main", "text")

    def __init__(self, branch: str, aside: int, main: bool, text: str):
        self.branch, self.aside, self.main, self.text = branch, aside, main, text


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order.

    A branch is the path of elements down to the block's container, each with its
    names, as a hash; paragraphs, lists and other parts of running text are no branches.
    """
    found: list[Block] = []
    stack = [("", "", CLEAR, False, False)]  # tag, branch, aside, main, inside an article
    opened: Counter[str] = Counter()  # tags in the stack
    text: list[str] = []

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            found.append(Block(*stack[-1][1:4], words))

    at, end, drawn_end = 0, len(html), 0
    while at < end:
        token = _TOKEN.match(html, at)
        at = token.end()
        closing, tag, attributes, words = token.groups()
        if words is not None:
            text.append(words)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        drawn = at <= drawn_end
        if (tag in _UNREAD or (drawn and tag in _NOT_SHOWN)) and not closing:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close and not attributes.endswith("/") else at if attributes.endswith("/") or tag in _NOT_SHOWN else end
            continue
        if tag in _DRAWN and not closing and not drawn:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            drawn, drawn_end = True, close.end() if close and not attributes.endswith("/") else at
        if drawn or tag in _INLINE or tag in _DRAWN:
            if drawn or tag == "br":
                text.append(" ")
            continue
        end_block()
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ()):
            opened[stack.pop()[0]] -= 1
        if tag not in _VOID:
            _, branch, aside, main, in_article = stack[-1]
            if tag not in _TEXT_BLOCKS or attributes:
                values = {name.lower(): "".join(value) for name, *value in reversed(_NAMES.findall(attributes))} if attributes else {}
                names = {w.lower() for value in values.values() for w in _WORD.findall(value)}
                judged = [value for name, value in values.items() if name == "class" or tag not in _JUDGED_BY_CLASS]
                own = [{w.lower() for w in _WORD.findall(name)} for value in judged for name in _HOLDS.sub("", value).split()]
                if tag not in ("html", "body"):
                    aside = _put_aside(tag, own, aside, main, in_article)
                main = main or tag in _MAIN or (tag not in ("html", "body") and not names.isdisjoint(_MAIN_NAMES))
                if tag not in _TEXT_BLOCKS or names:
                    branch = xxh64_hexdigest(f"{branch}/{'.'.join([tag, *sorted(names)])}")
            stack.append((tag, branch, aside, main, in_article or tag == "article"))
            opened[tag] += 1
    end_block()
    return found


def _put_aside(tag: str, own: list[set[str]], aside: int, main: bool, in_article: bool) -> int:
    """How far an element is put aside, from its tag, the words of its names and its parent's state."""
    if aside == ASIDE or (tag in _ASIDE and tag != "form") or (tag == "header" and not main):
        return ASIDE
    told = any(words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLAIN_WORDS for words in own)
    names = set().union(*own)
    if aside in (WRAPPED_PART, NAMED_ASIDE) and not in_article:
        if tag in _MAIN and (not told or not names.isdisjoint(_MAIN_NAMES)):
            return WRAPPED_ARTICLE
        if not told and not names.isdisjoint(_MAIN_NAMES):
            return WRAPPED_PART
    return NAMED_ASIDE if tag == "form" or (told and tag not in _MAIN) else aside


def kept_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that the markup leaves as main text: the article or main part, if it names one.

    Where it does not, an article in a wrapper named like a sidebar counts as well, and
    where nothing else is left, so does a part of such a wrapper named like a main part.
    """
    return (
        [b for b in blocks if b.aside == CLEAR and b.main]
        or [b for b in blocks if b.aside <= WRAPPED_ARTICLE]
        or [b for b in blocks if b.aside == WRAPPED_PART]
    )


def main_text(html: str, dull: frozenset[str] = frozenset()) -> str:
    """The main text of a page without the ``dull`` branches of its site."""
    return "\n\n".join(b.text for b in kept_blocks(page_blocks(html)) if b.branch not in dull)


def dull_branches(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Branches that a site repeats with nearly the same content: ``host`` and ``dull``.

    The pages of a host are merged into one style tree.  A branch's importance is
    how evenly its pages differ in content: the entropy of the content, over that of
    as many pages without repeats.  Branches inside an article are judged like others;
    those that the markup puts aside, such as a menu, need no judging.  So that a site
    of copied pages keeps them, pages with the same main text count once, and a branch
    that holds all the main text of most of its pages is not judged.
    """
    read = pages.select(url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).filter("html is not null")
    nodes = read.mapInArrow(_tree_nodes, "host string, page long, branch string, content long, alone int").distinct()
    contents = nodes.groupBy("host", "branch", "content").agg(F.count("*").alias("n"), F.sum("alone").alias("alone"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    branches = contents.groupBy("host", "branch").agg(total.alias("pages"), (entropy / F.log(total)).alias("importance"), F.sum("alone").alias("alone"))
    dull = branches.filter((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_ENTROPY) & (2 * F.col("alone") < F.col("pages")))
    return dull.groupBy("host").agg(F.collect_set("branch").alias("dull"))


def _tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per page and branch that may hold main text, with hashes of the page's main text and the branch's content."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            texts: dict[str, list[str]] = {}
            blocks = kept_blocks(page_blocks(html))
            for block in blocks:
                texts.setdefault(block.branch, []).append(block.text)
            page = _text_hash("\n".join(b.text for b in blocks))
            rows += [(host, page, branch, _text_hash("\n".join(parts)), int(len(texts) == 1)) for branch, parts in texts.items()]
        if rows:
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["host", "page", "branch", "content", "alone"])


def _text_hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) - (1 << 63)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out_col``.

    What the markup names as menu, header, footer, sidebar, notice, advert, form or
    comments goes, with scripts and styles.  If a page names its article or main
    part, only that is kept, also if a wrapper around it has such a name (see
    ``kept_blocks``).  Of what is left, branches go that the site repeats (see
    ``dull_branches``).  Blocks are joined by an empty line, with white space inside
    them as one space.  A null or empty page has an empty text.
    """
    branches = stored(dull_branches(pages, url_col, html_col), "dull_branches").toDF("_site_host", "_site_dull")
    known = pages.join(branches, url_host(F.col(url_col)) == F.col("_site_host"), "left")
    return known.withColumn(out_col, _extract(F.col(html_col), F.col("_site_dull"))).select(*[c for c in pages.columns if c != out_col], out_col)


def _extract(html: Column, dull: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array, branches: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", frozenset(b or ())) for p, b in zip(pages.to_pylist(), branches.to_pylist())], pa.string())

    return extract(html, dull)
