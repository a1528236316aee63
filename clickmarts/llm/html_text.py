"""The main text of web pages, found by scoring the page's element tree.

Every paragraph earns points for its length and commas, less its share of link
text, and passes them to the elements around it: all to the nearest, half to the
next, and so on.  The element with most points holds the article.  Where the page
marks its article as such, only siblings that score well belong to it too; elsewhere
all text around it does, but for lists of links.  Navigation, adverts, notices, forms and reader
comments are known by their tags, roles and class names and take no part.  A form,
or a name like ``has-sidebar``, can also wrap the article; such elements do take part.
Headings keep their place whatever their name, and so does a header beside its paragraphs.
An empty or NULL page has no text; repeated pages give the same text again.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>""", re.S)
_MARKS = re.compile(r"""(?:\s|^)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that begin and end blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav noscript ol optgroup option p pre search section select "
    "summary table tbody td template tfoot th thead title tr ul".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style svg textarea title xmp".split())
#: Elements that never hold the article's text.
ASIDE = frozenset("aside button dialog footer form head menu nav noscript search select template".split())
#: Words in class names, ids and roles that mark the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer hidden login menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Ids of surroundings that also stand inside articles.
ASIDE_IDS = frozenset("comments disqus_thread respond".split())
#: Elements that no name marks, and those that hold content inside an article whatever their name.
_NEVER_NAMED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
_CONTENT = frozenset("table tbody thead tr td th pre blockquote figure".split())
#: Elements that an open element of the same kind ends at, looking outward.
_CLOSES = {"li": {"ul", "ol", "menu"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}, "dd": {"dl"}, "dt": {"dl"}, "option": {"select"}}
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote dd dt td th figcaption".split())


#: How an element is marked: not at all, in a way that may also wrap the article, or for sure.
_PLAIN, _MAYBE_ASIDE, _ASIDE = range(3)


def _aside_mark(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ASIDE and tag != "form":
        return _ASIDE
    mark = _MAYBE_ASIDE if tag == "form" or tag == "header" and not in_article else _PLAIN
    for name, value in _MARKS.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return _ASIDE
        # Inside an article, ids are mostly written from headings, and names of tables tell their content.
        named = not in_article or name != "id" and tag not in _CONTENT or value in ASIDE_IDS
        if name in ("class", "id", "role") and tag not in _NEVER_NAMED and named:
            # Elementor calls every piece of a page a widget, its paragraphs too.
            parts = {part.lower() for part in _NAME_PARTS.findall(value.replace("elementor-widget", ""))}
            if parts & ASIDE_NAMES or not in_article and parts & {"header", "masthead"}:
                mark = _MAYBE_ASIDE
    return mark


def _points(text: str, linked: int) -> float:
    return ((len(text) >= 25) + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


def _is_prose(tag: str, text: str, linked: int) -> bool:
    return linked < len(text) / 2 or tag in ("h1", "h2", "h3", "h4", "h5", "h6")


class _Tree:
    """Elements of a page as parallel lists, and its blocks of text."""

    def __init__(self, page: str):
        self.tags, self.parents, self.aside, self.maybe = ["html"], [-1], [False], []
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.text: list[str] = []
        self.linked = 0
        self._read(page)
        if self.maybe:
            self._leave_out_marked()

    def _leave_out_marked(self) -> None:
        """Drop the blocks of elements that may be aside, but for those that wrap the article.

        These contain main, or an article with most points of the page.  Where no
        article stands outside marked elements, they may also contain a smaller one or
        most points, together with an h1 or nearly all text that is not in other marked
        elements: comments and lists of related articles do not.
        """
        # A header beside paragraphs belongs to them; one beside whole parts of the page does not.
        told = {self.parents[element] for element, _, _ in self.blocks if self.tags[element] == "p"}
        self.maybe = [element for element in self.maybe if not (
            self.tags[element] == "header" and self.parents[element] in told and self.tags[self.parents[element]] not in ("html", "body"))]
        marked, inside, own = set(self.maybe), [0.0] * len(self.tags), [0.0] * len(self.tags)
        for element, text, linked in self.blocks:
            inside[element] += _points(text, linked)
        total, nearest = sum(inside), [0] * len(self.tags)
        for element in range(1, len(self.tags)):  # parents come first
            nearest[element] = element if element in marked else nearest[self.parents[element]]
        for element, points in enumerate(inside):
            own[nearest[element]] += points
        article, main, title = [0.0] * len(self.tags), [False] * len(self.tags), [False] * len(self.tags)
        for element in range(len(self.tags) - 1, 0, -1):
            parent, tag = self.parents[element], self.tags[element]
            inside[parent] += inside[element]
            article[parent] = max(article[parent], article[element], inside[element] if tag == "article" else 0.0)
            main[parent] |= (main[element] or tag == "main") and not self.aside[element]
            title[parent] |= title[element] or tag == "h1"
        holders = {nearest[element] for element, tag in enumerate(self.tags) if tag in ("article", "main") and not self.aside[element]}
        outside, shown = own[0], 0 in holders
        for element in sorted(marked, key=lambda element: (not main[element], not title[element], -inside[element], element)):
            above = nearest[self.parents[element]]
            wraps = main[element] or article[element] > total / 2 or not shown and (article[element] > 0 or inside[element] > total / 2) and (
                title[element] or inside[element] > 10 * outside)
            if wraps and above not in marked:
                marked.remove(element)
                outside, shown = outside + own[element], shown or element in holders
        for element in range(1, len(self.tags)):
            self.aside[element] |= element in marked or self.aside[self.parents[element]]
        self.blocks = [block for block in self.blocks if not self.aside[block[0]]]

    def _end_block(self, element: int) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.aside[element]:
            self.blocks.append((element, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def _read(self, page: str) -> None:
        stack, articles, in_link, at = [0], 0, False, 0

        def close(depth: int) -> None:
            nonlocal articles
            self._end_block(stack[-1])
            articles -= sum(self.tags[element] in ("article", "main") for element in stack[depth:])
            del stack[depth:]

        def find(tags: set[str], until: set[str] = frozenset()) -> int:
            for depth in range(len(stack) - 1, 0, -1):
                if self.tags[stack[depth]] in tags:
                    return depth
                if self.tags[stack[depth]] in until:
                    break
            return 0

        counts: dict[str, int] = {}
        last = page.rfind(">") + 1  # no tag ends beyond
        while match := _TAG.search(page, at, last):
            self._add(page[at:match.start()], in_link)
            at = match.end()
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(page)  # a comment that never ends
            end, tag = match[1], (match[2] or "").lower()
            if tag in RAW and not end:
                closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
            elif tag == "br":
                self.text.append(" ")
            elif tag == "a":
                in_link = not end
            elif tag not in BLOCKS:
                continue
            elif end:
                if counts.get(tag, 0) > 0 and (depth := find({tag})):
                    for element in stack[depth:]:
                        counts[self.tags[element]] -= 1
                    close(depth)
                    in_link = False
            else:
                self._end_block(stack[-1])
                inner = find({"p"}, {"button", "td", "th", "table"}) if counts.get("p", 0) > 0 else 0
                if tag in _CLOSES and counts.get(tag, 0) > 0:
                    inner = find({tag, "dd", "dt"} if tag in ("dd", "dt") else {tag}, _CLOSES[tag]) or inner
                if inner:
                    for element in stack[inner:]:
                        counts[self.tags[element]] -= 1
                    close(inner)
                if tag in EMPTY:
                    continue
                self.tags.append(tag)
                self.parents.append(stack[-1])
                mark = _ASIDE if self.aside[stack[-1]] else _aside_mark(tag, match[3], articles > 0)
                self.aside.append(mark == _ASIDE)
                if mark == _MAYBE_ASIDE:
                    self.maybe.append(len(self.tags) - 1)
                stack.append(len(self.tags) - 1)
                counts[tag] = counts.get(tag, 0) + 1
                articles += tag in ("article", "main")
        self._add(page[at:].partition("<!--")[0], in_link)
        self._end_block(stack[-1])

    def _add(self, raw: str, in_link: bool) -> None:
        if raw:
            text = html.unescape(raw)
            self.text.append(text)
            self.linked += len(text) if in_link else 0


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in page order, one per line; empty if there is none."""
    tree = _Tree(page or "")
    if not tree.blocks:
        return ""
    scores = [0.0] * len(tree.tags)
    for element, text, linked in tree.blocks:
        points = _points(text, linked)
        holder = tree.parents[element] if tree.tags[element] in _PARAGRAPHS else element
        for level in range(1, 6):
            if holder < 0:
                break
            scores[holder] += points / level
            holder = tree.parents[holder]
    best = max(range(len(scores)), key=scores.__getitem__)
    inside = best
    while inside >= 0 and tree.tags[inside] not in ("article", "main"):
        inside = tree.parents[inside]
    best = inside if inside >= 0 else best
    chosen = {best}
    for element, parent in enumerate(tree.parents):
        least = 0 if tree.tags[element] == "article" else 0.2 * scores[best]
        if parent == tree.parents[best] and (tree.tags[element] == "h1" or scores[element] >= max(least, 0.1)):
            chosen.add(element)
    around = set()
    if inside < 0:  # the article may be spread over many elements, at any level
        above = tree.parents[best]
        while above >= 0:
            around.add(above)
            above = tree.parents[above]
        branch = list(range(len(tree.tags)))  # the outermost element that does not hold the best one
        for element, parent in enumerate(tree.parents):
            if parent >= 0 and parent not in around:
                branch[element] = branch[parent]
        chosen |= {branch[element] for element, text, linked in tree.blocks if _is_prose(tree.tags[element], text, linked)} - around
    kept = [False] * len(tree.tags)
    for element, parent in enumerate(tree.parents):  # parents come first
        kept[element] = element in chosen or parent >= 0 and kept[parent]
    return "\n".join(text for element, text, linked in tree.blocks
                     if kept[element] or element in around and _is_prose(tree.tags[element], text, linked))


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """``main_text`` of a column of pages; NULL counts as an empty page."""
    return pages.map(main_text, na_action=None)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
