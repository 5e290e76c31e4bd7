"""Main text of web pages by tag-path ratios.

The text blocks of a page are grouped by the path of block tags that leads to
them. A path's text length and punctuation per block tell running text from
menus and lists. Both ratios are smoothed in page order, fused and compared with
a threshold. The blocks above it show which element holds the article; headings,
lists and short paragraphs inside that element belong to it as well.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.sources.tables import read_table

#: Weights of a block's neighbours and itself, and the threshold in standard deviations.
SMOOTHING, THRESHOLD = (0.25, 0.5, 0.25), 0.5
#: Share of the running text that an element must hold to stand for the page.
MAIN_SHARE = 0.9

_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>?|</([a-zA-Z][^\s/>]*+)[^>]*+>?|"""
    r"""<([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?|[^<]++|<""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？؟،।]")
_WORD = re.compile("[a-z]+")
_CAMEL = re.compile("(?<=[a-z])(?=[A-Z])")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: A start tag ends an open element of the second kind, unless one of the third was opened since.
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "article": ({"nav"}, set()), "main": ({"nav", "header"}, set()), "body": ({"head"}, set()),
}

#: Elements that are no part of an article wherever they stand.
_NO_TEXT = set("head nav footer aside form button select datalist noscript template svg canvas audio video object dialog".split())
_NO_TEXT_ROLES = set("navigation banner complementary contentinfo search form dialog alertdialog alert menu menubar toolbar".split())
#: Names (classes and ids) of other parts of a page, and of readers' comments and adverts.
_LAYOUT = set(
    "nav navbar navigation menu submenu breadcrumb breadcrumbs sidebar footer masthead topbar banner pagination pager toolbar "
    "widget share sharing social related recommended recommendations newsletter subscribe subscription signup login search".split()
)
_FOREIGN = set(
    "comment comments disqus replies ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
    "cookie cookies consent gdpr notice notification popup modal overlay".split()
)
#: Words that may follow in such names, and words before them that only say that a page has such a part.
_AFTER = set("list item items box block wrap wrapper container section area inner outer body content text unit slot links form thread bar message".split())
_HAS = set("has with no is without hide show".split())

_KEPT, _PART, _DROPPED = range(3)


def _kind(tag: str, attributes: dict[str, str], inside_main: bool) -> int:
    """Whether an element is left out by its tag, role or name."""
    if tag in _NO_TEXT or tag == "header" and not inside_main or attributes.get("role", "").lower() in _NO_TEXT_ROLES:
        return _DROPPED
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", ""):
        return _DROPPED
    kind = _KEPT
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = _WORD.findall(_CAMEL.sub("-", name).lower())
        while len(words) > 1 and words[-1] in _AFTER:
            words.pop()
        if words and words[0] not in _HAS:
            kind = max(kind, _DROPPED if words[-1] in _FOREIGN else _PART if words[-1] in _LAYOUT else _KEPT)
    return kind


class _Page:
    """Elements and text blocks of a page, in page order."""

    def __init__(self, html: str):
        self.parents, self.tags, self.paths = [-1], [""], [0]
        self.owner: list[int] = []  # the element of each block
        self.texts: list[str] = []
        self.linked: list[int] = []  # characters in links
        self._open = [(0, "", _KEPT)]
        self._places: dict[str, list[int]] = {}  # where elements of each tag stand among the open ones
        self._path_ids: dict[tuple[int, str], int] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        at = 0
        while at < len(html):
            found = _MARKUP.match(html, at)
            at = found.end()
            if found[1]:
                self._end(found[1].lower())
            elif found[2]:
                tag = found[2].lower()
                if tag in _RAW:
                    close = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(html, at)
                    at = close.end() if close else len(html)
                else:
                    self._start(tag, found[3])
            elif found[0][0] != "<" or found[0] == "<":
                if self._open[-1][2] == _KEPT:
                    text = unescape(found[0])
                    self._parts.append(text)
                    if self._places.get("a"):
                        self._link_chars += len(text.strip())
        self._close_block()

    def _close_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.owner.append(next(element for element, tag, _ in reversed(self._open) if tag in _BLOCKS or not element))
            self.texts.append(text)
            self.linked.append(self._link_chars)
        self._parts, self._link_chars = [], 0

    def _last(self, tags: set[str]) -> int:
        """Place of the last open element with one of the tags, or -1."""
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=-1)

    def _pop_to(self, place: int) -> None:
        if any(tag in _BLOCKS for _, tag, _ in self._open[place:]):
            self._close_block()
        for _, tag, _ in self._open[place:]:
            self._places[tag].pop()
        del self._open[place:]

    def _end(self, tag: str) -> None:
        place = self._last({tag})
        if place > 0:
            self._pop_to(place)
        elif tag in ("br", "p"):
            self._parts.append(" ")

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID:
            if tag == "hr":
                self._close_block()
            elif tag != "wbr":
                self._parts.append(" " if tag == "br" else "")
            return
        ended, since = _IMPLIED.get(tag, (set(), set()))
        for some, border in ((ended, since), ({"p"} if tag in _BLOCKS else set(), {"table"} if tag != "table" else set())):
            if (place := self._last(some)) > self._last(border) and place > 0:
                self._pop_to(place)
        if tag in _BLOCKS:
            self._close_block()
        elif tag in ("td", "th"):
            self._parts.append(" ")
        values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
        above, _, outer = self._open[-1]
        if tag == "main" or tag == "article" and outer == _PART:
            outer = _KEPT
        kind = max(outer, _KEPT if tag in ("html", "body", "main") else _kind(tag, values, self._last({"main", "article"}) > 0))
        element = above
        if tag in _BLOCKS:
            element = len(self.parents)
            self.parents.append(above)
            self.tags.append(tag)
            # Elements without a meaning of their own are told apart by their class.
            step = (self.paths[above], f"{tag}.{values.get('class', '')}" if tag in ("div", "section") else tag)
            self.paths.append(self._path_ids.setdefault(step, len(self._path_ids) + 1))
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((element, tag, kind))


def path_scores(paths: np.ndarray, length: np.ndarray, punctuation: np.ndarray) -> np.ndarray:
    """The fused ratio of each block in page order: text length and punctuation per block of its path, both smoothed."""
    _, which, count = np.unique(paths, return_inverse=True, return_counts=True)
    fused = np.ones(len(paths))
    for amount in (length, punctuation):
        ratio = (np.bincount(which, amount) / count)[which]
        padded = np.pad(ratio, len(SMOOTHING) // 2, mode="edge")
        fused *= np.convolve(padded, SMOOTHING, "valid")
    return np.sqrt(fused)


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, with an empty line between them."""
    page = _Page(html)
    if not page.texts:
        return ""
    owner, linked = np.array(page.owner), np.array(page.linked)
    length = np.fromiter(map(len, page.texts), np.int64, len(page.texts))
    own = np.maximum(length - linked, 0)
    punctuation = np.fromiter((len(_PUNCTUATION.findall(text)) for text in page.texts), np.int64, len(length))
    score = path_scores(np.array(page.paths)[owner], own, np.where(linked * 2 > length, 0, punctuation))
    running = score >= THRESHOLD * score.std()

    # Running text in each element and all elements inside it; parents come before their children.
    held = np.bincount(owner, np.where(running, own, 0), minlength=len(page.parents))
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    best = 0
    if held[0]:
        for element in range(1, len(held)):
            if page.parents[element] == best and held[element] >= MAIN_SHARE * held[0]:
                best = element
    inside = np.zeros(len(held), bool)
    inside[_whole_article(page, best, owner)] = True
    for element in range(1, len(held)):
        inside[element] |= inside[page.parents[element]]
    links_only = ~running & (linked * 2 > length)
    return "\n\n".join(page.texts[i] for i in np.flatnonzero(inside[owner] & ~links_only))


def _whole_article(page: _Page, element: int, owner: np.ndarray) -> int:
    """The element of the article that running text in ``element`` belongs to: it also holds the headline."""
    above = [element]
    while above[-1]:
        above.append(page.parents[above[-1]])
    for tags in (("article",), ("main",)):
        for each in above:
            if page.tags[each] in tags:
                return each
    headline = next((each for each in owner.tolist() if page.tags[each] == "h1"), None)
    if headline is None:
        return above[1] if page.tags[element] == "p" else element
    while headline not in above:
        headline = page.parents[headline]
    return headline if above.index(headline) else element


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the article in ``html``, and ``n_chars``, its length in code points.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, hidden elements and readers' comments. Character references
    are decoded, white space inside a block becomes one space. Null or empty
    html, and pages without text, give empty text. Rows and other columns stay;
    columns already named ``text`` or ``n_chars`` are replaced.
    """

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py() or "") for html in column), pa.string())

    return pages.withColumn("text", text("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
