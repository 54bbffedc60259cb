"""Main text of web pages by tag-path ratios.

The texts of a page are grouped by tag path, from the root to the block that holds
them. Articles have paths with much text and punctuation per block and little of it
in links; menus and notices don't. Each path's text and punctuation ratios are fused
into one score and smoothed over neighbouring blocks. Paths above a share of the best
score are content, with the blocks that stand beside them in the same container, such
as headings and short paragraphs. The container is the article element around a block
or, without one, its parent. Lists and tables beside content are content too, but those
made of links only between two content blocks, as they are menus elsewhere.

Names such as "sidebar" or "comments" mark furniture only where little of the page's text
stands under them, or where a stronger text stands elsewhere: wrappers of whole pages
carry such names too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
SKIPPED = frozenset(
    "aside button canvas dialog embed footer form head iframe input menu nav noscript object option script select style "
    "svg template textarea title".split())
# Words of a class, id or role that can mark furniture of the page.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# With these words, a name tells how the page around is laid out, as in "has-sidebar".
LAYOUT = frozenset("has no not with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main"))
LISTS = frozenset("dl ol table ul".split())
PUNCTUATION = re.compile(r"[.,;:!?。,、]")
SPACE = re.compile(r"\s+")
TAG_START = re.compile(r"<[a-zA-Z/!?]")
# A path is content from this share of the best path's score, unless most of its text is in links.
LEAST_SHARE = 0.2
# A name marks furniture without a look at the scores if less than this share of the unlinked text is under it.
SMALL_SHARE = 0.3
# Where the main text stands beside the article elements, paths in them are content from this share of the best score.
TEASER_SHARE = 0.6


class _Path:
    """The blocks from the root to one kind of block; the same object for equal paths."""

    def __init__(self, tag: str = "", in_article: bool = False) -> None:
        self.tag, self.in_article = tag, in_article
        self.below: dict[str, _Path] = {}

    def to(self, tag: str) -> _Path:
        if tag not in self.below:
            self.below[tag] = _Path(tag, self.in_article or tag in ARTICLE)
        return self.below[tag]


class _List(NamedTuple):
    """A list or table, the block that it stands in, and the list around that."""

    number: int
    inside: int
    around: _List | None


class _Element(NamedTuple):
    tag: str
    skipped: bool
    linked: bool  # in a link
    names: frozenset[str]  # furniture names of this element and those around it
    # Of the innermost block:
    path: _Path
    number: int
    parent: int  # the block around it
    article: int  # the innermost article element, 0 for none
    lists: _List | None
    block_names: frozenset[str]
    aside: bool  # a heading or paragraph with such a name


class _Block(NamedTuple):
    path: _Path
    container: int
    lists: _List | None
    text: str
    linked: int  # characters in links
    names: frozenset[str]
    aside: bool


def _furniture_names(attrs: list) -> frozenset[str]:
    """The names in class, id and role that have a word for furniture."""
    names = (name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split())
    return frozenset(name for name in names if FURNITURE & (words := set(re.split(r"[^a-z]+", name))) and not LAYOUT & words)


class _Blocks(HTMLParser):
    """Collects a page's text blocks, each with its tag path and the element around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, frozenset(), _Path(), 0, 0, 0, None, frozenset(), False)]
        self.opened: Counter[str] = Counter()
        self.elements = 0
        self.blocks: list[_Block] = []
        self.titled: set[str] = set()  # furniture names around a top heading
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            at = self.open[-1]
            self.blocks.append(_Block(at.path, at.article or at.parent, at.lists, text, min(self.linked, len(text)), at.block_names, at.aside))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        within = self.open[-1]
        hidden = any(key == "hidden" for key, _ in attrs)
        skipped = within.skipped or tag in SKIPPED or hidden or tag == "header" and not within.path.in_article
        names, aside = within.names, False
        if tag == "main":
            names = frozenset()  # what is around the main element wraps the page, whatever its name
        elif attrs and tag in BLOCKS and tag not in ("html", "body", "article") and (own := _furniture_names(attrs)):
            if tag == "p" or tag in HEADINGS:
                aside = True
            else:
                names |= own
        if tag == "h1":
            self.titled |= names
        self.opened[tag] += 1
        linked = within.linked or tag == "a"
        if tag not in BLOCKS:
            self.open.append(within._replace(tag=tag, skipped=skipped, linked=linked, names=names))
            return
        self.elements += 1
        self.open.append(_Element(
            tag, skipped, linked, names, within.path.to(tag), self.elements, within.number,
            self.elements if tag in ARTICLE else within.article,
            _List(self.elements, within.number, within.lists) if tag in LISTS else within.lists, names, aside))

    def _close(self, first: int) -> None:
        """Close the open elements from ``first`` on."""
        self.opened.subtract(e.tag for e in self.open[first:])
        del self.open[first:]

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; a list item, row or cell ends the one before it."""
        if tag == "body":
            ends, within = "head", ()
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            ends, within = tag, ("ul", "ol", "dl", "table", "select")
        else:
            ends, within = "p", ("article", "td", "th", "li", "div", "section", "blockquote")
        if not self.opened[ends]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == ends:
                self._close(i)
                return
            if self.open[i].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.opened[tag]:
            self._close(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.parts.append(data)
            if self.open[-1].linked:
                self.linked += len(data)


def _path_scores(blocks: list[_Block]) -> dict[_Path, float]:
    """Each path's best score among its blocks, smoothed over neighbours."""
    totals: dict[_Path, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for b in blocks:
        for i, n in enumerate((1, len(b.text), len(PUNCTUATION.findall(b.text)), b.linked)):
            totals[b.path][i] += n
    scores = {path: log1p(size / n) * (1 + log1p(marks / n)) * (1 - linked / size) for path, (n, size, marks, linked) in totals.items()}
    own = [scores[b.path] for b in blocks]
    best: dict[_Path, float] = defaultdict(float)
    for i, (b, s) in enumerate(zip(blocks, own)):
        best[b.path] = max(best[b.path], (2 * s + own[max(i - 1, 0)] + own[min(i + 1, len(own) - 1)]) / 4)
    return best


def _without_furniture(blocks: list[_Block], titled: set[str]) -> list[_Block]:
    """Leave out the blocks under names that mark furniture on this page.

    A name with much text under it does so if an article with a top heading or a stronger text stands elsewhere.
    """
    under: dict[str, int] = defaultdict(int)
    for b in blocks:
        for name in b.names:
            under[name] += len(b.text) - b.linked
    small = SMALL_SHARE * sum(len(b.text) - b.linked for b in blocks)
    blocks = [b for b in blocks if all(under[name] >= small for name in b.names)]
    for name in sorted(under.keys() - titled, key=lambda name: (under[name], name)):
        inside, outside = [b for b in blocks if name in b.names], [b for b in blocks if name not in b.names]
        if inside and outside and (any(b.path.tag == "h1" and b.path.in_article for b in outside)
                                   or max(_path_scores(outside).values()) >= max(_path_scores(inside).values())):
            blocks = outside
    return blocks


def _articles_hold_the_text(blocks: list[_Block], best: dict[_Path, float], marked: set[_Path]) -> bool:
    """Whether the main text is in article elements, not beside teasers or comments that are marked as articles.

    It is beside them if the best path and most of the unlinked text are, and no article has a top heading.
    """
    if not marked or any(path.tag == "h1" for path in marked):
        return bool(marked)
    inside = sum(len(b.text) - b.linked for b in blocks if b.path in marked)
    return 2 * inside >= sum(len(b.text) - b.linked for b in blocks) or max(best, key=best.get) in marked


def _paths_of_links(blocks: list[_Block]) -> set[_Path]:
    """The paths whose blocks have more than half of their text in links."""
    unlinked: dict[_Path, int] = defaultdict(int)
    for b in blocks:
        unlinked[b.path] += len(b.text) - 2 * b.linked
    return {path for path, n in unlinked.items() if n < 0}


def _lists_beside(blocks: list[_Block], ends: dict[int, list[int]]) -> set[int]:
    """The lists and tables that stand in a content container, with all that is in them.

    ``ends`` has the first and last block of each content container. A list made of links
    only has to stand between two of them.
    """
    lists: dict[int, _List] = {}
    unlinked: dict[int, int] = defaultdict(int)
    first: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if b.lists:
            unlinked[b.lists.number] += len(b.text) - 2 * b.linked
            first.setdefault(b.lists.number, i)
        around = b.lists
        while around and around.number not in lists:
            lists[around.number] = around
            around = around.around
    for number in sorted(lists, reverse=True):  # inner lists first
        if around := lists[number].around:
            unlinked[around.number] += unlinked[number]
            first[around.number] = min(first[number], first.get(around.number, len(blocks)))
    found: set[int] = set()
    for number in sorted(lists):
        _, inside, around = lists[number]
        beside = inside in ends and (unlinked[number] >= 0 or ends[inside][0] < first[number] < ends[inside][1])
        if beside or around and around.number in found:
            found.add(number)
    return found


def _with_lists(blocks: list[_Block], content: set[int]) -> list[_Block]:
    """The blocks of the containers in ``content``, with the lists and tables that stand in these."""
    ends: dict[int, list[int]] = {}  # first and last block of each container
    for i, b in enumerate(blocks):
        if b.container in content:
            ends.setdefault(b.container, [i, i])[1] = i
    beside = _lists_beside(blocks, ends)
    return [b for b in blocks if b.container in content or b.lists and b.lists.number in beside]


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, one to a line; empty for NULL and pages without text."""
    page, html = _Blocks(), html or ""
    if cut := TAG_START.search(html, html.rfind(">") + 1):
        html = html[:cut.start()]  # the page was cut off inside a tag
    page.feed(html)
    page.close()
    page.end_block()
    blocks = _without_furniture(page.blocks, page.titled)
    if not blocks:
        return ""
    best = _path_scores(blocks)
    marked = {path for path in best if path.in_article}
    top, top_marked = max(best.values()), max((best[path] for path in marked), default=0)
    if _articles_hold_the_text(blocks, best, marked):
        # Text around the articles is content only if it is as strong as the best in them.
        least = {path: LEAST_SHARE * top_marked if path in marked else top_marked for path in best}
    else:
        least = {path: (TEASER_SHARE if path in marked else LEAST_SHARE) * top for path in best}
    # A heading or paragraph named like furniture is content only for the sake of others in its container.
    links = _paths_of_links(blocks)
    strong = [b for b in blocks if best[b.path] >= least[b.path] and b.path not in links] or blocks
    content = {b.container for b in strong if not b.aside} or {b.container for b in strong}
    return "\n".join(b.text for b in _with_lists(blocks, content))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Repeated rows give repeated results; other columns are ignored. The text is empty for
    a NULL or empty page. An empty table gives no rows.
    """
    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        _texts, "page_id bigint, url string, text string, n_chars bigint")
