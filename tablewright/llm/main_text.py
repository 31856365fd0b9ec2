"""Main text of web pages by tag-path ratios.

Text that belongs together has the same path of tags from the root. Article
paragraphs share a path with much text and punctuation per node; menus and the
like have paths with little of both. The paths that stand out mark the part of
the page that holds the article. Its text is returned whole, with the titles,
leads and lists that stand beside it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements without readable text, and elements that surround an article.
UNREAD = frozenset("audio button canvas iframe noscript object script select style svg template textarea title video".split())
SURROUNDINGS = frozenset("aside footer nav".split())
# Words in class, id and role that name surroundings; those of DISCUSSION may outweigh the article they follow.
DISCUSSION = frozenset("comment comments disqus replies respond".split())
UNWANTED_NAMES = DISCUSSION | frozenset(
    "ad ads adsbygoogle advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer"
    " gdpr masthead nav navbar navigation newsletter popup sidebar signup sponsor sponsored subscribe".split()
)
# Words that name surroundings or parts of an article, and words that add nothing to a name.
UNCLEAR_NAMES = frozenset(
    "alert form header login menu modal notice promo related search share sharing social toolbar".split()
)
# Readers' comments, or a chapter of the article if it has a heading.
TALK = frozenset(("discussion",))
UNCLEAR = (UNCLEAR_NAMES, TALK)
FILLERS = frozenset(
    "area bar block bottom box container inner item left link links list outer page post posts right section site slot"
    " top unit widget wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("article", "main", "body", "html"))
#: An element with an end tag of its own that ends when one of these begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
NAME_PARTS = re.compile(r"[_\-\d]+")
# Markup between texts. What is never closed reaches to the end of the page, so a page is read once, however malformed.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?+|</(?P<end>[a-zA-Z][^\s/>]*+)[^>]*+>?+|</[^a-zA-Z][^>]*+>?+"
    r"""|<(?P<start>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?+""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"']\S*+))""")
CODE_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style")}


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page: the article's blocks in page order, one a line.

    White space inside a block becomes one space, character references are
    decoded. Null, empty and textless pages have the empty text; repeated pages
    each get their row. Other columns are ignored.
    """
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.select("page_id", "url", "html").mapInArrow(_texts, schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


class _Block(NamedTuple):
    at: int  # the innermost enclosing element
    text: str
    linked: int  # characters in links, outside headings
    linked_title: int  # characters in links, in headings


class _Blocks:
    """Blocks of text, each with the element that holds it.

    Elements are numbered in page order and know their parent, so work and memory grow
    with the page, however deep its tags are nested. Inline elements don't count, unless
    they may be surroundings. ``doubts`` has the elements that may be, each with the set
    of words that says so."""

    def __init__(self, html: str) -> None:
        self.open: list[tuple[str, int]] = []  # tags and the elements that text in them belongs to
        self.outer: list[int] = []  # places of the open elements that aren't inline
        self.depth: defaultdict[str, int] = defaultdict(int)  # how many elements of each tag are open
        self.unread = 0  # depth of the outermost element without readable text, 0 if none is open
        self.tags, self.parents = [""], [0]  # of the elements; the first is the page
        self.words: list[str] = []
        self.linked = self.linked_title = 0
        self.blocks: list[_Block] = []
        self.doubts: dict[int, frozenset[str]] = {}
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        at = 0
        while at < len(html):
            markup = MARKUP.search(html, at)
            if text := html[at : markup.start() if markup else len(html)]:
                self.add_text(unescape(text))
            if not markup:
                break
            at = markup.end()
            if markup["end"]:
                self.end_tag(markup["end"].lower())
            elif markup["start"]:
                tag, attributes = markup["start"].lower(), markup["attributes"]
                self.start_tag(tag, attributes)
                if tag in CODE_ENDS:
                    code_end = CODE_ENDS[tag].search(html, at)
                    at = code_end.start() if code_end else len(html)
                elif attributes.endswith("/") and tag not in VOID:
                    self.end_tag(tag)

    def current(self) -> int:
        return self.open[-1][1] if self.open else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.blocks.append(_Block(self.current(), text, self.linked, self.linked_title))
        self.words.clear()
        self.linked = self.linked_title = 0

    def close_to(self, depth: int) -> None:
        if self.current() != (self.open[depth - 1][1] if depth else 0):
            self.end_block()
        for tag, _ in self.open[depth:]:
            self.depth[tag] -= 1
        del self.open[depth:]
        while self.outer and self.outer[-1] >= depth:
            self.outer.pop()
        if self.unread > depth:
            self.unread = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_block()
            ended = CLOSES.get(tag, {"p"})
            for place in reversed(self.outer):
                name = self.open[place][0]
                if name in ended:
                    self.close_to(place)
                    break
                if name != "p":
                    break
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        doubt = self.doubt(tag, attributes)
        if tag not in INLINE:
            self.outer.append(len(self.open))
        elif doubt:
            self.end_block()
        self.depth[tag] += 1
        element = self.current()
        if doubt or tag not in INLINE:
            self.tags.append(tag)
            self.parents.append(element)
            element = len(self.tags) - 1
        self.open.append((tag, element))
        if doubt:
            self.doubts[element] = doubt
        if not self.unread and tag in UNREAD:
            self.unread = len(self.open)

    def doubt(self, tag: str, attributes: str) -> frozenset[str] | None:
        """The set of words by which the element may be part of the surroundings.

        A name counts in full if it has no other words: ``site-footer`` is a
        footer, ``has-sidebar`` and ``related-work`` only mention something."""
        if tag in SURROUNDINGS:
            return SURROUNDINGS
        if tag in ARTICLE or tag in HEADINGS:
            return None
        found = None
        if tag == "header" and not (self.depth["article"] or self.depth["main"]):
            found = UNWANTED_NAMES
        elif tag == "form":
            found = UNCLEAR_NAMES
        named = [unescape(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(attributes) if a[1].lower() in ("class", "id", "role")]
        for name in " ".join(named).lower().split():
            parts = {part for part in NAME_PARTS.split(name) if part} - FILLERS
            if parts & UNWANTED_NAMES and parts <= UNWANTED_NAMES | UNCLEAR_NAMES:
                if parts & DISCUSSION:
                    return DISCUSSION
                found = UNWANTED_NAMES
            elif parts == TALK:
                found = found or TALK
            elif parts & (UNWANTED_NAMES | UNCLEAR_NAMES) and tag not in INLINE:
                found = found or UNCLEAR_NAMES
        return found

    def end_tag(self, tag: str) -> None:
        if self.depth[tag]:
            self.close_to(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag))

    def add_text(self, data: str) -> None:
        if not self.unread:
            self.words.append(data)
            if self.depth["a"] and any(self.depth[h] for h in HEADINGS):
                self.linked_title += len(data.strip())
            elif self.depth["a"]:
                self.linked += len(data.strip())


class _Page:
    """The elements of a page and what the blocks in each of them add up to."""

    def __init__(self, parser: _Blocks) -> None:
        self.tags, self.parents = parser.tags, parser.parents
        numbers: dict[tuple[int, str], int] = {}
        self.path = [0]  # elements with the same tags from the root on have the same number
        for parent, tag in zip(self.parents[1:], self.tags[1:], strict=True):
            self.path.append(numbers.setdefault((self.path[parent], tag), len(numbers) + 1))

    def inside(self, chosen: set[int]) -> list[bool]:
        """Which elements are among the chosen ones or inside one."""
        found = [0 in chosen]
        for element in range(1, len(self.tags)):
            found.append(element in chosen or found[self.parents[element]])
        return found

    def total(self, blocks: list[_Block], value: Callable[[_Block], float]) -> list[float]:
        """For each element the sum of a value over the blocks in it."""
        sums = [0] * len(self.tags)
        for block in blocks:
            sums[block.at] += value(block)
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def above(self, element: int) -> list[int]:
        """The elements from the page down to this one."""
        found = [element]
        while element:
            element = self.parents[element]
            found.append(element)
        return found[::-1]

    def without(self, blocks: list[_Block], dropped: set[int]) -> list[_Block]:
        if not dropped:
            return blocks
        gone = self.inside(dropped)
        return [b for b in blocks if not gone[b.at]]


def main_text(html: str, threshold: float = 0.5) -> str:
    """The article's text. ``threshold``: part of the page's mean path score, weighted
    by text, from which a path counts as content.

    Elements named like surroundings are left out, unless they hold the page's
    article, a first-level heading or most of the text. Where the name is unclear, the path
    scores decide; sections with a heading stay unless they consist of links."""
    parser = _Blocks(html)
    page = _Page(parser)
    holders = _holders(page, parser.blocks, parser.doubts)
    doubts = {n: kind for n, kind in parser.doubts.items() if n not in holders}
    blocks = page.without(parser.blocks, {n for n, kind in doubts.items() if kind not in UNCLEAR} | _teasers(page, parser.blocks))
    if not blocks:
        return ""
    score = _path_scores(page, blocks)
    least = threshold * sum(score[page.path[b.at]] * len(b.text) for b in blocks) / sum(len(b.text) for b in blocks)
    blocks = page.without(blocks, _dropped_doubts(page, blocks, doubts, score, least))
    if not blocks:
        return ""
    content = [b for b in blocks if score[page.path[b.at]] >= least]
    doubtful = page.inside(set(doubts))
    sure = [b for b in content if not doubtful[b.at]]
    inner, outer = _article(page, sure or content or blocks)
    return "\n".join(b.text for b in _widened(page, blocks, inner, outer))


def _teasers(page: _Page, blocks: list[_Block]) -> set[int]:
    """The ``article`` elements whose titles are links to other pages, if they hold less than half of the text."""
    if "article" not in page.tags:
        return set()
    in_title = page.inside({n for n, tag in enumerate(page.tags) if tag in HEADINGS})
    titles = page.total(blocks, lambda b: len(b.text) if in_title[b.at] else 0)
    linked = page.total(blocks, lambda b: b.linked_title)
    found = {n for n, tag in enumerate(page.tags) if tag == "article" and titles[n] and 2 * linked[n] > titles[n]}
    left = page.without(blocks, found)
    return found if 2 * sum(len(b.text) for b in left) > sum(len(b.text) for b in blocks) else set()


def _dropped_doubts(page: _Page, blocks: list[_Block], doubts: dict[int, frozenset[str]], score: dict[int, float], least: float) -> set[int]:
    """The doubtful elements that the path scores, links and headings don't speak for."""
    if not doubts:
        return set()
    titled = page.inside({n for n, tag in enumerate(page.tags) if tag in HEADINGS})
    size, linked = page.total(blocks, lambda b: len(b.text)), page.total(blocks, lambda b: b.linked)
    headings = page.total(blocks, lambda b: titled[b.at])
    scores = page.total(blocks, lambda b: score[page.path[b.at]] * len(b.text))
    return {
        n
        for n, kind in doubts.items()
        if size[n]
        and (
            2 * linked[n] > size[n]
            or not ((headings[n] and page.tags[n] != "form") or (kind is not TALK and scores[n] >= least * size[n]))
        )
    }


def _mostly_links(blocks: list[_Block]) -> bool:
    return 2 * sum(b.linked for b in blocks) > sum(len(b.text) for b in blocks)


def _holders(page: _Page, blocks: list[_Block], doubts: dict[int, frozenset[str]]) -> set[int]:
    """The doubtful elements that hold the page's article, a first-level heading or most of the text."""
    if not doubts:
        return set()
    size = page.total(blocks, lambda b: len(b.text))
    in_title = page.inside({n for n, tag in enumerate(page.tags) if tag == "h1"})
    titles = page.total(blocks, lambda b: in_title[b.at])
    articles = [n for n, tag in enumerate(page.tags) if tag in ("article", "main") and size[n]]
    around_article = set(page.above(max(articles, key=lambda n: size[n]))[:-1]) if articles else set()
    holders = set()
    for number, kind in doubts.items():
        most, title = 2 * size[number] > size[0], titles[number] > 0
        if kind is SURROUNDINGS:
            holds = most and title
        elif kind in UNCLEAR:
            holds = most or title
        else:
            holds = title or (most and not articles and not (kind is DISCUSSION and titles[0]))
        if holds or number in around_article:
            holders.add(number)
    return holders


def _path_scores(page: _Page, blocks: list[_Block]) -> dict[int, float]:
    paths = [page.path[b.at] for b in blocks]
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, block in zip(paths, blocks, strict=True):
        length[path] += len(block.text)
        marks[path] += len(PUNCTUATION.findall(block.text))
        nodes[path] += 1
    # Text and punctuation per node, fused; then smoothed over neighbouring blocks.
    ratio = {p: length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p in nodes}
    raw = [ratio[p] for p in paths]
    smooth = [(raw[max(k - 1, 0)] + 2 * raw[k] + raw[min(k + 1, len(raw) - 1)]) / 4 for k in range(len(raw))]
    score = {p: 0.0 for p in nodes}
    for path, value in zip(paths, smooth, strict=True):
        score[path] += value / nodes[path]
    return score


def _article(page: _Page, content: list[_Block]) -> tuple[int, int]:
    """The innermost element that can hold an article and has all content in it, and
    the outermost one that can belong to the same article."""
    held = page.total(content, lambda b: 1)
    shared = page.above(max(n for n, number in enumerate(held) if number == len(content)))
    if found := [n for n in shared if page.tags[n] in ("article", "main")]:
        return found[-1], found[0]
    found = [n for n in shared if page.tags[n] in ("div", "section", "td", "body")]
    return (found[-1] if found else 0), 0


def _widened(page: _Page, blocks: list[_Block], inner: int, outer: int) -> list[_Block]:
    """The blocks in ``inner`` and those beside it, up to its ancestor ``outer``.

    Titles, leads and lists often stand beside the element with the paragraphs.
    Of each ancestor everything is taken, or only its parts that are not mostly
    links if what it adds is mostly links, as menus are."""
    way = set(page.above(inner))
    meeting, part = [0], [0]  # where each element leaves the way to ``inner``, and the first element off it
    for element in range(1, len(page.tags)):
        parent = page.parents[element]
        meeting.append(element if element in way else meeting[parent])
        part.append(element if element in way or parent in way else part[parent])
    inside, reached = page.inside({inner}), page.inside({outer})
    added = defaultdict(lambda: defaultdict(list))
    for block in blocks:
        if reached[block.at] and not inside[block.at]:
            added[meeting[block.at]][part[block.at]].append(block)
    links = {
        number
        for parts in added.values()
        if _mostly_links([b for part in parts.values() for b in part])
        for number, part in parts.items()
        if _mostly_links(part)
    }
    return [b for b in blocks if inside[b.at] or (reached[b.at] and part[b.at] not in links)]
