"""Main text of web pages, from how much text and how many tags their lines have.

The standard library's parser streams a page's events; every block of text becomes a line
with its length and the tags in it. Articles have long lines with few tags, menus and lists of
links the opposite. The text-to-tag ratios are smoothed with a Gaussian along the page, so that a
short paragraph shares its neighbours' weight, and lines above a threshold form clusters.
The article element that holds all clusters is the content region. On pages without one it is the innermost
element with most of their text, grown by the title, further sections and closing lines beside it. All its lines are kept, short ones too, except those in parts whose tag or name says that they
are no content (navigation, forms, adverts, comments and the like). A name alone does not decide:
wrappers have names like "has-sidebar" too, so a part around an article or most of the text stays.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.words import text_slices

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_CONTENT = frozenset("aside button canvas datalist dialog footer iframe menu nav noscript object option script select style svg template textarea title".split())
#: Elements that a new one of the same kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
REGIONS = frozenset("article body div main section table td".split())
#: Words in class names, ids and roles of parts that are not the article.
BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer discussion "
    "footer form masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related replies "
    "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
SPREAD = 1.5
THRESHOLD = 0.5
#: Characters from which a line is a paragraph of an article for certain.
PARAGRAPH = 80


class Line:
    def __init__(self, at: int, content: bool, named: tuple[int, ...]):
        self.parts: list[str] = []
        self.at, self.tags, self.content, self.named = at, 0, content, named
        #: Characters that are links, and whether the line is the page's title.
        self.linked, self.title = 0, False


class Region:
    """An element that can hold an article: the lines from ``start`` up to ``stop``."""

    def __init__(self, start: int):
        self.start, self.stop = start, None


class Lines(HTMLParser):
    """Blocks of text of a page with their numbers of tags and the regions that they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Tag, region if it is one, whether it can be content, and the parts with names of BOILERPLATE that it is in.
        self.open: list[tuple[str, Region | None, bool, tuple[int, ...]]] = []
        #: How many elements of each tag are open.
        self.depth: Counter[str] = Counter()
        self.lines: list[Line] = []
        #: In the order in which they open, so that an inner region follows those around it.
        self.regions: list[Region] = []
        self.articles: set[int] = set()
        self.named = 0
        #: The named parts around each main element, and around each article without such a name, by region.
        self.around_main: set[int] = set()
        self.around: dict[int, tuple[int, ...]] = {}
        self.line: Line | None = None

    def leave(self) -> str:
        tag, region, *_ = self.open.pop()
        self.depth[tag] -= 1
        if region:
            region.stop = len(self.lines)
        return tag

    def close(self):
        super().close()
        while self.open:
            self.leave()

    def inside(self) -> tuple[bool, tuple[int, ...]]:
        return self.open[-1][2:] if self.open else (True, ())

    def current(self) -> Line:
        if self.line is None:
            self.line = Line(len(self.lines), *self.inside())
            self.lines.append(self.line)
        return self.line

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.current().parts.append(" ")
        closed = SELF_CLOSING.get(tag)
        if closed:
            while self.open and (self.open[-1][0] in closed or self.open[-1][0] in INLINE and any(self.depth[t] for t in closed)):
                self.leave()
        content, parts = self.inside()
        named = False
        if content:
            words = {w.lower() for key, value in attrs if key in ("class", "id", "role") and value for w in NAME_WORDS(value)}
            hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and value and "display:none" in value.replace(" ", "") for key, value in attrs)
            header = tag == "header" and not (self.depth["article"] or self.depth["main"])
            content = not (tag in NEVER_CONTENT or header or hidden)
            # Some sites wrap whole pages in a form, so a form is judged like a name.
            named = tag == "form" or not words.isdisjoint(BOILERPLATE)
            if named and tag not in ("html", "body", "article", "main"):
                self.named += 1
                parts += (self.named,)
        if tag not in INLINE or (content, parts) != self.inside():
            self.line = None
        if tag not in EMPTY:
            region = Region(len(self.lines)) if tag in REGIONS else None
            if region:
                self.regions.append(region)
            if tag in ("article", "main"):
                self.articles.add(len(self.regions) - 1)
                if content and tag == "main":
                    self.around_main.update(parts)
                elif content and not named:
                    self.around[len(self.regions) - 1] = parts
            self.open.append((tag, region, content, parts))
            self.depth[tag] += 1
        self.current().tags += 1
        self.current().title |= tag == "h1"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.current().tags += 1
        if self.depth[tag]:
            before = self.inside()
            while self.leave() != tag:
                pass
            if tag not in INLINE or before != self.inside():
                self.line = None
        elif tag not in INLINE:
            self.line = None

    def handle_data(self, data):
        self.current().parts.append(data)
        if self.depth["a"]:
            self.current().linked += len(data.strip())


def smoothed(ratios: list[float], spread: float = SPREAD) -> list[float]:
    """The ratios after a Gaussian filter along the page."""
    reach = math.ceil(2 * spread)
    weights = [math.exp(-0.5 * (k / spread) ** 2) for k in range(-reach, reach + 1)]
    total = sum(weights)
    padded = [0.0] * reach + ratios + [0.0] * reach
    return [sum(w * x for w, x in zip(weights, padded[i : i + 2 * reach + 1])) / total for i in range(len(ratios))]


def clusters(lines: list[tuple[str, Line]]) -> list[tuple[str, Line]]:
    """The content lines with much text for their tags, or all if none has."""
    ratios = smoothed([len(text) / max(1, line.tags) if line.content else 0.0 for text, line in lines])
    least = THRESHOLD * sum(ratios) / max(1, len(ratios))
    content = [(text, line, ratio) for (text, line), ratio in zip(lines, ratios) if line.content]
    return [(text, line) for text, line, ratio in content if ratio >= least] or [(text, line) for text, line, _ in content]


def kept_parts(page: Lines, lines: list[tuple[str, Line]]) -> set[int]:
    """Parts that are content in spite of their names.

    These hold a main element, an article, or most text of the clusters. Comments and teasers are
    often marked as articles too, and adverts can be longer than a short article, so the last
    two count only while no article is beside such parts.
    """
    kept = set(page.around_main)
    content = holding(page, [line for _, line in lines if line.content])
    articles = {parts for region, parts in page.around.items() if region in content}
    while articles and not any(kept.issuperset(parts) for parts in articles):
        kept |= {next(part for part in parts if part not in kept) for parts in articles}
    free = holding(page, [line for _, line in lines if line.content and kept.issuperset(line.named)])
    free = free & page.around.keys() or free
    # Where free articles begin and end, added up, tells which lines are in one.
    edges = Counter(page.regions[region].start for region in free)
    edges.subtract(page.regions[region].stop for region in free)
    in_free = list(accumulate(edges[at] for at in range(len(page.lines) + 1)))
    held: Counter[int] = Counter()
    dense = clusters(lines)
    for text, line in dense:
        if not free or in_free[line.at]:
            held.update(dict.fromkeys(line.named, len(text)))
    return kept | {part for part, size in held.items() if 2 * size > sum(len(text) for text, _ in dense)}


def holding(page: Lines, lines: list[Line]) -> set[int]:
    """The article elements that hold any of the lines, which are in page order."""
    places = [line.at for line in lines]
    return {i for i in page.articles if bisect_left(places, page.regions[i].start) < bisect_left(places, page.regions[i].stop)}


def grown(regions: list[Region], lines: list[tuple[str, Line]], dense: list[tuple[str, Line]]) -> Region | None:
    """The innermost region with most text of the ``dense`` lines, or one around it that adds more of the article.

    That is the title, long paragraphs, or closing sentences, but no menus. None if no region has most text.
    """
    places = [line.at for _, line in dense]
    before = list(accumulate((len(text) for text, _ in dense), initial=0))
    most = [region for region in regions if 2 * (before[bisect_left(places, region.stop)] - before[bisect_left(places, region.start)]) > before[-1]]
    if not most:
        return None
    region, places = most[-1], [line.at for _, line in lines]
    titled = any(line.title and region.start <= line.at < region.stop for _, line in lines)
    for outer in most[-2::-1]:
        first, start, stop, last = (bisect_left(places, at) for at in (outer.start, region.start, region.stop, outer.stop))
        added = [x for x in lines[first:start] + lines[stop:last] if x[1].content]
        size = sum(len(text) for text, _ in added)
        title = not titled and any(line.title for _, line in added)
        sections = 2 * sum(len(text) for text, _ in added if len(text) >= PARAGRAPH) > size
        closing = all(text[-1] in ".!?…" and "©" not in text for text, _ in added)
        if 2 * sum(line.linked for _, line in added) > size or not (title or sections or closing):
            break
        region, titled = outer, titled or title
    return region


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one on each line, white space made single spaces. Empty if it has none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    lines = [(" ".join("".join(line.parts).split()), line) for line in parser.lines]
    lines = [(text, line) for text, line in lines if text]
    if parser.named:
        kept = kept_parts(parser, lines)
        for _, line in lines:
            line.content = line.content and kept.issuperset(line.named)
    dense = clusters(lines)
    if not dense:
        return ""
    first, last = dense[0][1].at, dense[-1][1].at
    articles = [i for i in sorted(parser.articles) if parser.regions[i].start <= first and last < parser.regions[i].stop]
    region = parser.regions[articles[-1]] if articles else grown(parser.regions, lines, dense)
    return "\n".join(text for text, line in lines if line.content and (not region or region.start <= line.at < region.stop))


def _extract(batches):
    for batch in text_slices(batches, "html"):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``; one row per input row.

    Null or empty pages and pages without an article have an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
