"""Main text of HTML pages from the density of text between tags.

A page is read as a stream of parser events and cut into blocks, one line for each. A line's
density is the logarithm of its text outside links over its tags, so that one long paragraph
does not outweigh the others. Densities are smoothed along the page by a Gaussian, and lines
with at least half of the median form clusters: the regions of content. Article and main
elements with such a line are taken whole if they hold most of the page's text. Otherwise
everything from the first to the last dense line is, with the text around it up to the next
links or excluded part. Parts that elements or their names mark as menus, adverts, comments
and the like never count, but a name that would hide an article or most of the page's text
tells of something else (`has-sidebar`) and hides nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that end a line of text before and after them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of the main text.
ASIDE = frozenset("""aside audio button canvas dialog footer form head iframe input label legend menu nav
    noscript object script select style svg template textarea title video""".split())
#: Words in class, id or role that mark such a part.
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|
    contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|
    promo\w*|related|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?:$|[\s_-])""",
                         re.X | re.I)
#: An id mostly names what a part is about. It marks one if it has only such words and these.
PLACES = frozenset("""area bar block bottom box container content inner left links list main outer page panel right
    section site slot thread top wrap wrapper""".split())
#: Comments can be longer than what they are about: only names around nearly all text are no such part.
COMMENTS = ("comment", "disqus")
NEARLY_ALL = 0.9
HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
ARTICLE = frozenset(("article", "main"))
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0


def marking_names(tag: str, attrs: list, inside: bool) -> str:
    """The names of an element that can mark it as no part of the text; headings have none.

    In an article, the ids of sections are targets of links, but for those of readers' comments.
    """
    if not attrs or tag in ("html", "body") or tag in ARTICLE or tag in HEADINGS:
        return ""
    names = [v for k, v in attrs if v and k in ("class", "role")]
    for name in (v for k, v in attrs if v and k == "id"):
        if not (inside and tag == "section") or name.lower().startswith(COMMENTS):
            words = re.split(r"[\W_]+", HUMP.sub("-", name).lower())
            names += [name] if all(w in PLACES or w.isdigit() or ASIDE_NAMES.search(w) for w in words if w) else []
    return HUMP.sub("-", " ".join(names))


class _Lines(HTMLParser):
    """Collects (text, text in links, tags, region, heading, after an excluded part) for each block.

    Parts named as in `shown` aren't left out for their name.
    """

    def __init__(self, shown: frozenset[str] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.shown = shown
        self.lines: list[tuple[str, int, int, int, bool, bool]] = []
        #: (tag, hidden by its element, name that marks it, hidden by that name, text before it)
        self.open: list[tuple[str, bool, str, bool, int]] = []
        self.opened: Counter[str] = Counter()
        #: Innermost marking name that is open, with the one around it.
        self.around: tuple | None = None
        #: Text outside links: all of it, without comments, by marking name, and (tag, innermost name around it, text).
        self.all = self.size = 0
        self.held: Counter[str] = Counter()
        self.bodies: list[tuple[str, tuple | None, int]] = []
        self.named = self.comments = self.marks = 0
        self.hidden = self.articles = self.regions = self.links = 0
        self.cut = False
        self._start()

    def _start(self) -> None:
        self.parts: list[str] = []
        self.linked, self.tags, self.heading = 0, 1, False

    def _line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.lines.append((text, self.linked, self.tags, self.regions if self.articles else 0, self.heading,
                               self.cut))
            self.cut = False
        self._start()

    def _leave(self, at: int) -> None:
        """Close the open elements from the given one on."""
        for tag, hidden, name, by_name, before in reversed(self.open[at:]):
            self.opened[tag] -= 1
            self.hidden -= hidden
            self.named -= by_name
            if name.startswith(COMMENTS):
                self.comments -= by_name
                self.held[name] += self.all - before
            elif name:
                self.held[name] += self.size - before
            if name:
                self.around = self.around[1]
            if tag in ARTICLE:
                self.bodies.append((tag, self.around, self.size - before))
            self.articles -= tag in ARTICLE
            self.links -= tag == "a"
        del self.open[at:]

    def _name(self, names: str) -> str:
        """The name that marks an element.

        Elements with a name like `x-widget` are judged together, those with one like
        `widget` or `widget-x` each on its own.
        """
        found = [(m.start() > 0, n) for n in names.lower().split() if (m := ASIDE_NAMES.search(n))]
        self.marks += 1
        return min(found)[1] if min(found)[0] else f"{min(found)[1]} {self.marks}"

    def misnamed(self) -> set[str]:
        """Names not yet shown that hide an article, main or most of the text. Closes the page."""
        self._line()
        self._leave(0)
        longest = max((size for tag, _, size in self.bodies if tag == "article"), default=0)
        # Short articles beside a longer one are teasers of other pages.
        found, seen = set(), set()
        for tag, around, size in self.bodies:
            if size and (tag == "main" or 2 * size >= longest):
                while around and id(around) not in seen:
                    seen.add(id(around))
                    found.add(around[0])
                    around = around[1]
        # Beside an article, an advert is one however long it is.
        found |= {n for n, size in self.held.items() if not (longest and " " in n)
                  and size > (NEARLY_ALL * self.all if n.startswith(COMMENTS) else self.size / 2)}
        return found - self.shown

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._line()
            # Paragraphs and list items end where the next block of their kind begins.
            if self.open and (self.open[-1][0] == tag == "li" or any(o[0] == "p" for o in self.open[-4:])):
                self._leave(max(i for i in range(max(0, len(self.open) - 4), len(self.open)) if self.open[i][0] in ("p", "li")))
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = marking_names(tag, attrs, bool(self.articles))
        # A page's header is left out, an article's own holds its title.
        hidden = tag in ASIDE or tag == "header" and not self.articles or any(k == "hidden" for k, _ in attrs)
        name = ""
        if names and ASIDE_NAMES.search(names):
            name = self._name(names)
            self.around = (name, self.around)
        by_name, comments = bool(name) and name not in self.shown, name.startswith(COMMENTS)
        self.opened[tag] += 1
        self.open.append((tag, hidden, name, by_name, self.all if comments else self.size))
        self.hidden += hidden
        self.named += by_name
        self.comments += by_name and comments
        self.cut |= (hidden or by_name) and tag in BLOCKS
        self.links += tag == "a"
        if tag in ARTICLE:
            self.regions += not self.articles
            self.articles += 1
        self.heading |= tag in HEADINGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._line()
        self.tags += 1
        if self.opened[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self._leave(at)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if not self.links:
            size = len(data.strip())
            self.all += size
            self.size += 0 if self.comments else size
        if not self.named:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def smoothed(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    reach = int(3 * deviation)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    return np.convolve(values, kernel / kernel.sum())[reach: reach + len(values)]


def page_lines(html: str) -> list[tuple[str, int, int, int, bool, bool]]:
    """Lines of a page, read again where names turn out to hide its main text."""
    shown: frozenset[str] = frozenset()
    while True:
        parser = _Lines(shown)
        parser.feed(html)
        parser.close()
        if not (more := parser.misnamed()):
            return parser.lines
        shown |= more


def main_text(html: str | None) -> str:
    """Main text of one page, its blocks joined by line breaks; empty if there is none."""
    lines = page_lines(html or "")
    if not lines:
        return ""
    own = np.array([max(len(text) - linked, 0) for text, linked, *_ in lines])
    plain = np.array([2 * linked <= len(text) for text, linked, *_ in lines])
    if not plain.any():
        plain[:] = True
    density = smoothed(np.log1p(own / np.array([line[2] for line in lines])))
    dense = np.flatnonzero(plain & (density >= np.median(density[plain]) / 2))
    regions = {lines[i][3] for i in dense} - {0}
    if regions and 2 * own[[line[3] in regions for line in lines]].sum() >= own.sum():
        return "\n".join(line[0] for line in lines if line[3] in regions)
    first, last = int(dense[0]), int(dense[-1])
    while first and (lines[first - 1][4] or plain[first - 1] and not lines[first][5]):
        first -= 1
    while last + 1 < len(lines) and plain[last + 1] and not lines[last + 1][5]:
        last += 1
    return "\n".join(line[0] for line in lines[first: last + 1])


def extracted(html: Column) -> Column:
    """Main text of each page. White space inside a block is one space; NULL pages are empty."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extract(html)
