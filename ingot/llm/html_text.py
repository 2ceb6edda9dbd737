"""Extracts the main text of web pages by where text is dense and tags are few.

The standard library's parser streams a page's events once.  Block tags cut it into lines; each line has its text, its
tags, its links, and the box it lies in.  The ratio of text to tags, smoothed over neighbouring lines with a Gaussian, is
high in the article and low in menus and footers; a threshold from the page's own spread separates the two.  Boxes of dense
text are the main text, with every line in them: short and linked paragraphs too, and inner boxes that aren't mostly
links.  What a page itself marks as something else (navigation, adverts, forms, comments ...) is never text.  A mark on
the article isn't needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import slices

BLOCKS = frozenset("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements whose content is no text of the page.
SKIPPED = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button select textarea dialog menu title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
#: Elements that hold several lines which belong together.
BOXES = frozenset("article blockquote body center dd details div dl figure header html main ol section table td th ul".split())
CELLS = frozenset(("td", "th"))
#: Words in a box's class, id or role that mark something other than the main text.
_OTHER = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|menu|nav\w*|navigation|breadcrumbs?|sidebar|widget|related|share|social|comments?|replies|disqus|footer|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: Elements that end when one of the same kind begins, as their end tags are often left out.
_CLOSED_BY = {"p": BLOCKS - {"br"}, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class PageLines(HTMLParser):
    """The lines of a page with what is needed to judge them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, characters in links, number of the box
        self.open: list[tuple[str, bool]] = []
        self.boxes = [0]
        self.parents: list[tuple[int, bool]] = [(0, False)]  # of each box: the box around it, whether it is a table's cell
        self.skipping = self.links = self.main = 0
        self._start()

    def _start(self) -> None:
        self.text: list[str] = []
        self.tags = self.linked = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.linked, self.boxes[-1]))
            self._start()

    def _leave(self, tag: str, skipped: bool) -> None:
        self.skipping -= skipped
        self.links -= tag == "a"
        self.main -= tag in MAIN
        if tag in BOXES:
            self._end_line()
            self.boxes.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.open and tag in _CLOSED_BY.get(self.open[-1][0], ()):
            self._leave(*self.open.pop())
        if tag in BLOCKS:
            self._end_line()
        self.tags += not self.skipping
        if tag in VOID:
            return
        skipped = tag in SKIPPED
        if tag in BOXES - MAIN - {"body", "html"}:
            skipped |= any(value and name in ("class", "id", "role") and _OTHER.search(value) is not None for name, value in attrs)
        skipped |= tag == "header" and not self.main
        self.open.append((tag, skipped))
        self.skipping += skipped
        self.links += tag == "a"
        self.main += tag in MAIN
        if tag in BOXES:
            self.parents.append((self.boxes[-1], tag in CELLS))
            self.boxes.append(len(self.parents) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += not self.skipping
        if any(name == tag for name, _ in self.open):
            while (top := self.open.pop())[0] != tag:
                self._leave(*top)
            self._leave(*top)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def close(self) -> None:
        super().close()
        self._end_line()


def main_text(html: str | None, width: float = 1.0) -> str:
    """The page's main text: a line for each block, white space within it as single spaces."""
    page, html = PageLines(), html or ""
    page.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)  # an open comment hides the rest
    page.close()
    if not page.lines:
        return ""
    texts, tags, linked, box = zip(*page.lines, strict=True)
    size, tags, linked = (np.array(x, float) for x in ([len(t) for t in texts], tags, linked))
    ratio = np.maximum(size - linked, 0) / np.maximum(tags, 1)
    reach = np.arange(-int(3 * width), int(3 * width) + 1)
    kernel = np.exp(-(reach**2) / (2 * width**2))
    padded = np.pad(ratio, len(reach) // 2, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    # A box is as dense as its average character.  The densest one that isn't mostly links is always main text.
    n_chars, in_links, density = (np.bincount(box, x, len(page.parents)) for x in (size, linked, size * smooth))
    density /= np.maximum(n_chars, 1)
    plain = 2 * in_links <= n_chars
    main = (density >= min(smooth.std(), smooth.mean(), (density * plain).max())) & plain & (n_chars > 0)
    for inner, (outer, is_cell) in enumerate(page.parents):
        main[inner] |= main[outer] & (plain[inner] | is_cell)
    return "\n".join(text for text, number in zip(texts, box, strict=True) if main[number])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages(page_id, url, html)``: ``text``, empty if there is none, and its ``n_chars``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
