"""Main text of web pages by text-to-tag ratio.

A parser reports tags and text as it reads; block elements end a line. Each
line's ratio of text to tags is smoothed over its neighbours with a Gaussian.
Lines at or above a threshold form content clusters, and a region of the page is
kept whole if most of its text lies in these, so short paragraphs between long
ones stay. A marked article is one region with all sections and tables in it.
"""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.tables import read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
_BREAKS = frozenset(("br", "wbr"))
_REGIONS = frozenset("article main section div td body".split())
#: Elements that are never part of the text.
_LEFT_OUT = frozenset(
    "head title script style noscript template nav aside footer button select textarea iframe object svg canvas dialog menu".split()
)
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
_MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsored subscribe".split()
)
#: What may follow such a word in a name. After any other word, as in `share-price`, the name tells of the article's subject.
_PARTS = frozenset(
    "area articles bar block body bottom box button buttons container content form group icons inner items left link links list main menu "
    "outer overlay panel posts right section signup slot stories text thread title tools top unit widget widgets wrap wrapper".split()
)
#: Words of names like `no-sidebar` or `has-comments`, which tell what lies beside or in an element.
_BESIDE = frozenset("has no show with without".split())
#: Elements that hold the article, whatever their names tell of what lies beside it, and headings, named after their text.
_UNMARKED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tags may be missing: those before which an open one ends, and within which.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_ENDED_BY_NEXT = frozenset("li dt dd tr td th option".split())
_SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
_SMOOTHING /= _SMOOTHING.sum()


def _is_mark(name: str) -> bool:
    words = [w for w in name.replace("_", "-").split("-") if w and not w[0].isdigit()]
    return bool(words) and not _MARKS.isdisjoint(words) and (words[-1] in _MARKS or words[-1] in _PARTS)


def _marked(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element may be no part of the article, and whether it may also be what holds the page's text."""
    doubtful, holder = tag == "form", tag == "form"
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True, False
        if name in ("class", "id", "role") and value and tag not in _UNMARKED and not (tag == "section" and name == "id"):
            marks = [x for x in value.lower().split() if _is_mark(x)]
            doubtful |= bool(marks)
            holder |= any(not _BESIDE.isdisjoint(x.replace("_", "-").split("-")) for x in marks)
    return doubtful, holder


class _Lines(HTMLParser):
    """Lines of text with their number of tags, region and whether they lie in an article.

    Whether a doubtful element is left out shows once the page is read: one that
    may hold the page's text, or has its main heading in it, stays if more than
    half of all text lies in it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool, int]] = [("", False, 0, False, 0)]  # name, left out, region, in an article, doubtful element
        self.doubtful: list[list] = [[0, True, 0]]  # the doubtful element around it, whether it may hold the text, characters
        self.read: list[tuple[list[tuple[str, int]], int, int, bool]] = []
        self.text: list[tuple[str, int]] = []
        self.tags = self.regions = 0

    def end_line(self) -> None:
        if self.text:
            _, _, region, article, _ = self.open[-1]
            self.read.append((self.text, self.tags, region, article))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in _BREAKS:
            self.text.append((" ", self.open[-1][4]))
            return
        if tag not in _INLINE:
            self.end_line()
            self._close_open(tag)
        if tag in _VOID:
            return
        _, out, region, article, doubt = self.open[-1]
        out = out or tag in _LEFT_OUT or (tag == "header" and not article)
        doubtful, holder = _marked(tag, attrs)
        if doubtful and not out:
            self.doubtful.append([doubt, holder, 0])
            doubt = len(self.doubtful) - 1
        if tag in ("h1", "main") and not out:
            around = doubt
            while around:
                self.doubtful[around][1] = True
                around = self.doubtful[around][0]
        if tag in _REGIONS and not article:
            self.regions += 1
            region = self.regions
        self.open.append((tag, out, region, article or (tag in ("article", "main") and not out), doubt))

    def _close_open(self, tag: str) -> None:
        """End the elements that end before ``tag`` without an end tag of their own."""
        if tag in _ENDS_PARAGRAPH:
            at = len(self.open) - 1
            while self.open[at][0] in _INLINE:
                at -= 1
            if self.open[at][0] == "p":
                del self.open[at:]
        elif tag in _ENDED_BY_NEXT and self.open[-1][0] == tag:
            self.open.pop()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in _INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        _, out, _, _, doubt = self.open[-1]
        if not out:
            self.text.append((data, doubt))
            size = len(data) - data.count(" ")
            self.doubtful[0][2] += size
            while doubt:
                self.doubtful[doubt][2] += size
                doubt = self.doubtful[doubt][0]

    def lines(self) -> list[tuple[str, int, int, bool]]:
        """The lines without what is left out; its tags count for the next line."""
        kept = [True]
        for around, holder, size in self.doubtful[1:]:
            kept.append(kept[around] and holder and 2 * size > self.doubtful[0][2])
        out, tags = [], 0
        for parts, own, region, article in self.read:
            tags += own
            text = " ".join("".join([x for x, doubt in parts if kept[doubt]]).split())
            if text:
                out.append((text, tags, region, article))
                tags = 0
        return out


def main_text(html: str) -> str:
    """The main text of a page: one line for each block, white space within it as single spaces."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines()
    lines = [x for x in lines if x[3]] or lines
    if not lines:
        return ""
    size = np.array([len(text) for text, *_ in lines], dtype=float)
    ratio = size / np.maximum([tags for _, tags, *_ in lines], 1)
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), _SMOOTHING, "valid")
    region = np.unique([r for *_, r, _ in lines], return_inverse=True)[1]
    dense = np.bincount(region, size * (smooth >= min(smooth.std(), smooth.max())))
    kept = dense >= 0.5 * np.bincount(region, size)
    kept[np.argmax(np.bincount(region, size))] = True
    return "\n".join(text for (text, *_), r in zip(lines, region, strict=True) if kept[r])


def _extracted(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            some = batch.slice(at, 256)
            texts = [main_text(h or "") for h in some.column(2).to_pylist()]
            yield pa.record_batch({"page_id": some.column(0), "url": some.column(1), "text": pa.array(texts, pa.string())})


def extracted_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (page_id, url, html).

    If the page marks an article, only lines in it are considered. The text is
    empty for a null or empty page and for one without text. Pages cut off in
    the middle are read as far as they go, long ones whole. Repeated rows are
    read each; null ids and URLs are kept; an empty table gives an empty one;
    other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    return rows.mapInArrow(_extracted, f"{fields}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page of the pages table."""
    return extracted_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
