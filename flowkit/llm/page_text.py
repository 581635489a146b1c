"""The main text of web pages, without the parts that a site repeats around it.

Pages of one site share menus, notices and boxes.  Every block element of a page is
hashed with all it holds.  Spark counts the hashes per host, and elements found on
many different pages of their host are deleted.  Copies of one article on a host do not
make its elements part of the site: pages count as different by their wording.  Single
paragraphs, headings, list items and cells stay, since articles do repeat sentences.

What is left is read from the page's ``article``, or else its ``main``, or else its
``body``.  Elements made for something else go there as well, by their name, role or
class: menus, sidebars, page headers and footers, forms, adverts, notices and reader
comments.  The headline belongs to the article.

A null, empty or blank page gives empty text.  Broken markup is read as browsers do
in the common cases: missing end tags are implied, and a page that breaks off keeps what
it has.  Pages without a host are not compared with others.  Repeated rows each give a
row; an empty table gives none.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.relate import maybe_broadcast
from flowkit.session import ship_package
from flowkit.tables import load, stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)[^>]*>?""",
                 re.S)
MARKS = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
PARTS = re.compile(r"[^a-z]+")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style title textarea noscript iframe noframes noembed xmp template svg math".split())
SINGLE = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr caption figcaption blockquote pre summary".split())
GROUPS = set("address article aside body center details dialog div dl fieldset figure footer form header html main "
             "menu nav ol section table tbody tfoot thead ul".split())
BLOCKS = SINGLE | GROUPS | {"br", "hr", "option"}
# A start tag of the first kind ends an open element of the second kind, unless one of the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "option": ({"option"}, {"select"})}
PARAGRAPH = ({"p"}, GROUPS | SINGLE - {"p"})
DEEPEST = 500

# Elements, roles and class or id words that tell that an element is not part of the article.
OTHER_TAGS = set("nav aside footer dialog button select datalist menu head object canvas audio video".split())
OTHER_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar "
                  "toolbar".split())
OTHER_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu "
                  "breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices newsletter subscribe "
                  "popup modal comment comments commentlist disqus respond share sharing social related recommended "
                  "teaser pagination pager login".split())
DENIALS = {"no", "non", "has", "with", "without"}

NO_MARK, WEAK, STRONG = 0, 1, 2


def mark(name: str, role: str, names: str, core: bool) -> int:
    """Whether an element is made for something else than the article.

    A form or a class name may also stand around the whole page, so such a mark is
    weak.  In ``comment-list`` one part of the name is enough; ``no-sidebar`` says
    nothing; and an article is judged by whole names only.
    """
    if name in OTHER_TAGS or role in OTHER_ROLES:
        return STRONG
    if name in ("html", "body", "main"):
        return NO_MARK
    for word in names.split():
        parts = PARTS.split(word)
        if word in OTHER_WORDS or not core and parts[0] not in DENIALS and not OTHER_WORDS.isdisjoint(parts):
            return WEAK
    return WEAK if name == "form" else NO_MARK


class Element:
    """An open element: where its text starts, what it is for, and what it holds so far, nested elements as hashes."""

    __slots__ = ("name", "start", "mark", "core", "parts")

    def __init__(self, name: str, start: int, attributes: str):
        marks = {key.lower(): value.strip("\"'").lower() for key, value in MARKS.findall(attributes)} if attributes else {}
        role = marks.get("role", "")
        self.name, self.start, self.parts = name, start, [name.encode("utf-8", "surrogatepass")]
        self.core = (2 if name == "article" or marks.get("itemprop") == "articlebody"
                     else 1 if name == "main" or role == "main" else 0)
        names = f"{marks.get('class', '')} {marks.get('id', '')}"
        self.mark = STRONG if "hidden" in marks else mark(name, role, names, self.core > 0)


class Part(NamedTuple):
    """A closed element that holds text: its pieces of text, its hash and what it is for."""

    start: int
    end: int
    digest: int
    name: str
    mark: int
    core: int


class Page:
    """A page's text in pieces, and the elements that hold text, inner ones first."""

    def __init__(self, source: str | None):
        self.pieces: list[str] = []
        self.parts: list[Part] = []
        self._open: list[Element] = []
        self._read(source or "")
        self._close(0)

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            tag = TAG.search(source, at)
            self._text(source[at:tag.start() if tag else len(source)])
            if not tag:
                return
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if name in BLOCKS:
                self.pieces.append(" ")
            if tag[1]:
                self._end(name)
            elif name in UNREAD:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(source, at)
                at = end.start() if end else len(source)
            else:
                self._start(name, tag[3])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append(html.unescape(text) if "&" in text else text)
            if self._open and not text.isspace():
                self._open[-1].parts.append(text.strip().encode("utf-8", "surrogatepass"))

    def _start(self, name: str, attributes: str) -> None:
        ended, within = ENDS.get(name) or (PARAGRAPH if name in BLOCKS and name != "br" else (None, None))
        if ended:
            for place in range(len(self._open) - 1, -1, -1):
                if self._open[place].name in ended:
                    self._close(place)
                    break
                if self._open[place].name in within:
                    break
        if name not in EMPTY and len(self._open) < DEEPEST:
            self._open.append(Element(name, len(self.pieces), attributes))

    def _end(self, name: str) -> None:
        """Close the innermost open element of that name; an inline one does not close blocks around it."""
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place].name == name:
                self._close(place)
                return
            if name not in BLOCKS and self._open[place].name in BLOCKS:
                return

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            done = self._open.pop()
            if len(done.parts) == 1:
                continue
            digest = blake2b(b"\0".join(done.parts), digest_size=8).digest()
            if self._open:
                self._open[-1].parts.append(digest)
            if done.name in GROUPS or done.mark or done.core:
                self.parts.append(Part(done.start, len(self.pieces), int.from_bytes(digest, "big", signed=True),
                                       done.name, done.mark, done.core))

    def groups(self) -> set[int]:
        """Hashes of the elements that can belong to the site."""
        return {part.digest for part in self.parts if part.name in GROUPS and part.name not in ("html", "body")}

    def text(self, repeated: Collection[int] = ()) -> str:
        """The main text without the elements whose hash is among ``repeated``."""
        cores = [part for part in self.parts if part.core and not part.mark]
        chief = max(cores, key=lambda part: sum(map(len, self.pieces[part.start:part.end])), default=None)
        kept = self.pieces.copy()
        for part in self.parts:
            around = chief and part.start <= chief.start and chief.end <= part.end
            if part.mark == STRONG or part.mark == WEAK and not around or repeated and part.digest in repeated:
                kept[part.start:part.end] = [" "] * (part.end - part.start)
        for rank in (2, 1):
            text, end = [], 0
            for part in sorted((part for part in cores if part.core == rank), key=lambda part: (part.start, -part.end)):
                if part.start >= end:
                    text += [" ", *kept[part.start:part.end]]
                    end = part.end
            if words := "".join(text).split():
                return " ".join(words)
        return " ".join("".join(kept).split())


def wording(text: str) -> int:
    """The least hash of four words in a row, which near copies of a text mostly share."""
    words = text.encode("utf-8", "surrogatepass").split()
    return min(map(crc32, map(b" ".join, zip(words, words[1:], words[2:], words[3:]))), default=crc32(b" ".join(words)))


def main_texts(pages: DataFrame, fewest: int = 5, share: float = 0.01) -> DataFrame:
    """``pages`` (``url``, ``html``, any others) with the main ``text`` of each page; a column of that name is replaced.

    An element belongs to the site if it stands on at least ``fewest`` pages of different wording, if those
    are at least ``share`` of the host's pages, and if at least half of the pages that hold it differ.  This
    bounds the number of such elements per host.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("wording long, groups array<long>")
    def read(source: pd.Series) -> pd.DataFrame:
        rows = map(Page, source)
        return pd.DataFrame([(wording(page.text()), sorted(page.groups())) for page in rows],
                            columns=["wording", "groups"])

    @F.pandas_udf("string")
    def extract(source: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([Page(text).text(() if site is None else frozenset(site))
                          for text, site in zip(source, repeated)], dtype=object)

    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    page = pages.select(host.alias("host"), "html").where(F.col("host").isNotNull()).select(
        "host", read("html").alias("page"))
    # Each page also counts once without an element, which gives the pages of the host.
    counts = page.select("host", "page.wording", F.explode_outer(F.array_append("page.groups", None)).alias("digest"))
    counts = counts.groupBy("host", "digest").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("wording").alias("wordings"))
    found = stored(counts.where(F.col("digest").isNull() | (F.col("wordings") >= fewest)
                                & (2 * F.col("wordings") >= F.col("pages"))), "elements")
    hosts = found.where(F.col("digest").isNull()).select("host", F.col("pages").alias("all"))
    site = found.where(F.col("digest").isNotNull()).join(hosts, "host").where(F.col("pages") >= share * F.col("all"))
    site = site.groupBy(F.col("host").alias("_host")).agg(F.collect_list("digest").alias("_repeated"))
    joined = pages.join(maybe_broadcast(site), host == site["_host"], "left")
    return joined.select(*[pages[name] for name in pages.columns if name != "text"],
                         extract(pages["html"], site["_repeated"]).alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length in characters."""
    texts = main_texts(load(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
