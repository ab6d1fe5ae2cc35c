"""The main text of web pages, found by rules on blocks.

A page is cut into blocks at its block-level tags.  A first pass classifies each
block by its length, the share of its letters inside links and the share of its
words that are stop words: running text has many, menus and labels few.  Short
blocks and long ones without stop words stay undecided; a second pass gives them
the label of the nearest decided block around them.

Elements that never hold an article's text (menus, forms, scripts, adverts,
reader comments, ...) are left out before, and where a page marks its article,
only blocks inside it are judged.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest block, in characters, that its own words decide.
DECISIVE_CHARS = 70
# Share of a block's characters inside links from which it is a list of links.
LINK_SHARE = 0.5
# Least share of stop words in running text.
STOP_SHARE = 0.15

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and are as at be been but by can for from had has have he her his if in into is it its more
not of on one or she so that the their there they this to was we were what when which who will with would you
aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im in
ist mit nach nicht noch nur oder sein sich sie sind so über um und unter von vor war wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et être il ils je la le les leur mais ne nous on ont ou par pas
plus pour que qui sa se ses son sont sur un une vous à
al como con de del el ella en era es esta este fue ha la las lo los más me muy no o para pero por que se ser si sin
sobre su sus también un una y ya
""".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr
""".split())
# Elements whose content is never an article's text.
OUTSIDE = frozenset("""
applet aside audio button canvas datalist dialog footer form frameset head iframe menu nav noembed noframes noscript
object script select style svg template textarea title video
""".split())
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that mark readers' comments, and other parts around an article.
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
AROUND = frozenset("""
ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr login
masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted promotion
related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
""".split())
# "with-sidebar" and the like describe a page's layout, not the element.
_LAYOUT = re.compile(r"(?:has|with|no|without)[-_]", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
# Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# A comment, a declaration, or a tag with its slash, name and attributes.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")

# Regions of a page: its body, its article, a part set aside unless an article begins in it, a part never read.
BODY, ARTICLE, ASIDE, NEVER = range(4)


@dataclass
class Block:
    """A run of text between block-level tags, in ``region`` of its page."""

    region: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(source)}


def _name_parts(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return {part.lower() for name in names if not _LAYOUT.match(name) for part in _NAME_PART.findall(name)}


class Page:
    """Cuts a page into blocks.  Each open element is held with its region."""

    def __init__(self, html: str) -> None:
        self.open: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()
        self.blocks = [Block(BODY)]
        at = 0
        while tag := _TAG.search(html, at):
            self.add_text(html[at:tag.start()])
            at = tag.end()
            slash, name, attributes = tag.groups()
            if not name:
                continue
            name = name.lower()
            if slash:
                self.close(name)
            elif name in RAW:
                end = re.compile(f"</{name}(?![^\\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
            else:
                self.start(name, attributes)
            if name not in INLINE or self.region() != self.blocks[-1].region:
                self.blocks.append(Block(self.region()))
        self.add_text(html[at:])

    def region(self) -> int:
        return self.open[-1][1] if self.open else BODY

    def add_text(self, source: str) -> None:
        text = unescape(source) if "&" in source else source
        self.blocks[-1].parts.append(text)
        if self.count["a"]:
            self.blocks[-1].linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag not in INLINE:
            self.close("p")
            if tag == "li":
                self.close("li", within=("ul", "ol", "menu"))
        if tag not in VOID:
            self.open.append((tag, self.region_of(tag, _attributes(attributes))))
            self.count[tag] += 1

    def close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of
        ``within`` is in between."""
        if not self.count[tag] or within and next(t for t, _ in reversed(self.open) if t == tag or t in within) != tag:
            return
        closed = None
        while closed != tag:
            closed, _ = self.open.pop()
            self.count[closed] -= 1

    def region_of(self, tag: str, attributes: dict[str, str]) -> int:
        """The region of a new element, by its kind, its names and what it is in."""
        around, role = self.region(), attributes.get("role")
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if around == NEVER or tag in OUTSIDE or role in OUTSIDE_ROLES or hidden:
            return NEVER
        names = _name_parts(attributes) if tag not in ("html", "body") else set()
        if names & COMMENTS:
            return NEVER
        if tag in ("article", "main") or role in ("article", "main"):
            return ARTICLE
        # The header of an article holds its title; that of a page does not.
        return ASIDE if names & AROUND or tag == "header" and around != ARTICLE else around


def _is_text(block: Block) -> bool | None:
    """Whether a block is running text by its own content, None if undecided."""
    if block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < DECISIVE_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    return True if sum(word in STOP_WORDS for word in words) >= STOP_SHARE * max(len(words), 1) else None


def _settle(labels: list[bool | None]) -> list[bool]:
    """Give each undecided label that of its nearest decided neighbour; text
    wins between two equally near, and where nothing is decided."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [True] * len(labels)
    settled, k = [], 0
    for i in range(len(labels)):
        while k + 1 < len(decided) and decided[k + 1] <= i:
            k += 1
        nearest = min(decided[k:k + 2], key=lambda j: (abs(i - j), not labels[j]))
        settled.append(bool(labels[nearest]))
    return settled


def main_text(html: str | None) -> str:
    """The main text of one page: its text blocks in order, one per line, with
    character references decoded and white space made single spaces."""
    blocks = []
    for block in Page(html or "").blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text and block.region in (BODY, ARTICLE):
            blocks.append(block)
    blocks = [block for block in blocks if block.region == ARTICLE] or blocks
    kept = _settle([_is_text(block) for block in blocks])
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text`` and its length in
    code points as ``n_chars`` (long), in place of ``html``.

    Every page gives one row.  A NULL or empty page, and one without any text,
    has an empty text.  Nothing is cut: very long pages are read whole, and
    each page is held in memory alone.  Other columns pass through, but for
    earlier ones named ``text`` or ``n_chars``.
    """

    @F.pandas_udf("string")
    def column(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    others = [pages[f"`{c}`"] for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]
    return pages.select(*others, column("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
