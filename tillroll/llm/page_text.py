"""Main text of web pages: what a page doesn't share with its neighbours on the site.

Pages are put in order of host and path, so each has its nearest URLs beside it.  The
text lines of a page and of the nearest one that isn't a copy of it are aligned by their
longest common subsequence, and the shared ones go: menus, notices and footers repeat
from page to page.  A copy shares the article too, so it can't tell the two apart.  A
shared line stays if its section has lines of its own, as articles quote each other.

Not everything beside an article repeats, so lines that the markup names as furniture go
as well, and where it names the article, those outside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.url_filter import url_host, url_path

#: Comments, elements without text, declarations and tags.  In a tag quotes count only after an equals sign.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that part a page into sections, rather than a section into lines.
SECTIONS = frozenset("div section article main aside nav header footer form td figure".split())
ARTICLE = frozenset("article main".split())
PAGE = frozenset("html body".split())
FURNITURE = frozenset("nav footer aside form button select menu dialog iframe object svg".split())
#: Classes, ids and roles of furniture, on their own or after another word: menu, top-menu.
FURNITURE_NAMES = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent "
                            "cookie cookies disclaimer login menu nav navbar navigation newsletter notice notices popup promo "
                            "promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored "
                            "subscribe toolbar widget widgets complementary contentinfo".split())
#: Whatever these words are put before belongs to furniture: comment-list, related-posts.
OWNER_NAMES = frozenset("ad ads advert comment comments cookie newsletter related sidebar".split())
#: These name a part of whatever the word before them is, so they are furniture alone or as part of the site.
PART_NAMES, SITE_NAMES = frozenset("header footer form".split()), frozenset("site page global masthead".split())
#: First words that say what an element has or lacks, not what it is.
STATE_NAMES = frozenset("no has with without is not hide show".split())
#: A page is a copy of another that leaves less than this part of its characters.
COPY_REST = 0.2


class Line(NamedTuple):
    text: str
    place: str  # article, furniture, or open where the markup doesn't tell
    section: int  # 0: in none


def names_furniture(name: str) -> bool:
    """Whether a whole class, id or role, in lower case, marks furniture."""
    words = re.split("[-_]+", name)
    first, last = words[0], words[-1]
    if first in STATE_NAMES:
        return False
    return last in FURNITURE_NAMES or first in OWNER_NAMES or last in PART_NAMES and (name == last or first in SITE_NAMES)


def page_lines(html: str | None) -> list[Line]:
    """The text of each block in page order, character references decoded and white space made single spaces."""
    lines: list[Line] = []
    parts: list[str] = []
    open_tags: list[tuple[str, str]] = []  # only those that change the place, and tags of their name inside them
    sections: list[tuple[str, int]] = []
    place, at, made = "open", 0, 0

    def end_block():
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append(Line(text, place, sections[-1][1] if sections else 0))
        parts.clear()

    html = html or ""
    for tag in MARKUP.finditer(html):
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE and not (tag[4] and "=" in tag[4]) and not any(name == t for t, _ in open_tags):
            if name == "br":
                parts.append(" ")
            continue
        if tag[2]:  # an end tag closes what it opened, with all inside
            if name not in INLINE:
                end_block()
            if any(name == opened for opened, _ in sections):
                while sections.pop()[0] != name:
                    pass
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    end_block()
                    place = open_tags[i][1]
                    del open_tags[i:]
                    break
            continue
        names = {word for m in NAMED.finditer(tag[4]) for word in (m[1] or m[2] or m[3] or "").lower().split()}
        inside = place
        if name in ARTICLE or names & ARTICLE:
            inside = "article" if place == "open" else place
        elif name in FURNITURE or name == "header" and place != "article" or name not in PAGE and any(map(names_furniture, names)):
            inside = "furniture"
        if name not in INLINE or inside != place:
            end_block()
        if name in SECTIONS:
            made += 1
            sections.append((name, made))
        if name not in VOID and (inside != place or any(name == t for t, _ in open_tags)):
            open_tags.append((name, place))
            place = inside
    parts.append(html[at:])
    end_block()
    return lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Positions in ``page`` of a longest common subsequence of the two.

    A row of bits per line of ``page``, one for each line of ``other``: a zero stands
    where the subsequence of the beginnings up to there grows by one.  A row follows
    from the one above in a few operations on whole numbers.
    """
    places: dict[str, int] = {}
    for place, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << place
    common = [i for i, line in enumerate(page) if line in places]
    everything = (1 << len(other)) - 1
    rows = [everything]
    for i in common:
        above = rows[-1]
        matches = above & places[page[i]]
        rows.append((above + matches | above - matches) & everything)
    chosen, before = set(), everything
    for i, row, above in zip(reversed(common), reversed(rows), reversed(rows[:-1])):
        grown = ~row & before
        if grown.bit_count() > (~above & before).bit_count():  # this line is part of it, matched where it last grew
            chosen.add(i)
            before = (1 << grown.bit_length() - 1) - 1
    return chosen


def marked_text(lines: list[Line]) -> str | None:
    """The lines marked as article; None if the page marks none."""
    marked = [line.text for line in lines if line.place == "article"]
    return "\n".join(marked) if marked else None


def own_text(lines: list[Line], other: list[Line] | None = None) -> str:
    """The lines that aren't furniture, without the sections shared with the other page."""
    shared = shared_lines([line.text for line in lines], [line.text for line in other]) if other else set()
    own = {line.section for i, line in enumerate(lines) if line.section and i not in shared}
    left = [line for i, line in enumerate(lines) if line.place != "furniture" and (i not in shared or line.section in own)]
    return marked_text(left) or marked_text(lines) or "\n".join(line.text for line in left)


def is_copy(rest: str, lines: list[Line]) -> bool:
    return len(rest) < COPY_REST * len(own_text(lines))


class Site:
    """The pages of one host in order, each answered as soon as a page that isn't its copy is known.

    ``before`` has the last page and the nearest one before it that isn't its copy.  The
    first pages of a host may all be copies; they wait for the first that is none.  If
    there is none, a page keeps what its neighbour doesn't share, or all if it shares all.
    """

    def __init__(self):
        self.before: list[list[Line]] = []
        self.waiting: list[tuple[object, str, list[Line], str]] = []
        self.known: dict[Line, Line] = {}  # copies that wait have their lines in common

    def add(self, id: object, url: str, lines: list[Line]) -> Iterator[tuple[object, str, str]]:
        if not lines:  # nothing to compare others with
            yield id, url, ""
            return
        marked = marked_text(lines)
        rests = [own_text(lines, other) for other in self.before]
        different = next((i for i, rest in enumerate(rests) if not is_copy(rest, lines)), None)
        if different is not None:
            for i, u, waited, _ in self.waiting:
                yield i, u, own_text(waited, lines)
            self.waiting, self.known = [], {}
        if marked is not None and different is None:
            yield id, url, marked
        elif different is not None or len(rests) == 2:
            yield id, url, rests[different] if different is not None else max(rests, key=len)
        else:
            lines = [self.known.setdefault(line, line) for line in lines]
            if self.waiting and not self.waiting[-1][3]:
                i, u, waited, _ = self.waiting[-1]
                self.waiting[-1] = i, u, waited, own_text(waited, lines)
            self.waiting.append((id, url, lines, rests[0] if rests else ""))
        self.before = [lines, *(self.before[:1] if different == 0 else self.before[1:])]

    def end(self) -> Iterator[tuple[object, str, str]]:
        for id, url, lines, rest in self.waiting:
            yield id, url, rest or own_text(lines)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in order of host and path."""
    def table(rows: list[tuple[object, str, str]]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["id", "url", "text"]).astype({"id": "Int64"})

    site, at = Site(), None
    for batch in batches:
        done = []
        for id, url, host, html in zip(batch["id"], batch["url"], batch["host"], batch["html"]):
            if host != at:
                done += site.end()
                site, at = Site(), host
            done += site.add(id, url, page_lines(html))
        yield table(done)
    yield table(list(site.end()))


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id, url, text, n_chars``: the main text of every page, blocks joined by a line break.

    One row per input row; a null or empty page has an empty text.  Pages without a
    URL count as one host.  Ranges of the ordered pages are dealt to tasks, so a large
    host is shared out.  A task holds two pages, and those of a host that wait for the
    first page unlike them.
    """
    address = F.col(url)
    ordered = (pages.select(F.col(id).cast("long").alias("id"), address.alias("url"), url_host(address).alias("host"),
                            url_path(address).alias("path"), F.col(html).alias("html"))
               .repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id"))
    return (ordered.select("id", "url", "host", "html").mapInPandas(_extract, "id long, url string, text string")
            .select(F.col("id").alias(id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars")))
