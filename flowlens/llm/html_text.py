"""Main text of web pages by consensus paths of each host.

Pages of a host share their layout.  Each page names the container that holds its running text, written as a path of tags and classes without numbers.  Spark counts these votes per
host, and every page is then extracted again from the containers at its host's winning path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import stored
from flowlens.operators.relational import sized_broadcast

#: One attribute: its value is quoted, or goes on to the next white space and may then hold quotes.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|=|[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+)*+)>", re.S | re.I)
ATTRIBUTE = re.compile(rf"(?<![^\s/\"'])(class|id|role)\s*=\s*({_VALUE})", re.I)
#: Elements that can hold the main text or a part of the page around it.
CONTAINERS = frozenset("html body main article section div td table tr tbody ul ol li dl nav header footer aside form menu dialog figure".split())
#: Elements that end the block of text before them.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote hr dt dd th thead tfoot caption figcaption address details summary fieldset".split())
#: Elements without an end tag, and elements that the next one of their kind ends.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDED_BY_NEXT = frozenset("li td tr dt dd".split())
#: Parts that are not the main text wherever they stand, by element and by words in class, id or role.
FOREIGN = frozenset("nav footer aside menu dialog button label".split())
FOREIGN_WORDS = ("ads? adverts? advertisements? advertising sponsor sponsored sidebar comment comments commentlist disqus cookies? consent popup modal newsletter subscribe share sharing "
                 "social menu nav navbar navigation breadcrumbs? footer complementary contentinfo related")
#: Parts around the main text that may also be marks of a frame around everything.
AROUND = frozenset("header form".split())
AROUND_WORDS = "promo notice search login"
#: Marks of a page's head, which inside an article are its own title.
HEAD_WORDS = "header banner masthead"
#: Words that may stand beside those above in one name; others, as in related-work, give it another meaning.
BESIDE = ("area articles bar block bottom box button buttons container content form icons inner item items left link links list main news outer panel posts right section site stories "
          "text thread top unit widget wrap wrapper page post entry global primary secondary")
#: Elements that are never marked as surroundings themselves.
NEVER_AROUND = frozenset("html body main article".split())
#: Share of a page's text that makes a container its main part.
MOST = 0.8
#: Winning paths that are sent to every task at most, and parts of a host beyond that.
MAX_PATHS, PARTS = 100_000, 32


def _name_with(words: str) -> re.Pattern[str]:
    """A whole class, id or role that has one of ``words`` and beside it only words that keep its meaning."""
    every = "|".join(f"{FOREIGN_WORDS} {AROUND_WORDS} {HEAD_WORDS} {BESIDE}".split())
    return re.compile(rf"(?:^|\s)(?:(?:{every})[_-]+)*(?:{'|'.join(words.split())})(?:[_-]+(?:{every}|[\dx]+))*(?:$|\s)", re.I)


IS_FOREIGN, IS_AROUND, IS_HEAD, IS_COMMENT = (_name_with(words) for words in (FOREIGN_WORDS, AROUND_WORDS, HEAD_WORDS, "comment"))


@lru_cache(1 << 14)
def marks(name: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Of a start tag: its label in paths, and whether it is a foreign part, a part around the text, or a page's head."""
    given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    label = re.sub(r"\d+", "", ".".join([name, *sorted(given.get("class", "").lower().split())]))
    if name in NEVER_AROUND:
        return label, name == "article" and any(map(IS_COMMENT.search, given.values())), False, False
    foreign, around, head = (any(map(test.search, given.values())) for test in (IS_FOREIGN, IS_AROUND, IS_HEAD))
    return label, foreign or name in FOREIGN, around or name == "form", head or name == "header"


class Container:
    __slots__ = ("name", "path", "parent", "marked", "foreign", "around", "size", "inside", "hidden")

    def __init__(self, name: str, path: str, parent: Container | None, marked: bool = False, foreign: bool = False, inside: bool = False, hidden: bool = False):
        self.name, self.path, self.parent, self.marked, self.foreign = name, path, parent, marked, foreign
        self.around, self.size = False, 0
        #: Whether it stands in an article or the main element, and in a part of a line that is left out.
        self.inside, self.hidden = inside, hidden


def _measure(found: list[Container], blocks: list[tuple[Container, str]]) -> None:
    """Set the size of every container to its text outside the surroundings."""
    for container in found:
        container.size = 0
    for container, block in blocks:
        while container and not container.around:
            container.size += len(block)
            container = container.parent


def _heart(found: list[Container]) -> Container | None:
    """The longest main element with text, or else the longest article."""
    for name in ("main", "article"):
        if own := [c for c in found if c.name == name and c.size]:
            return max(own, key=lambda c: c.size)
    return None


def _set_around(found: list[Container], blocks: list[tuple[Container, str]]) -> None:
    """Tell surroundings from frames that are marked like them but hold the main text."""
    for container in found:
        if container.name == "main":
            while container:
                container.marked = container.foreign = False
                container = container.parent
    for container in found:  # parents come first
        container.around = container.foreign or bool(container.parent and container.parent.around)
    _measure(found, blocks)
    frames, heart = set(), _heart(found)
    if heart:
        while heart:
            frames.add(id(heart))
            heart = heart.parent
    else:
        frames = {id(c) for c in found if c.size > MOST * found[0].size}
    for container in found:
        container.around = (container.foreign or container.marked and id(container) not in frames
                            or bool(container.parent and container.parent.around))
    _measure(found, blocks)


def parsed(page: str) -> tuple[list[Container], list[tuple[Container, str]]]:
    """The containers of a page and its blocks of text, both in page order."""
    open_, blocks, text = [Container("", "", None)], [], []
    found = [open_[0]]

    def end_block() -> None:
        if text and (block := " ".join(html.unescape("".join(text)).split())):
            blocks.append((open_[-1], block))
        text.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if not open_[-1].hidden:
            text.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        is_block = name in BLOCKS
        if is_block and not open_[-1].hidden:
            end_block()
        if not name or name in VOID:
            continue
        if token[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].name == name:
                    del open_[k:]
                    break
                if not is_block and open_[k].name in CONTAINERS:
                    break  # a stray end tag does not reach beyond its container
            continue
        if is_block and open_[-1].name == "p" or name in ENDED_BY_NEXT and open_[-1].name == name:
            open_.pop()
        above, attributes = open_[-1], token[4]
        label, foreign, around, head = marks(name, attributes if ATTRIBUTE.search(attributes) else "")
        if not (name in CONTAINERS or foreign or above.hidden) or attributes.endswith("/") and name not in CONTAINERS:
            continue
        own = Container(name, f"{above.path}>{label}", above, foreign or around or head and not above.inside, foreign,
                        above.inside or name in ("main", "article"), above.hidden or foreign and not is_block)
        found.append(own)
        open_.append(own)
    if not open_[-1].hidden:
        text.append(re.sub(r"<[/!a-zA-Z][^>]*\Z", "", page[at:]))  # a page may break off inside a tag
    end_block()
    _set_around(found, blocks)
    return found, blocks


def best_path(found: list[Container]) -> str:
    """Path of the main element or article if it holds most of the running text, or else of the innermost container with all of it."""
    best, heart = found[0], _heart(found)
    if heart and heart.size > MOST * best.size:
        return heart.path
    for container in found:  # parents come first
        if container.parent is best and best.name not in ("main", "article") and container.size == best.size:
            best = container
    return best.path


def text_at(found: list[Container], blocks: list[tuple[Container, str]], path: str) -> str | None:
    """The blocks inside the containers at ``path``, one to a line; None if the page has none there."""
    inside = {id(c) for c in found if c.path == path and not c.around}
    if not inside:
        return None
    for container in found:
        if container.parent and id(container.parent) in inside and not container.around:
            inside.add(id(container))
    return "\n".join(block for container, block in blocks if id(container) in inside)


def host_of(url: str) -> Column:
    """Host name of the address in a column, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for page in batch.column("html"):
            found, blocks = parsed(page.as_py() or "")
            paths.append(best_path(found) if blocks else None)
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, path in zip(batch.column("html"), batch.column("path")):
            found, blocks = parsed(page.as_py() or "")
            text = text_at(found, blocks, path.as_py()) if path.is_valid else None
            texts.append((text_at(found, blocks, best_path(found)) or "") if text is None else text)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Menus, headers,
    footers, side bars, notices, adverts, forms, comments, scripts and styles are left out.  Each
    block of text is one line with single spaces.  A page without its host's container gives the
    text of its own best one; NULL or empty pages give an empty text.  Pages without a host vote
    together.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host_of("url").alias("host"))
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string").where("path is not null").groupBy("host", "path").count()
    first = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    winners = votes.withColumn("place", F.row_number().over(first)).where("place = 1").select("host", "path")
    winners, count = sized_broadcast(stored(winners, "page-paths"), MAX_PATHS)
    keys = ["host"]
    if count is None:  # the pages are shuffled, so those of a large host are dealt into parts
        keys.append("part")
        pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)))
        winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return pages.join(winners, keys, "left").select("page_id", "url", "html", "path").mapInArrow(
        _extracted, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
