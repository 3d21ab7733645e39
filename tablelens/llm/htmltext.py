"""Main-text extraction from HTML by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements around it, fewer the
further away they are. An element's score is discounted by the share of its text that lies in links.
The best element is the article; siblings that score well or read like prose belong to it. Menus,
adverts, forms, comments and the like are left out wherever they stand. Their names also occur on
wrappers of a whole page ("content-sidebar-wrap"), so a named element that holds the page's main
element, or more of its text than all that is not named so, is judged by its score alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import ship_package

#: elements that hold no article text
SKIPPED = frozenset("nav footer aside head template dialog menu button select".split())
#: parts of a form that hold no article text, also when the form spans the page
CONTROLS = frozenset("label legend output datalist".split())
#: elements whose content is not markup
RAW = frozenset("script style noscript iframe textarea title svg math object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dd dt figcaption summary".split())
#: elements that belong to the article beside them, unless they are mostly links
BESIDE_TEXT = frozenset("h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre figure table".split())
#: an opening tag ends an open element of the same list, unless one of the containers lies between
ENDS_ITSELF = tuple(map(frozenset, (("p",), ("li",), ("dd", "dt"), ("td", "th"), ("tr",), ("option",))))
CONTAINERS = frozenset("article aside body div fieldset footer form header main nav ol section table ul dl td th "
                       "blockquote html".split())

#: words in a class, an id or a role that mark an element as not being part of the article
_CHROME = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|comments?|disqus|respond|repl(?:y|ies)|sidebar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|contentinfo|complementary|cookies?|consent|gdpr|"
    r"notices?|notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|"
    r"social|related|recommended|widget|toolbar|search|pagination|pager|hidden)(?:$|[\s_-])")
#: names of texts that may well be longer than the article they stand beside
_BESIDE = re.compile(
    r"(?i)(?:^|[\s/_-])(?:ads?|advert\w*|promo\w*|sponsor\w*|comments?|disqus|respond|repl(?:y|ies)|cookies?|consent|gdpr|"
    r"newsletter|related|recommended)(?:$|[\s/_-])")
#: how much more a character counts inside an article element, and how much less in a text beside it
ARTICLE_WEIGHT, BESIDE_WEIGHT = 3, 0.1
#: characters that make an element the page's text if it has no article element
LEAST_TEXT = 100
_NAMED = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"""(?is)(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")
_TAG = re.compile(r"""(?s)<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)""")

#: elements nested deeper are attached at this depth, as browsers do
MAX_DEPTH = 512


class _Element:
    __slots__ = ("tag", "parent", "skip", "names", "score", "chars", "linked", "depth", "in_link")

    def __init__(self, tag: str, parent: _Element | None, skip: bool = False, names: str = ""):
        self.tag, self.parent, self.skip, self.names = tag, parent, skip, names
        self.score = self.chars = self.linked = 0
        self.depth = parent.depth + 1 if parent else 0
        self.in_link = tag == "a" or parent is not None and parent.in_link

    def inside(self, tags: frozenset | tuple) -> _Element | None:
        """The nearest element, this one included, with one of the tags."""
        at = self
        while at and at.tag not in tags:
            at = at.parent
        return at

    def value(self) -> float:
        return self.score * (1 - self.linked / self.chars) if self.chars else 0.0


def _open(tag: str, attributes: str, parent: _Element) -> _Element:
    """A new element. ``skip`` leaves it out for good; ``names`` lists, from the outermost element to
    this one, the names that speak against its being part of the article."""
    if (parent.skip or tag in SKIPPED or tag == "header" and not parent.inside(("article",))
            or tag in CONTROLS and parent.inside(("form",))):
        return _Element(tag, parent, True)
    names = parent.names + "/<form>" if tag == "form" else parent.names
    if not attributes or tag in ("html", "body", "article", "main"):
        return _Element(tag, parent, False, names)
    if _HIDDEN.search(re.sub(r"""(?s)(class|id|href|title|alt)\s*=\s*("[^"]*"|'[^']*')""", "", attributes)):
        return _Element(tag, parent, True)
    found = [name for values in _NAMED.findall(attributes) for name in "".join(values).split() if _CHROME.search(name)]
    # inline elements are parts of sentences, whatever they are called
    return _Element(tag, parent, False, f"{names}/{' '.join(found)}" if found and tag not in INLINE else names)


def _without_chrome(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements whose names speak against them, unless the article is in there."""
    weights = {"": 0.0}
    shown, articles = {""}, set()
    for element, text, linked in blocks:
        names = element.names
        if main := element.inside(("main",)):
            shown.add(main.names)
        weight = len(text) - linked if element.tag in PARAGRAPHS or len(text) >= LEAST_TEXT else 0
        if _BESIDE.search(names):
            weight *= BESIDE_WEIGHT
        elif element.inside(("article",)):
            weight *= ARTICLE_WEIGHT
            articles.add(names)
        weights[names] = weights.get(names, 0.0) + weight
    if len(weights) == 1:
        return blocks

    def is_shown(names: str) -> bool:
        return any(names == s or s.startswith(names + "/") for s in shown)

    while hidden := [n for n in weights if not is_shown(n)]:
        most = max(hidden, key=weights.__getitem__)
        if weights[most] <= sum(w for n, w in weights.items() if is_shown(n)) or most not in articles and weights[most] < LEAST_TEXT:
            break
        shown.add(most)
    return [block for block in blocks if is_shown(block[0].names)]


def _blocks(html: str) -> list[tuple[_Element, str, int]]:
    """(element, text, characters in links) of every block of text that may belong to the article."""
    at = root = _Element("", None)
    blocks: list[tuple[_Element, str, int]] = []
    pieces: list[str] = []
    linked = position = 0

    def close_block():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((at.inside(CONTAINERS | PARAGRAPHS) or root, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(text: str):
        nonlocal linked
        if text and not at.skip:
            text = unescape(text)
            pieces.append(text)
            if at.in_link:
                linked += len(text)

    while tag := _TAG.search(html, position):
        add(html[position:tag.start()])
        position, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if tag[1]:
            if found := at.inside((name,)):
                at = found.parent
        elif name in RAW:
            end = re.compile(rf"(?i)</{name}\b[^>]*(?:>|\Z)").search(html, position)
            position = end.end() if end else len(html)
        elif name not in VOID:
            for group in ENDS_ITSELF:
                if name in group:
                    stop = at.inside(group | (CONTAINERS - group))
                    if stop and stop.tag in group:
                        at = stop.parent
            if name in CONTAINERS and (stop := at.inside(frozenset(("p",)) | CONTAINERS)) and stop.tag == "p":
                at = stop.parent
            at = _open(name, tag[3], at if at.depth < MAX_DEPTH else at.parent)
    add(html[position:])
    close_block()
    return _without_chrome(blocks)


def _section(best: _Element, elements: list[_Element]) -> _Element:
    """The best element, or the section around it if that holds no other text and has sections of the
    same kind beside it."""
    at = best
    while at.parent and at.parent.parent and at.parent.chars == best.chars:
        at = at.parent
        for element in elements:
            while element and element.parent is not at.parent:
                element = element.parent
            if element and element is not at and element.tag == at.tag and element.value() >= 0.2 * at.value():
                return at
    return best


def main_text(html: str | None) -> str:
    """The article of a page as one line: its blocks in page order, white space collapsed, joined by
    single spaces. Empty for a null page or one without text."""
    blocks = _blocks(html or "")
    for element, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        at = element.parent if element.tag in PARAGRAPHS and element.parent else element
        level = 1
        while at:
            at.score += points / level
            at, level = at.parent, level + 1
        at = element
        while at:
            at.chars += len(text)
            at.linked += linked
            at = at.parent
    candidates = {id(e): e for element, _, _ in blocks
                  for e in (element.parent if element.tag in PARAGRAPHS and element.parent else element,)}
    for element in list(candidates.values()):
        while element := element.parent:
            candidates[id(element)] = element
    if not candidates:
        return ""
    best = max(candidates.values(), key=_Element.value)
    # an article that is divided into sections is kept whole
    best = best.inside(("article",)) or best.inside(("main",)) or best

    if best.tag not in ("article", "main"):
        best = _section(best, [element for element, _, _ in blocks])
    beside: dict[int, _Element] = {}  # children of the best element's parent, in page order
    for element, _, _ in blocks:
        while element and element.parent is not best.parent:
            element = element.parent
        if element:
            beside[id(element)] = element
    siblings = list(beside.values())

    def holds_text(at: _Element) -> bool:
        prose = at.chars > 80 and at.linked < 0.25 * at.chars and at.tag == "p"
        return at is best or at.value() >= 0.2 * best.value() or prose

    held = [i for i, at in enumerate(siblings) if holds_text(at)]
    # what stands between two parts of the article belongs to it, unless it is mostly links
    kept = {id(at) for i, at in enumerate(siblings) if i in held or at.tag in ("h1", "h2") or at.linked < 0.25 * at.chars and (
        held[0] < i < held[-1] or at.tag in BESIDE_TEXT)}

    def belongs(element: _Element | None) -> bool:
        while element and element.parent is not best.parent:
            element = element.parent
        return element is not None and id(element) in kept

    if best.parent is None or best.tag in ("article", "main"):
        kept = {id(best)}
    return " ".join(text for element, text, _ in blocks if belongs(element))


def extract_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row (key, url, text) for every row of ``pages``, from the whole HTML."""
    ship_package(pages.sparkSession)
    narrow = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["key", "url", "text"])

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(extract, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its number of characters."""
    texts = extract_texts(spark.read.parquet(os.path.join(data_dir, "pages.parquet")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
