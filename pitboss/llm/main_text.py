"""Extract the main text of web pages by scoring the tree of the page.

Each paragraph passes points for its length and commas to the elements around it,
and an element's points shrink with the share of its text that is links. The
best container, or the article it belongs to, is kept. Beside a container that is no
article, paragraphs, headings and sections stay if their own text reads like part of
it: few links, and sentences or some length. Menus, headers, footers, sidebars, notices, adverts, forms,
scripts and comments are left out by their tags, roles and class names. A form or
a class name proves little by itself, as whole pages stand in forms or in parts named
"with-sidebar": such a part stays if it turns out to hold the page's main text.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitboss.llm.tables import read_table

#: In a tag, a quote opens a value only right after an equals sign.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>|<[!?/][^>]*>""", re.S)
_BUTTON_END = re.compile(r"</button", re.I)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements whose content is never markup or never read.
RAW = frozenset("script style noscript template textarea iframe svg math object select title head".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that end where one of these begins.
ENDED_BY = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
            **dict.fromkeys(("tbody", "thead", "tfoot"), ("td", "th", "tr", "tbody", "thead", "tfoot"))}
LEFT_OUT = frozenset("nav aside footer menu dialog button".split())
ARTICLE = frozenset(("article", "main"))
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Words in class names and ids that suggest that a part is no main text.
NAMES = re.compile(r"""(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup
    |nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|comments?|disqus|respond|replies|share|sharing|social|related|recommended|pagination|pager|toolbar|login)(?=$|[\s_-])""", re.I | re.X)
#: Those of threads of comments, which often outgrow the article they follow.
THREADS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies)(?=$|[\s_-])", re.I)
#: A suspect part stays if it holds more than this share of the page's points: a thread, or a part beside a clear article, needs nearly all.
MOST, NEARLY_ALL = 0.5, 0.9
#: A sibling of the best container is kept from this share of its points,
NEAR_BEST = 0.2
#: or if less than this share of its text is links and it is a paragraph, has so many characters or ends a sentence.
LINKED, LONG = 0.25, 80
PARAGRAPHS = frozenset("p pre blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SENTENCE = re.compile(r"""[.!?…。！？؟।]["'”’»)\]]*\Z""")


class _Element:
    __slots__ = ("tag", "parent", "skip", "suspect", "points")

    def __init__(self, tag: str, parent: _Element | None, skip: bool, suspect: re.Pattern | None = None):
        self.tag, self.parent, self.skip, self.suspect = tag, parent, skip, suspect
        self.points = 0

    def and_above(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


def _element(tag: str, attributes: str, parent: _Element) -> _Element:
    """A new element: left out for certain (``skip``), or only ``suspect`` by the pattern that its name matches."""
    if parent.skip or tag in LEFT_OUT or tag == "header" and not any(e.tag in ARTICLE for e in parent.and_above()):
        return _Element(tag, parent, True)  # an article's own header holds its title
    suspect = NAMES if tag == "form" else None
    if tag in ("header", "body", "html", *ARTICLE):
        return _Element(tag, parent, False)
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        name = name.lower()
        if name in ("class", "id") and NAMES.search(value):
            suspect = THREADS if suspect is THREADS or THREADS.search(value) else NAMES
        elif (name == "role" and value.lower() in ROLES or name == "hidden" or name == "aria-hidden" and value == "true"
              or name == "style" and re.search(r"display\s*:\s*none", value)):
            return _Element(tag, parent, True)
    return _Element(tag, parent, False, suspect)


def _points(words: str) -> float:
    return 1 + words.count(",") + min(len(words) / 100, 3)


def _without_suspects(found: list[tuple[str, _Element, int]]) -> list[tuple[str, _Element, int]]:
    """The blocks outside of suspect parts, and those of suspect parts that hold the main text.

    Such a part has most of the page's points, a main element, or the leading article
    if that has more points than all that stands outside of suspect parts.
    """
    for kind in (THREADS, NAMES):
        total = clear = 0.0
        suspects: dict[_Element, float] = {}
        articles: dict[_Element, float] = {}
        for words, element, _ in found:
            worth = _points(words)
            parts = [e for e in element.and_above() if e.suspect]
            total += worth
            clear += 0 if parts else worth
            for e in parts:
                suspects[e] = suspects.get(e, 0) + worth
            article = next((e for e in element.and_above() if e.tag in ARTICLE), None)
            if article:
                articles[article] = articles.get(article, 0) + worth
        beside = any(not any(over.suspect for over in e.and_above()) for e in articles)
        least = NEARLY_ALL if beside or kind is THREADS else MOST
        leading = max(articles, key=articles.get, default=None)
        stay = {over for e, worth in articles.items() if e.tag == "main" or e is leading and worth > clear for over in e.and_above()}
        out = {e for e, worth in suspects.items() if e.suspect is kind and worth <= least * total} - stay
        if out:
            found = [block for block in found if out.isdisjoint(block[1].and_above())]
    return found


def blocks(page: str) -> list[tuple[str, _Element, int]]:
    """The blocks of text of a page in order, each with its element and number of link characters, but for parts that are no main text."""
    root = here = _Element("", None, False)
    found, text, linked, links, at = [], [], 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        words = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if words and not here.skip:
            found.append((words, here, min(linked, len(words))))
        linked = 0

    while at < len(page):
        mark = _MARKUP.search(page, at)
        end = mark.start() if mark else len(page)
        if end > at:
            text.append(page[at:end])
            linked += (end - at) * (links > 0)
        if not mark:
            break
        at, (closing, tag, attributes) = mark.end(), mark.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                after = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = after.end() if after else at if tag in ("head", "title") else len(page)
        elif tag == "a":
            links = max(0, links + (-1 if closing else 1))
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            close_block()
            if closing:
                open_ = here
                while open_.parent and open_.tag != tag:
                    open_ = open_.parent
                if open_.parent:
                    here = open_.parent
            elif tag not in VOID:
                if here.tag == "p":
                    here = here.parent  # it ends where the next block begins
                while here.tag in ENDED_BY.get(tag, ()):
                    here = here.parent
                here = _element(tag, attributes, here)
        elif tag == "button" and not closing:
            after = _BUTTON_END.search(page, at)
            at = after.start() if after else at
    close_block()
    return _without_suspects(found)


def main_text(page: str | None) -> str:
    """The main text of a page: blocks in page order with an empty line between them; empty if there is none."""
    found = blocks(page or "")
    if not found:
        return ""
    totals: dict[_Element, list[int]] = {}
    for words, element, in_links in found:
        points = _points(words)
        holder = element.parent if element.tag in ("p", "li", "pre", "blockquote") and element.parent else element
        table = next((e for e in element.and_above() if e.tag == "table"), None) if element.tag in ("td", "th") else None
        if table:  # the cells of a table belong together, and short ones prove nothing
            holder, points = table, points - 1
        for share in (1, 0.5):
            if holder:
                holder.points += points * share
                holder = holder.parent
        for over in element.and_above():
            total = totals.setdefault(over, [0, 0])
            total[0] += len(words)
            total[1] += in_links
    score = {e: e.points * (1 - links / max(1, chars)) for e, (chars, links) in totals.items()}
    best = max(score, key=score.get)  # the first of equals
    best = next((e for e in reversed([*best.and_above()]) if e.tag in ARTICLE), best)
    if best.tag in ARTICLE:
        return "\n\n".join(words for words, element, _ in found if best in element.and_above())
    while best.parent and totals[best.parent] == totals[best]:
        best = best.parent  # it only wraps the container
    sentences = {e for words, element, _ in found if _SENTENCE.search(words[-8:]) for e in element.and_above()}

    def belongs(sibling: _Element) -> bool:
        chars, links = totals[sibling]
        own_text = sibling.tag in PARAGRAPHS or chars >= LONG or sibling in sentences
        return own_text and links < LINKED * chars or score[sibling] >= NEAR_BEST * score[best] > 0

    kept, rank = [], ""  # a heading stays if it comes before this one in rank: then something kept stands under it
    for words, element, in_links in reversed(found):
        line = [*element.and_above()]
        if best not in line:
            if best.parent not in line:
                continue
            sibling = line[line.index(best.parent) - 1] if element is not best.parent else None
            if sibling and sibling.tag in HEADINGS:
                if sibling.tag < rank:
                    rank = sibling.tag
                    kept.append(words)
                continue
            if not (belongs(sibling) if sibling else in_links < LINKED * len(words)):
                continue
        rank = "h7"
        kept.append(words)
    return "\n\n".join(reversed(kept))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            texts = [main_text(page) for page in some.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column("page_id"), some.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page; a row per row of ``pages`` (columns page_id, url and html).

    Returns page_id, url, text and n_chars. A NULL page has an empty text.
    """
    pages = pages.select("page_id", "url", "html")
    kind = lambda c: f"{c} {pages.schema[c].dataType.simpleString()}"
    return pages.mapInArrow(_extract, f"{kind('page_id')}, {kind('url')}, text string, n_chars long")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``main_texts`` of the pages table."""
    return main_texts(read_table(spark, folder, "pages"))
