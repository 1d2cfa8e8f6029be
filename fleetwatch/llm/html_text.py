"""Main text of web pages by tag-path ratios.

A page is a list of text blocks, each under a path of tags from the root. Paths under which
blocks are long and full of punctuation hold the article; menus and links are short and
have none. Text length outside links and punctuation are summed for each path, smoothed with the
paths that share its parent (a heading belongs to its paragraphs), fused into one ratio, and the
paths above a threshold are kept. The threshold follows the typical block of prose, so a single
long block does not lift it. Headings, lists, tables and captions are short too; they are kept where
they lie within the article and are not made of links.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|))*+)>|</?[a-zA-Z][^>]*>""", re.S)
# Quotes enclose a value only right after the equals sign
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
_COPYRIGHT = re.compile(r"\W*(?:©|\(c\)\s*\d{4}|copyright\b\W*\d{4})", re.I)
# Elements without content, elements whose content is no markup, and elements inside a line of text
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open one of the same group when they begin
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements for the short parts of an article
PARTS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd th td caption figcaption blockquote pre p".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())
# Elements, and words in class, id and role, that mark what is around an article
AROUND = frozenset("nav footer aside button select dialog head".split())
AROUND_LABELS = frozenset("""
    ad ads adsense advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment commentlist
    comments consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice notification popup promo related reply replies share sharing sidebar social sponsor sponsored subscribe widget
""".split())


COMMENT_LABELS = frozenset("comment commentlist comments disqus replies reply".split())  # these may be longer than the article
# Labels such as no-sidebar tell about the page, not about the element
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+")


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    parent: Element | None
    around: bool  # it, or an element that it is in, is around the article for sure
    doubtful: float  # for labels, forms and headers: around the article unless more than this share of it is inside
    linked: bool  # it is a link, or in one
    comments: Element | None = None  # the innermost element labelled as comments that it is in, or itself
    n_chars: int = 0

    def line(self) -> Iterator[Element]:
        """The element and all that it is in."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


@dataclass
class Block:
    path: str
    text: str
    element: Element
    n_linked: int  # characters in links

    @property
    def tag(self) -> str:
        return self.path.rpartition("/")[2].partition(".")[0]


def page_blocks(page: str) -> Iterator[Block]:
    """Text blocks in page order, without those inside elements that are never part of an article."""
    root = Element("", "", None, False, 0, False)
    stack = [root]
    text: list[str] = []
    links: list[str] = []
    at = 0

    def add(piece: str) -> None:
        text.append(piece)
        if stack[-1].linked:
            links.append(piece)

    def flush() -> Iterator[Block]:
        words = " ".join(html.unescape("".join(text)).split())
        n_linked = min(len(words), len(" ".join("".join(links).split())))
        text.clear()
        links.clear()
        if words and not stack[-1].around:
            yield Block(next(element.path for element in reversed(stack) if element.tag not in INLINE), words, stack[-1], n_linked)

    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            yield from flush()
        if tag in VOID or tag in RAW:
            continue
        if closing:
            if any(element.tag == tag for element in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        ended = ENDS.get(tag, {"p"} if tag in CLOSES_P else set())
        level = len(stack)
        while stack[level - 1].tag in INLINE or stack[level - 1].tag in ended:
            level -= 1
            if stack[level].tag in ended:
                del stack[level:]
        parent = stack[-1]
        values = {name.lower(): "".join(value) for name, *value in reversed(_ATTRIBUTE.findall(attributes))}
        labels = " ".join(filter(None, map(values.get, ("class", "id", "role")))).lower()
        words = set(re.split(r"[^a-z]+", _LAYOUT.sub("", labels)))
        doubtful = tag == "form" or words & AROUND_LABELS or tag == "header" and not re.search(r"\b(article|main)\b", parent.path)
        share = 0.9 if words & COMMENT_LABELS else 0.5 if doubtful else 0
        path = parent.path if tag in INLINE else f"{parent.path}/{tag}{'.' + labels if labels else ''}"
        element = Element(tag, path, parent, parent.around or tag in AROUND, share, parent.linked or tag == "a" and "href" in values)
        element.comments = element if words & COMMENT_LABELS else parent.comments
        stack.append(element)
    add(re.sub(r"<[/!a-zA-Z][^>]*\Z", "", page[at:]))  # a page may break off within a tag
    yield from flush()


def blocks(page: str) -> list[Block]:
    """Text blocks in page order, without those that are around the article by their tags or labels.

    Labels, forms and headers do not count for an element that holds most of the article: of the longest
    ``article`` element, else of the longest ``main``, else of the page. Comments must hold nearly all of it.
    Each comment may be an ``article`` of its own, so those outside all comments come first.
    """
    found = list(page_blocks(page))
    if not any(element.doubtful for block in found for element in block.element.line()):
        return found
    for block in found:
        for element in block.element.line():
            element.n_chars += len(block.text)
    elements = {element: None for block in found for element in block.element.line()}
    articles = Counter(element.comments for element in elements if element.tag == "article")

    def rank(element: Element) -> tuple[int, bool, int]:
        labelled = element.comments
        if element.tag not in ("article", "main") or labelled and (labelled.parent.comments or articles[labelled] > 1):
            return 0, False, element.n_chars
        return 1 if labelled else 2, element.tag == "article", element.n_chars  # a label on the whole page says little

    article = max(elements, key=rank)
    inside: dict[Element, int] = defaultdict(int)  # characters of the article in each element
    for block in found:
        line = list(block.element.line())
        if article in line:
            for element in line:
                inside[element] += len(block.text)
    left_out = {element for element in elements if element.doubtful and inside[element] <= element.doubtful * article.n_chars}
    return [block for block in found if left_out.isdisjoint(block.element.line())]


def typical_ratio(found: list[tuple[float, Block]]) -> float:
    """Median ratio of the blocks with punctuation, each counted by its characters up to 100; without any, the best ratio."""
    prose = sorted((ratio, min(len(block.text), 100)) for ratio, block in found if _PUNCTUATION.search(block.text))
    left = sum(weight for _, weight in prose) / 2
    for ratio, weight in prose:
        left -= weight
        if left <= 0:
            return ratio
    return max(ratio for ratio, _ in found)


def main_text(page: str, threshold: float = 0.1) -> str:
    """Text of the article's blocks, joined by spaces.

    These are the blocks whose tag path has at least ``threshold`` of the typical ratio. Headings, list items,
    table cells and captions are also kept between the first and the last of them, and in the innermost element that
    holds most of their text, unless that is the whole page; but not under paths whose text is mostly links.
    """
    found = [block for block in blocks(page) if len(block.text) > 200 or not _COPYRIGHT.match(block.text)]
    if not found:
        return ""
    sums: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])  # blocks, characters outside links, punctuation marks, characters in links
    for block in found:
        marks = len(_PUNCTUATION.findall(block.text))
        for key in (block.path, block.path.rpartition("/")[0] + "/*"):
            for i, n in enumerate((1, len(block.text) - block.n_linked, marks, block.n_linked)):
                sums[key][i] += n

    def ratio(path: str) -> float:
        own, around = sums[path], sums[path.rpartition("/")[0] + "/*"]
        length, marks = ((own[i] / own[0] + around[i] / around[0]) / 2 for i in (1, 2))
        return length * (1 + marks)

    ratios = {block.path: ratio(block.path) for block in found}
    least = threshold * typical_ratio([(ratios[block.path], block) for block in found])
    kept = [i for i, block in enumerate(found) if ratios[block.path] >= least]
    if not kept:
        return ""
    held: dict[Element, int] = defaultdict(int)
    for i in kept:
        for element in found[i].element.line():
            held[element] += len(found[i].text)
    total = sum(len(found[i].text) for i in kept)
    holder = next((element for element in found[max(kept, key=lambda i: len(found[i].text))].element.line() if 2 * held[element] > total), None)
    whole_page = holder is None or holder.tag in ("", "html", "body")
    chosen = set(kept)

    def belongs(i: int, block: Block) -> bool:
        within = kept[0] <= i <= kept[-1] or not whole_page and holder in block.element.line()
        return within and block.tag in PARTS and sums[block.path][3] <= sums[block.path][1]

    return " ".join(block.text for i, block in enumerate(found) if i in chosen or belongs(i, block))


def extract_text(pages: DataFrame, threshold: float = 0.1) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded and white space within a block becomes one space. A missing
    or empty page, and one without an article, has an empty text. Repeated rows and missing ids are
    returned as they come, other columns are ignored, and an empty table gives an empty result.
    """

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), threshold) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extracted, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
