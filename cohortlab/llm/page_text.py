"""Extract the main text of web pages by deducing each site's template.

The pieces of a page are its tags and its text blocks, wherever they stand.
Pieces with the same occurrence vector, so found equally often on exactly the
same pages of a host, form a class; the vector is kept as one hash that sums up
over any number of pages.  Pages that share their most telling text are copies of
one page, such as a print view, and count once.  A class is part of the template
if it has a tag and spans several pages, be it all pages of the host or a few.

On a page, classes nest as the elements of their tags do, and what this tree leaves
open are slots.  The article is in the innermost element of the template that still
holds most of the page's own text.  A heading that many pages share belongs to it
where own text follows, as in recipes.  Names of tags and classes help where they are
there: menus, adverts, forms, comments and other furniture are left out, and an
element named as the article goes before a deduced one.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages of a host that a class must span to be template.
TEMPLATE_PAGES = 3
#: Share of a page's own text that the element with its article holds.
ARTICLE_SHARE = 0.5

# Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose nesting is followed.
CONTAINERS = BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 hr li dt dd".split()) | {"button", "select", "label", "title"}
# Elements that never hold main text.
FURNITURE = frozenset("aside button dialog footer form head header label menu nav select title".split())
# Words in a class, id or role that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion footer header menu menus modal nav navbar navigation newsletter notice notices notification popup "
    "promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|iframe|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)(?:['"][^>]*+)?(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


class Element:
    """An open container: its tag with all names, its parent, whether its tag or names mark furniture, and its length of text."""

    __slots__ = ("name", "tag", "parent", "furniture", "named", "in_article", "chars")

    def __init__(self, name: str, tag: str, parent: Element | None, furniture: bool, named: bool):
        self.name, self.tag, self.parent, self.furniture, self.named, self.chars = name, tag, parent, furniture, named, 0
        self.in_article = name in MAIN or parent is not None and parent.in_article

    def path(self) -> Iterator[Element]:
        """The element and those around it, from the inside out."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


def clear_article(blocks: list[tuple[str, Element, bool]]) -> None:
    """Drop the furniture names of the page's article and of all that it stands in.

    Names like has-sidebar describe a layout there.  The article is the one with most text, where every name
    on its path, as comments and teasers have, counts against it.  If more text stands free of articles and
    furniture, the page has its text there and all names hold.
    """
    free, articles = 0, {}
    for text, inner, heading in blocks:
        if heading or any(element.furniture for element in inner.path()):
            continue
        for element in inner.path():
            if element.name in MAIN:
                element.chars += len(text)
                articles[id(element)] = element
            if element.named:
                break
        else:
            free += 0 if inner.in_article else len(text)
    if articles:
        article = max(articles.values(), key=lambda a: a.chars / 4 ** sum(element.named for element in a.path()))
        if article.chars >= free:
            for element in article.path():
                element.named = False


def page_pieces(page: str) -> Iterator[tuple[str, str, Element | None, bool, bool]]:
    """Tags and text blocks, each in page order.

    Yields ("tag", the tag, ...) and ("text", the block, the element it is in, whether it is in furniture,
    whether it is a heading).
    """
    inner = Element("", "", None, False, False)  # the innermost open container
    blocks: list[tuple[str, Element, bool]] = []
    words: list[str] = []
    at, heading = 0, False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((text, inner, heading))

    for piece in _PIECE.finditer(page):
        words.append(page[at : piece.start()])
        at = piece.end()
        closing, name, attributes = piece.group(2), (piece.group(3) or "").lower(), piece.group(4)
        if name == "br":
            words.append(" ")
        if name in BLOCKS or name in CONTAINERS:
            end_block()
            heading = not closing and name in HEADINGS
        names: set[str] = set()
        if name and not closing:
            if attributes:
                found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
                names = set(re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower())) - {""}
            tag = f"{name} {' '.join(sorted(names))}"
            yield "tag", tag, None, False, False
        if name not in CONTAINERS:
            continue
        if not closing:
            in_header = name == "header" and inner.in_article
            whole = name in ("html", "body")
            inner = Element(name, tag, inner, name in FURNITURE and not in_header, bool(names & FURNITURE_NAMES) and not (in_header or whole))
        elif closed := next((element for element in inner.path() if element.name == name), None):
            inner = closed.parent
    words.append(page[at:])
    end_block()
    if any(element.named for _, last, _ in blocks for element in last.path()):
        clear_article(blocks)
    for text, last, heading in blocks:
        yield "text", text, last, any(element.furniture or element.named for element in last.path()), heading


def piece_hash(kind: str, what: str) -> int:
    """A long that stands for a piece."""
    import xxhash

    return xxhash.xxh3_64_intdigest(f"{kind} {what}".encode("utf-8", "replace")) - 2**63


def deduced_article(blocks: list[tuple[str, Element, bool]], own: list[bool], template: set[int]) -> Element | None:
    """The innermost element of the template that holds most of the page's own text."""
    chars: Counter[int] = Counter()
    elements: dict[int, Element] = {}
    for (text, inner, _), is_own in zip(blocks, own):
        for element in inner.path() if is_own else ():
            elements[id(element)] = element
            chars[id(element)] += len(text)
    most = ARTICLE_SHARE * max(chars.values(), default=0)
    deepest, found = 0, None
    for key, element in elements.items():
        depth = sum(1 for _ in element.path())
        if chars[key] > most and depth > deepest and piece_hash("tag", element.tag) in template:
            deepest, found = depth, element
    return found


def main_text(page: str | None, template: set[int]) -> str:
    """The text of the slots that hold the page's article; ``template`` has the hashes of its template pieces.

    An article of which only headings are left is a copy of others under a new title, and stays whole.
    """
    blocks = [piece[1:3] + piece[4:] for piece in page_pieces(page or "") if piece[0] == "text" and not piece[3]]
    own = [piece_hash("text", text) not in template for text, *_ in blocks] if template else [True] * len(blocks)
    inside = [inner.in_article for _, inner, _ in blocks]
    if not any(inside):
        article = deduced_article(blocks, own, template)
        inside = [article is None or any(element is article for element in inner.path()) for _, inner, _ in blocks]
        first = inside.index(True) if any(inside) else 0
        while first and own[first - 1] and blocks[first - 1][2]:  # the title may stand before the element
            first -= 1
            inside[first] = True
    elif all(heading or not is_own for (*_, heading), is_in, is_own in zip(blocks, inside, own) if is_in):
        own = [True] * len(blocks)
    kept, before_own = [], False
    for (text, _, heading), is_in, is_own in reversed(list(zip(blocks, inside, own))):
        if is_in and (is_own or heading and before_own):
            kept.append((text, is_own))
        before_own = is_in and (is_own and not heading or heading and before_own)
    while kept and not kept[-1][1]:  # a shared heading at the top names the site or section
        kept.pop()
    return "\n\n".join(text for text, _ in reversed(kept))


def count_pieces(pages: DataFrame) -> DataFrame:
    """(host, page, is_tag, looked_up, piece, times, chars) for the pieces outside furniture of every distinct page.

    ``page`` is the page's hash.  ``looked_up`` are the pieces that extraction asks the template for: texts,
    and elements of pages where none is named as the article.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page_hash, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = [piece for piece in page_pieces(page.as_py() or "") if not piece[3]]
                unnamed = not any(inner and inner.in_article for _, _, inner, *_ in found)
                for (kind, what), times in Counter(piece[:2] for piece in found).items():
                    is_tag = kind == "tag"
                    looked_up = not is_tag or unnamed and what.split(" ")[0] in CONTAINERS
                    rows.append((host, page_hash, is_tag, looked_up, piece_hash(kind, what), times, len(what)))
            columns = [pa.array(c, field.type) for c, field in zip(list(zip(*rows)) or [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    kinds = pa.schema(
        [("host", pa.int64()), ("page", pa.int64()), ("is_tag", pa.bool_()), ("looked_up", pa.bool_()), ("piece", pa.int64()), ("times", pa.int32()), ("chars", pa.int32())]
    )
    hashed = pages.select(F.xxhash64("host").alias("host"), F.xxhash64("host", "html").alias("page"), "html")
    pieces = hashed.mapInArrow(count, "host long, page long, is_tag boolean, looked_up boolean, piece long, times int, chars int")
    return pieces.dropDuplicates(["page", "piece"])


def distinct_pages(pieces: DataFrame) -> DataFrame:
    """(page): one page of each group of copies on a host.

    Copies share their most telling text: a long one that few other pages have.
    """
    texts = pieces.where("NOT is_tag").select("host", "page", "piece", "chars")
    shared = texts.groupBy("host", "piece").agg(F.count("*").alias("sharing")).where("sharing > 1")
    telling = F.col("chars") / F.pow(F.coalesce("sharing", F.lit(1)), F.lit(2))
    contents = texts.join(shared, ["host", "piece"], "left").groupBy("host", "page").agg(F.max(F.struct(telling, "piece"))["piece"].alias("content"))
    return contents.groupBy("host", "content").agg(F.min("page").alias("page")).select("page")


def host_templates(pieces: DataFrame) -> DataFrame:
    """(host, piece): the pieces to look up that belong to each host's template."""
    occurrences = (
        pieces.join(distinct_pages(pieces), "page", "left_semi")
        .groupBy("host", "is_tag", "piece")
        .agg(F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"), F.max("looked_up").alias("looked_up"))
        .where(F.col("pages") >= TEMPLATE_PAGES)
    )
    occurrences = stage(occurrences, "page-occurrences")
    classes = occurrences.where("is_tag").select("host", "vector", "pages").distinct()
    return occurrences.where("looked_up").join(classes, ["host", "vector", "pages"], "left_semi").select("host", "piece")


def page_templates(pieces: DataFrame) -> DataFrame:
    """(page, template): the hashes of the template pieces that each page itself has; pages without any are left out."""
    templates = stage(host_templates(pieces), "page-templates")  # a join of two tables lets Spark split large hosts
    return pieces.where("looked_up").join(templates, ["host", "piece"]).groupBy("page").agg(F.collect_set("piece").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text (blocks joined by an empty line; empty if there is none) and n_chars.  A null
    page is empty; pages without a usable url share one host; repeated rows are extracted each.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1))
    hosted = pages.select(host.alias("host"), F.col("page_id").cast("long"), "url", F.col("html").cast("string"))
    pieces = stage(count_pieces(hosted), "page-pieces")
    templates = stage(page_templates(pieces), "page-template-pieces")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), set(known.as_py() or ())) for page, known in zip(batch.column(2), batch.column(3))]
            made = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=["page_id", "url", "text", "n_chars"])

    return (
        hosted.join(templates, F.xxhash64("host", "html") == F.col("page"), "left")
        .select("page_id", F.col("url").cast("string"), "html", "template")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
