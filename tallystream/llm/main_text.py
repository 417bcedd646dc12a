"""Main-text extraction from web pages with two-pass block rules.

A page is cut into blocks of text at block-level tags.  The first pass looks at each block
alone: link density, length and the share of stop words make it text, boilerplate or undecided.
The second pass settles each undecided block by its decided neighbours.

A page's own markup narrows both passes.  Menus, page headers and footers, sidebars, notices,
adverts, forms and reader comments are boilerplate wherever their tags, classes or roles say so.
An article inside a region that only a class or id sets aside still counts if it is the page's own.
Neighbours are looked for within the same region (an article, or what surrounds it).  In an
article, undecided blocks are text unless they are a few words between boilerplate.  Its headings are text, and
of its links only lists of links and short lines that are nothing but a link, such as "Read more", are not.
Elsewhere long blocks are text, too, where stop words say nothing because the language has none listed.

Defined cases: a null or empty page gives an empty text.  Broken or unclosed tags are read as a
browser would read them, in time that grows with the page's length.  Rows are handled alone, so repeated rows
give repeated results.  A column of the pages that has the name of the new text column is replaced.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.staging import corpus_table

#: Common function words by language.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which with you
    als am auch auf aus bei das dem den der des die ein eine einem einen einer es für hat ich im ist mit nicht noch sich sie sind über und von war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui sa se ses son sont sur un une vous
    al como con de del el ella en es esta este la las lo los más me mi no para pero por que se ser si sin su sus también un una y ya
    """.split()
)
#: Tags that end a block.
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead title tr ul
    """.split()
)
#: Tags whose content is never shown as text of the page.
HIDDEN_TAGS = frozenset("annotation annotation-xml audio canvas embed head iframe noscript object script select style svg template textarea title video".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Tags and roles of regions that are not part of an article.
SIDE_TAGS = frozenset("aside button dialog footer form menu nav".split())
SIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words that mark such regions as the first or last word of a class or id, as in ``share-buttons`` and ``post-comments``.
SIDE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pagination|popup|promo\w*|related|replies|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
#: Words after them that only say which box it is.
BOX_WORD = re.compile(r"\d+(?:x\d+)?|area|bar|block|bottom|box|buttons?|container|dialog|inner|left|links?|list|outer|panel|right|section|slot|top|wrap|wrapper")
#: Words that inside an article, too, may follow the first word of such a name, as in ``related-posts``.
PART_WORD = re.compile("articles|content|form|header|icons|items|message|posts|sign|signup|stories|text|title|unit|up|widget")
#: Words of names that tell how the page around such a region looks, as in ``has-sidebar``, ``layout-sidebar-left`` and ``menu-open``.
LAYOUT_WORDS = frozenset("has hide layout no not show with without".split())
LAYOUT_ENDS = frozenset("active app closed collapsed disabled enabled expanded off on open opened page policy site template visible".split())
#: Tags without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that may stand in a page's head; any other ends it.
HEAD_TAGS = frozenset("base head html link meta noscript script style template title".split())

CELL = (frozenset("caption td th".split()), HIDDEN_TAGS | {"table"})
ROW = (frozenset(["tr"]), CELL[1])
ROWS = (frozenset("tbody tfoot thead".split()), CELL[1])
ITEM_LIMITS = (BLOCK_TAGS | HIDDEN_TAGS) - {"address", "div", "p"}
PARAGRAPH = (frozenset("p"), HIDDEN_TAGS | frozenset("button caption table td th".split()))
#: For each start tag, the open elements that it ends and those beyond which it ends none.
IMPLIED_ENDS = dict.fromkeys(
    BLOCK_TAGS - frozenset("body button caption head html legend option select tbody td textarea tfoot th thead title tr".split()), (PARAGRAPH,)
) | {
    "li": ((frozenset(["li"]), ITEM_LIMITS), PARAGRAPH),
    "dt": ((frozenset(["dd", "dt"]), ITEM_LIMITS), PARAGRAPH),
    "dd": ((frozenset(["dd", "dt"]), ITEM_LIMITS), PARAGRAPH),
    "option": ((frozenset(["option"]), BLOCK_TAGS | HIDDEN_TAGS),),
    "td": (CELL,),
    "th": (CELL,),
    "tr": (CELL, ROW),
    "tbody": (CELL, ROW, ROWS),
    "tfoot": (CELL, ROW, ROWS),
    "thead": (CELL, ROW, ROWS),
}

LINK_DENSITY = 0.5
LINK_ONLY = 0.9
SHORT_CHARS = 70
STOP_WORD_DENSITY = 0.2

TEXT, BOILERPLATE, UNDECIDED = 1, -1, 0


@lru_cache(4096)
def names_side(names: str, in_article: bool) -> bool:
    """Whether a class or id attribute marks a region that is not part of an article.

    In an article the whole name must say so: ``share-price`` and ``notice-of-appeal`` are its own subjects.
    """
    for name in names.lower().split():
        words = [word for word in re.split("[_-]+", name) if word]
        while len(words) > 1 and BOX_WORD.fullmatch(words[-1]):
            words.pop()
        around = not LAYOUT_WORDS.isdisjoint(re.split("[_-]+", name.split("__")[-1])) or "content-sidebar" in name
        if not words or around or words[-1] in LAYOUT_ENDS:
            continue
        first = SIDE_WORD.fullmatch(words[0]) and (not in_article or all(map(PART_WORD.fullmatch, words[1:])))
        if first or SIDE_WORD.fullmatch(words[-1]):
            return True
    return False


class Blocks(HTMLParser):
    """Collects (text, characters in links, region, place) for each block of a page.

    The place is heading, item (of a list) or empty.

    Regions are of the kinds page, article, side (by tag or role), named (a side region by class
    or id alone) and enclosed (an article in a named region).
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, tuple[str, int], str]] = []
        self.open: list[tuple[str, tuple[str, int]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.region = ("page", 0)
        self.regions = 0
        self.parts: list[str] = []
        self.link_chars = self.links = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = "heading" if any(map(self.places.get, HEADINGS)) else "item" if self.places.get("li") else ""
            self.found.append((text, self.link_chars, self.region, place))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag == "body":
                self.close_to("head")
            for ended, limits in IMPLIED_ENDS.get(tag, ()):
                self.close_implied(ended, limits)
        elif tag == "br":
            self.parts.append(" ")
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.close_to("head")
        if tag in VOID_TAGS:
            return
        self.places[tag].append(len(self.open))
        self.open.append((tag, self.region))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"
        kind = self.region_kind(tag, dict(attrs))
        if kind:
            self.regions += 1
            self.region = (kind, self.regions)

    def region_kind(self, tag: str, attrs: dict[str, str | None]) -> str | None:
        """The kind of region that a tag opens, if it opens one."""
        within = self.region[0]
        if within == "side" or tag in ("html", "body"):
            return None
        role = (attrs.get("role") or "").lower()
        if tag in SIDE_TAGS or role in SIDE_ROLES or (tag == "header" and within == "page"):
            return "side"
        named = bool(attrs) and tag in BLOCK_TAGS and any(
            names_side(attrs.get(key) or "", within in ("article", "enclosed")) for key in ("class", "id")
        )
        if tag == "main" or role == "main":
            return "article"
        if tag == "article" or role == "article":
            if within == "named" and named:
                return None
            return "enclosed" if within in ("named", "enclosed") else "article"
        return "named" if named and within != "named" else None

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self.close_to(tag)

    def last_open(self, tags) -> int:
        """Where the innermost open element of any of the tags stands, or -1."""
        return max((places[-1] for places in map(self.places.get, tags) if places), default=-1)

    def close_to(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all within it; an end tag without a start is ignored."""
        at = self.last_open([tag])
        if at >= 0 and (tag in BLOCK_TAGS or self.last_open(("article", "main", "body")) < at):
            self.close_from(at)

    def close_implied(self, ended: frozenset[str], limits: frozenset[str]) -> None:
        """Close the innermost open element of ``ended``, whose end tag was left out, if no limit stands between."""
        at = self.last_open(ended)
        if at >= 0 and self.last_open(limits) <= at:
            self.close_from(at)

    def close_from(self, at: int) -> None:
        for name, region in reversed(self.open[at:]):
            self.places[name].pop()
            self.hidden -= name in HIDDEN_TAGS
            self.links -= name == "a"
            self.region = region
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def settled_regions(found: list[tuple[str, int, tuple[str, int], str]]) -> list[tuple[str, int]]:
    """The region of each block as page, article or side.

    Articles in a named region are teasers or comments if a paragraph stands in an article elsewhere.
    Otherwise the name was that of a wrapper, and they are the page's articles.
    """
    elsewhere = any(
        kind == "article" and len(text) >= SHORT_CHARS and links <= LINK_DENSITY * len(text) for text, links, (kind, _), _ in found
    )
    kinds = {"named": "side", "enclosed": "side" if elsewhere else "article"}
    return [(kinds.get(kind, kind), number) for _, _, (kind, number), _ in found]


def first_label(text: str, link_chars: int, region: str, place: str) -> int:
    """What a block is by itself."""
    if region == "side":
        return BOILERPLATE
    if region == "article" and place == "heading":
        return TEXT
    if link_chars > LINK_DENSITY * len(text):
        only_link = link_chars >= LINK_ONLY * len(text)
        return BOILERPLATE if region != "article" or (only_link and (place == "item" or len(text) < SHORT_CHARS)) else TEXT
    if len(text) < SHORT_CHARS:
        return UNDECIDED
    if "©" in text and region != "article":
        return BOILERPLATE
    words = text.lower().split()
    return TEXT if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_WORD_DENSITY * len(words) else UNDECIDED


def settle_article(blocks: list[int], labels: list[int], sizes: list[int]) -> None:
    """Undecided blocks of an article are text, save for a few words between boilerplate on both sides."""
    runs = [(label, list(run)) for label, run in groupby(blocks, key=labels.__getitem__)]
    for at, (label, run) in enumerate(runs):
        if label == UNDECIDED:
            enclosed = 0 < at < len(runs) - 1 and runs[at - 1][0] == runs[at + 1][0] == BOILERPLATE
            label = BOILERPLATE if enclosed and sum(sizes[b] for b in run) < SHORT_CHARS else TEXT
            for block in run:
                labels[block] = label


def settle_surroundings(blocks: list[int], labels: list[int], sizes: list[int]) -> None:
    """Outside articles, undecided blocks take the nearest decided label, and text wins a tie.

    Where most of the long text lacks stop words, it is in another language or full of figures,
    and its long blocks are text.  With nothing decided, all is boilerplate.
    """
    long = [at for at in blocks if labels[at] != BOILERPLATE and sizes[at] >= SHORT_CHARS]
    unread = [at for at in long if labels[at] == UNDECIDED]
    if 2 * sum(sizes[at] for at in unread) > sum(sizes[at] for at in long):
        for at in unread:
            labels[at] = TEXT
    far = len(labels) + 1
    nearest = {at: {TEXT: far, BOILERPLATE: far} for at in blocks if labels[at] == UNDECIDED}
    for order in (blocks, blocks[::-1]):
        last: dict[int, int] = {}
        for at in order:
            if labels[at] != UNDECIDED:
                last[labels[at]] = at
                continue
            for label, where in last.items():
                nearest[at][label] = min(nearest[at][label], abs(at - where))
    for at, near in nearest.items():
        labels[at] = TEXT if near[TEXT] < far and near[TEXT] <= near[BOILERPLATE] else BOILERPLATE


def settled_labels(labels: list[int], sizes: list[int], regions: list[tuple[str, int]]) -> list[int]:
    """The labels with each undecided block settled within its region."""
    labels = list(labels)
    members: dict[tuple[str, int], list[int]] = {}
    for at, region in enumerate(regions):
        members.setdefault(region, []).append(at)
    for (kind, _), blocks in members.items():
        (settle_article if kind == "article" else settle_surroundings)(blocks, labels, sizes)
    return labels


def main_text(html: str | None) -> str:
    """The text blocks of a page in page order, one a line."""
    html = html or ""
    last = html.rfind(">") + 1
    parser = Blocks()
    # No tag ends after the last ">", so the page's text ends where one begins there.
    parser.feed(html[:last] + re.split("<(?=[A-Za-z/!?])", html[last:], maxsplit=1)[0])
    parser.close()
    parser.end_block()
    regions = settled_regions(parser.found)
    labels = [first_label(text, links, kind, place) for (text, links, _, place), (kind, _) in zip(parser.found, regions)]
    labels = settled_labels(labels, [len(text) for text, *_ in parser.found], regions)
    return "\n".join(text for (text, *_), label in zip(parser.found, labels) if label == TEXT)


@F.arrow_udf(T.StringType())
def extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The pages with their main text."""
    return pages.withColumn(text_column, extracted(html_column))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
