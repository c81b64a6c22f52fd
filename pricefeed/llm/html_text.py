"""Extract the main text of web pages by composite text density.

Follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each element is scored by its
characters per tag, penalized by its link ratio. The element whose children have the highest density sum is the main
container, and the minimum density on the path from the body to it is the threshold that other blocks must reach.
Semantic markup is also used: boilerplate such as menus and comments counts as link text and is never returned, and
a main container inside an `article` expands to the whole article. A container that only wraps the titled article is
narrowed to that article, and the text under the title takes precedence over a comment thread.

Edge cases: a null, empty or textless page gives an empty string. Unclosed and unmatched tags are tolerated at any
depth and length. Each input row produces one output row regardless of its id. Other columns pass through, and an
existing `text` column is replaced.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote br caption dd dt figcaption li p pre".split()
)
LIST_TAGS = frozenset("div dl ol section table ul".split())
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
IMPLIED_TAGS = frozenset("html head body".split())
PARAGRAPH_CHILD_TAGS = INLINE_TAGS | NON_TEXT_TAGS | {"br", "button"}

# For elements with optional end tags, maps each start tag to the open tags it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords that distinguish an article header from a page header.
ARTICLE_NAMES = frozenset("article entry post story".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Minimum fraction of the highest density sum for a block to count as main text. Excludes notices and slogans.
MIN_SHARE = 0.15
# Maximum non-link characters (about a caption's length) for a block of links to count as a menu.
MENU_CAPTION_CHARS = 30


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the page's main `text`, in document order with whitespace normalized."""

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_main_text((page.as_py() or b"").decode(errors="replace"))
                for page in html
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", extract_text_udf(F.col("html").cast("binary"))
    ).drop("html")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. The counts cover its whole subtree once `_compute_densities` has run."""

    tag: str
    parent: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    unseen: bool = False
    style: str = ""
    furniture: bool = False
    suspect: bool = False
    has_title: bool = False
    opens_with_link: bool | None = None
    own_chars: int = 0
    chars: int = 0
    title_chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    peak: "Element | None" = None


class Page(HTMLParser):
    """A parsed page, with `elements` in document order (body first) and `texts` as (element, text) pairs."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self.texts: list[tuple[Element | None, str]] = []
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        # Browsers treat marked sections as comments, but HTMLParser rejects malformed ones.
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_TAGS:
            return
        self._close_implied(tag)
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            parent.article,
            parent.in_link,
            parent.unseen or tag in NON_TEXT_TAGS,
        )
        _classify_element(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        self._break_at(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] and (
            tag not in INLINE_TAGS
            or tag == "a"
            or self._open[-1].tag in INLINE_TAGS | {"p"}
        ):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            self._break_at(closed)
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            element.own_chars += len(data.strip())
            self.texts.append((element, data))
            node = element if data.strip() else None
            while node and node.opens_with_link is None:
                node.opens_with_link = element.in_link
                node = node.parent

    def _close_implied(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in PARAGRAPH_CHILD_TAGS and (
            self._open[-1].tag == "p" or not self._open[-1].unseen
        ):
            self.handle_endtag("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)

    def _break_at(self, element: Element) -> None:
        if element.tag not in INLINE_TAGS and not element.unseen:
            self.texts.append((None, " "))


def _classify_element(element: Element, attributes: dict[str, str]) -> None:
    tag = element.tag
    attribute_text = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    tokens = {word.lower() for word in NAME_WORD_PATTERN.findall(attribute_text)}
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        element.article = element.article or element
    element.style = attributes.get("class", "")
    element.in_link |= tag == "a" and "href" in attributes
    element.unseen |= "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    element.has_title = tag in ("h1", "main")
    is_page_level = not element.article and tokens.isdisjoint(ARTICLE_NAMES)
    element.furniture = tag in BOILERPLATE_TAGS or (tag == "header" and is_page_level)
    has_boilerplate_name = not tokens.isdisjoint(BOILERPLATE_NAMES) or (
        "header" in tokens and is_page_level
    )
    element.suspect = tag == "form" or (
        has_boilerplate_name
        and tag not in HEADING_TAGS
        and element.parent.tag != "code"
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Mark suspected boilerplate, unless it wraps the title and most of the text (e.g. a `with-sidebar` layout)."""
    for element in reversed(elements):
        element.chars += element.own_chars
        if element.parent:
            element.parent.chars += element.chars
            element.parent.has_title |= element.has_title
    for element in elements[1:]:
        wraps_page = element.has_title and 2 * element.chars > elements[0].chars
        element.furniture |= element.parent.furniture or (
            element.suspect and not wraps_page
        )


def _compute_densities(elements: list[Element]) -> None:
    """Compute each element's density, child density sum, and `peak` (the subtree's container with the highest sum)."""
    body = elements[0]
    for element in reversed(elements[1:]):
        counts_as_link = element.in_link or element.furniture
        element.link_chars += element.own_chars * counts_as_link
        element.parent.link_chars += element.link_chars
        element.parent.link_tags += element.link_tags + counts_as_link
        element.parent.tags += element.tags + 1
        element.parent.title_chars += (
            element.chars if element.tag == "h1" else element.title_chars
        )
    link_ratio = body.link_chars / max(body.chars, 1)
    for element in reversed(elements):
        if element.furniture or element.chars == element.link_chars:
            continue
        element.density = _composite_text_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.link_tags,
            link_ratio,
        )
        if element.own_chars:
            element.density_sum += _composite_text_density(
                element.own_chars, 0, 0, 0, link_ratio
            )
        is_container = element.tag not in INLINE_TAGS and element.tag not in PROSE_TAGS
        if is_container and (
            not element.peak or element.density_sum > element.peak.density_sum
        ):
            element.peak = element
        if parent := element.parent:
            parent.density_sum += element.density
            if element.peak and (
                not parent.peak or element.peak.density_sum >= parent.peak.density_sum
            ):
                parent.peak = element.peak


def _composite_text_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute the composite text density. As in the paper, zero counts are treated as one."""
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def _path_to_body(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _is_peak_in_comments(elements: list[Element]) -> bool:
    """Check whether the page's peak, or one of its ancestors or children, looks like a comment thread.

    A thread consists mostly of sibling posts with the same tag, each starting with a link (presumably to its author).
    """
    peak = elements[0].peak
    post_sizes = defaultdict(list)
    blocks = {
        *_path_to_body(peak),
        *(element for element in elements if element.parent is peak),
    }
    for element in elements:
        is_post = element.opens_with_link and element.peak and not element.has_title
        if is_post and element.parent in blocks:
            post_sizes[element.parent, element.tag].append(element.chars)
    return any(
        len(sizes) > 1 and 2 * sum(sizes) > block.chars
        for (block, _), sizes in post_sizes.items()
    )


def _find_main_container(elements: list[Element]) -> tuple[Element, Element | None]:
    """Return the main content container and the page title, ignoring titles of other articles.

    Defaults to the container with the highest density sum. The nearest significant peak around a title is preferred
    only if it is that container's top-scoring block, or if a long comment thread would outscore the short article
    above it. Without an `h1`, the page's only `h2` is used as the title if it heads the peak or its sibling sections.
    """
    body = elements[0]
    in_comments = _is_peak_in_comments(elements)
    nearest_peak = {body: body.peak}
    min_density_sum = MIN_SHARE * body.peak.density_sum
    blocks = (
        element.peak or element for element in elements if element.parent is body.peak
    )
    top_block = max(blocks, key=lambda block: block.density_sum, default=None)
    for element in elements[1:]:
        is_candidate = in_comments or element.peak is top_block
        is_significant = element.peak and (
            element.article or element.peak.density_sum >= min_density_sum
        )
        has_text = element.chars > element.title_chars
        nearest_peak[element] = (
            element.peak
            if is_candidate and is_significant and has_text
            else nearest_peak[element.parent]
        )

    def is_teaser_title(title: Element) -> bool:
        return (
            title.article not in (None, nearest_peak[title].article)
            and title.article.chars > title.article.title_chars
        )

    headings = (
        element
        for element in elements
        if element.tag == "h1" and element.chars and not element.furniture
    )
    titles = [heading for heading in headings if not is_teaser_title(heading)]
    title = max(
        titles,
        key=lambda h1: (nearest_peak[h1].density_sum, h1.article is not None, h1.chars),
        default=None,
    )
    peak = nearest_peak[title or body]
    subheadings = [
        element for element in elements if element.tag == "h2" and not element.furniture
    ]
    if (
        not title
        and len(subheadings) == 1
        and subheadings[0].parent is (peak.parent if peak.tag == "section" else peak)
    ):
        title = subheadings[0]
    return (
        peak.parent if title and title.parent is peak.parent is not body else peak
    ), title


def _find_content_roots(elements: list[Element]) -> set[Element]:
    """Return the main container and similar peaks whose path from the body meets the density threshold."""
    body, (container, title) = elements[0], _find_main_container(elements)
    has_title = container.has_title or (title is not None and title.parent is container)
    path = _path_to_body(container)
    threshold = min(element.density for element in path)
    dense_elements = {body}
    for element in elements:
        if element.parent in dense_elements and element.density >= threshold:
            dense_elements.add(element)

    def is_continuation(peak: Element) -> bool:
        is_similar = (peak.tag, peak.style) == (
            container.tag,
            container.style,
        ) and peak.parent in path[:3]
        is_significant = (
            not has_title and peak.density_sum >= MIN_SHARE * container.density_sum
        )
        return is_similar and (bool(peak.style) or is_significant)

    if container is body and not body.own_chars:
        children = [element for element in elements if element.parent is body]
        densest = max(children, key=lambda child: child.density)
        return {
            child
            for child in children
            if child.tag in PROSE_TAGS
            or (child.tag == densest.tag and child in dense_elements)
        }
    peaks = {
        container,
        *filter(is_continuation, {element.peak for element in dense_elements} - {None}),
    }
    if container.article:
        return {peak.article for peak in peaks if peak.article}
    # Titles and short paragraphs have negligible density, so include them with their sibling container.
    parents = set() if has_title else {peak.parent for peak in peaks} - {body}
    return peaks | {
        item
        for item in elements
        if item is title or (item.tag in PROSE_TAGS and item.parent in parents)
    }


def _is_menu(element: Element) -> bool:
    plain_chars = element.chars - element.link_chars
    max_plain_chars = (
        min(MENU_CAPTION_CHARS, element.chars / 3) if element.link_tags > 1 else 0
    )
    return element.tag in LIST_TAGS and plain_chars <= max_plain_chars


def parse_main_text(html: str) -> str:
    page = Page(html)
    _mark_boilerplate(page.elements)
    _compute_densities(page.elements)
    if not page.elements[0].peak:
        return ""
    content = {
        root for root in _find_content_roots(page.elements) if not root.furniture
    }
    for element in page.elements:
        if (
            element.parent in content
            and not element.furniture
            and not _is_menu(element)
        ):
            content.add(element)
    return " ".join(
        "".join(
            text for element, text in page.texts if not element or element in content
        ).split()
    )
