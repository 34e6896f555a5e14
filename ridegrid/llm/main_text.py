"""Main text extraction from web pages using the line-block distribution algorithm.

With its markup removed, a page is a sequence of lines: long lines in the article body, and blank
lines in place of tags, menus and other boilerplate. Text density is the sum of line lengths over a
sliding window. The article spans from a sharp rise in density to the next drop to zero.

Lines follow the rendered layout rather than the HTML source, so minified pages are supported.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ridegrid.llm.batches import with_arrow_columns

WINDOW_LINES = 3
DENSITY_THRESHOLD = 0.5

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?
      | <[!?][^>]*>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML elements grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav td th".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote body br details dl figure hr ol section table tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _GROUPING_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = frozenset("dd dt li td th".split())

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar""".split()
)
# Headers are boilerplate only outside the main content; inside it they contain the title.
_HEADER_NAMES = frozenset("header page-header site-header".split())
# Classes such as "has-sidebar" or "tag-social" describe the content and don't indicate boilerplate.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window_lines: int = WINDOW_LINES,
    surge_share: float = DENSITY_THRESHOLD,
) -> DataFrame:
    """Add the extracted article as ``text`` and its length in code points as ``n_chars``.

    ``surge_share`` is the density threshold as a fraction of the page's densest window, so short
    articles are detected and equally dense ones are all kept. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a single space in document order.

    Null pages, empty pages and pages with no article yield an empty string. Pages are never
    truncated, and malformed markup is tolerated. Each input row, including duplicates, produces one
    output row. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = [
            extract_page_text(page, window_lines, surge_share)
            for page in batch.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return with_arrow_columns(
        pages, html_col, "text STRING, n_chars BIGINT", extract_batch
    )


class _Element(NamedTuple):
    """An open HTML element and the state inherited from its ancestors."""

    tag: str = ""
    position: int = 0
    block: str = ""
    # Nesting depth in tag lines, assuming each block-level tag is on its own line.
    depth: int = 0
    # Container id, shared by text in the same container or in siblings with the same class.
    box: int = 0
    in_link: bool = False
    in_furniture: bool = False
    in_main: bool = False
    in_article: bool = False


@dataclass(frozen=True)
class _Line:
    text: str
    element: _Element
    # Depth of the lowest common ancestor of this line and the previous one.
    shared_depth: int


def extract_page_text(
    page: str, window_lines: int = WINDOW_LINES, surge_share: float = DENSITY_THRESHOLD
) -> str:
    """Extract the text of the high-density regions of a single page."""
    stripper = _HtmlStripper()
    # If no text remains, the page wrapper around the title was misclassified as boilerplate; retry.
    lines = stripper.strip(page) or _HtmlStripper(stripper.around_title).strip(page)
    padded = list(_insert_blank_lines(_filter_content_lines(lines), window_lines))
    offsets = [0, *accumulate(len(line.text) if line else 0 for line in padded)]
    density = [
        offsets[min(i + window_lines, len(padded))] - offsets[i]
        for i in range(len(padded))
    ]
    threshold = surge_share * max(density, default=0)

    # A region is a run of consecutive windows with non-zero density.
    regions = [
        list(run)
        for has_text, run in groupby(range(len(density)), lambda i: density[i] > 0)
        if has_text
    ]
    dense_regions = [
        region for region in regions if any(density[i] >= threshold for i in region)
    ]
    # An embedded block can split an article, so keep all text in a dense region's containers.
    container_ids = {
        padded[i].element.box for region in dense_regions for i in region if padded[i]
    }
    return " ".join(
        line.text for line in padded if line and line.element.box in container_ids
    )


def _filter_content_lines(lines: list[_Line]) -> list[_Line]:
    """Keep only lines inside ``article`` or ``main`` if it has an h1 or over 20% of the text."""
    total_chars = sum(len(line.text) for line in lines)
    for candidates in (
        [line for line in lines if line.element.in_article],
        [line for line in lines if line.element.in_main],
    ):
        has_title = any(line.element.block == "h1" for line in candidates)
        if has_title or 5 * sum(len(line.text) for line in candidates) > total_chars:
            return candidates
    return lines


def _insert_blank_lines(
    lines: list[_Line], window_lines: int
) -> Iterator[_Line | None]:
    """Yield the lines, inserting None for each blank line left by the markup between them."""
    for prev_line, line in zip([None, *lines], lines):
        if prev_line and prev_line.element.box != line.element.box:
            n_closed = abs(prev_line.element.depth - line.shared_depth)
            n_opened = line.element.depth - line.shared_depth
            if n_closed > 1 or prev_line.element.block not in _HEADING_TAGS:
                yield from [None] * min(n_closed + n_opened, window_lines)
        yield line


class _HtmlStripper:
    """Strips markup and boilerplate from a single page in linear time."""

    def __init__(self, wrapper_positions: frozenset[int] = frozenset()):
        self.around_title: frozenset[int] = frozenset()
        self._wrappers = wrapper_positions
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, bool]] = []
        self._lines: list[_Line] = []
        self._shared_depth = 0

    def strip(self, page: str) -> list[_Line]:
        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                tag = markup["tag"].lower()
                if tag in _BLOCK_TAGS:
                    self._end_line()
                if markup["end"]:
                    self._close(tag)
                elif tag not in _VOID_TAGS and (
                    tag in _BLOCK_TAGS or markup["attributes"][-1:] != "/"
                ):
                    self._start(tag, markup["attributes"], position)
        self._add_text(page[position:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.in_furniture:
            self._pieces.append((unescape(text), element.in_link))

    def _end_line(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces, element = self._pieces, [], self._stack[-1]
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        link_chars = sum(
            len(fragment.strip()) for fragment, in_link in fragments if in_link
        )
        plain_chars = sum(
            len(fragment.strip()) for fragment, in_link in fragments if not in_link
        )
        is_prose = element.block == "p" or element.block in _HEADING_TAGS
        is_menu = link_chars > 2 * plain_chars and not (is_prose and element.in_article)
        if text and not is_menu:
            self._lines.append(_Line(text, element, self._shared_depth))
            self._shared_depth = element.depth

    def _start(self, tag: str, attributes: str, position: int) -> None:
        block = self._stack[-1].block
        if (block == "p" and tag in _BLOCK_TAGS) or {block, tag} <= _IMPLIED_END_TAGS:
            self._close(block)
        parent = self._stack[-1]
        class_and_id, role, has_boilerplate_attrs = _parse_attributes(attributes)
        is_main = tag == "main" or role == "main"
        is_header = tag == "header" or class_and_id in _HEADER_NAMES
        # A nested article is a user comment or a teaser.
        is_boilerplate = position not in self._wrappers and (
            tag in _BOILERPLATE_TAGS
            or (has_boilerplate_attrs and tag not in ("html", "body"))
            or (is_header and not (parent.in_article or parent.in_main))
            or (tag == "article" and parent.in_article)
        )
        if tag == "h1" and not self.around_title:
            wrappers = (
                elem
                for elem in self._stack
                if elem.tag in ("", "article", "div", "form")
            )
            self.around_title = frozenset(elem.position for elem in wrappers)
        depth = parent.depth + (tag in _PARAGRAPH_TAGS)
        container_id = parent.box
        if tag in _CONTAINER_TAGS and not parent.in_article:
            depth += 2 if class_and_id else 1
            container_id = hash((container_id, class_and_id or position))
        self._open[tag] += 1
        self._stack.append(
            _Element(
                tag=tag,
                position=position,
                block=tag if tag in _BLOCK_TAGS else parent.block,
                depth=depth,
                box=container_id,
                in_link=parent.in_link or tag == "a",
                in_furniture=(parent.in_furniture or is_boilerplate) and not is_main,
                in_main=parent.in_main or is_main,
                in_article=parent.in_article or tag == "article",
            )
        )

    def _close(self, tag: str) -> None:
        still_open = self._open[tag] - 1
        while self._open[tag] > max(still_open, 0):
            self._open[self._stack.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[str, str, bool]:
    """Return the combined class and id, the role, and whether the attributes imply boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    class_and_id = f"{values.get('class', '')} {values.get('id', '')}".strip()
    role = values.get("role", "").lower()
    names = [
        {part.lower() for part in _NAME_PART.findall(name)}
        for name in class_and_id.split()
    ]
    is_boilerplate = (
        role in _BOILERPLATE_ROLES
        or "hidden" in values
        or "display:none" in values.get("style", "").lower().replace(" ", "")
        or any(
            parts & _BOILERPLATE_NAMES and not parts & _MODIFIER_NAMES
            for parts in names
        )
    )
    return class_and_id, role, is_boilerplate
