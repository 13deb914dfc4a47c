"""Split an HTML page into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple, Self

# Block-level elements, void elements, and elements whose content is not treated as text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_HIDDEN_STYLES = ("display:none", "visibility:hidden")

# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Tags, ARIA roles, and class/id tokens that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)

# Stems that identify boilerplate even inside a longer token, and labels shown above ads.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "adsby|advert|breadcrumb|comment(?!ary)|disqus|footer|navbar|sidebar"
)
_ADVERT_LABELS = frozenset(
    "advertisement anzeige publicidad publicité sponsored werbung".split()
)

# Modifier classes, such as has-sidebar, describe a layout, topic or state, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"^(?:category|has|no|tag|with)[-_]|[-_](?:closed|disabled|enabled|free|open)$"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Region(IntEnum):
    """Page regions, ordered by how strongly the markup indicates main content."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class ElementContext(NamedTuple):
    """The state of an open element, inherited by its content."""

    tag: str = ""
    region: Region = Region.PAGE
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    heading: bool = False
    link: bool = False
    code: bool = False
    # Document-order index of the innermost article element.
    article: int = 0
    # Document-order index and depth of the innermost block element, and its parent block's index.
    element: int = 0
    depth: int = 0
    container: int = 0


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text between block boundaries, with its link character count."""

    text: str
    link_chars: int
    context: ElementContext

    @property
    def run(self) -> tuple[int, str]:
        """Grouping key shared by blocks from sibling elements with the same tag."""
        return self.context.container, self.context.tag

    @property
    def is_title(self) -> bool:
        return self.context.tag == "h1"

    @property
    def is_furniture(self) -> bool:
        """Whether the block is boilerplate.

        Headers and ad labels count as boilerplate unless they are headings in the main content.
        """
        context = self.context
        if context.heading and context.region > Region.PAGE:
            return context.furniture
        return (
            context.furniture or context.header or self.text.lower() in _ADVERT_LABELS
        )


def split_blocks(html: str, trust_titles: bool = False) -> list[Block]:
    """Return a page's text blocks in document order. Malformed HTML is accepted.

    :param trust_titles: never treat ancestors of the first ``<h1>`` as boilerplate. Useful when the
        whole page is wrapped in a form, or in an element with a class such as ``content-sidebar``.
    """
    parser = _BlockParser(frozenset()).read(html)
    return (
        _BlockParser(parser.around_titles).read(html) if trust_titles else parser
    ).blocks


class _BlockParser(HTMLParser):
    def __init__(self, non_boilerplate_elements: Set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.around_titles: set[int] = set()
        self._never_furniture = non_boilerplate_elements
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._elements = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def read(self, html: str) -> Self:
        self.feed(html)
        self.close()
        self._end_block()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS:
            self._close_within_block(tag)
        if tag == "h1" and not self.around_titles:
            self.around_titles = {context.element for context in self._open}
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._context_of(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS and tag not in _IGNORED_TAGS:
            self._close_within_block(tag)
        elif self._depths[tag]:
            if tag in _BLOCK_TAGS:
                self._end_block()
            self._close_from(self._depths[tag][-1])

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        is_inline_boilerplate = (
            context.furniture and not self._open[context.depth].furniture
        )
        if context.unseen or is_inline_boilerplate:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if context.link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._link_chars, self._open[self._open[-1].depth])
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        else:
            self._pieces.append(" ")
            self._after_break = True

    def _close_within_block(self, tag: str) -> None:
        if self._depths[tag] and self._depths[tag][-1] >= self._open[-1].depth:
            self._close_from(self._depths[tag][-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _context_of(
        self, tag: str, attributes: dict[str, str | None]
    ) -> ElementContext:
        parent = self._open[-1]
        role = attributes.get("role")
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        is_article |= attributes.get("itemprop") == "articleBody" and not parent.article
        is_block = tag in _BLOCK_TAGS
        is_in_code = parent.code and not is_block
        check_class_and_id = (
            attributes and tag not in ("html", "body") and not is_in_code
        )
        tokens = (
            _class_and_id_tokens(tag, attributes) if check_class_and_id else frozenset()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        is_boilerplate |= any(
            token in _BOILERPLATE_NAMES or _BOILERPLATE_STEM_PATTERN.search(token)
            for token in tokens
        )
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden = "hidden" in attributes or any(
            rule in style for rule in _HIDDEN_STYLES
        )
        is_heading_anchor = parent.heading and (
            attributes.get("href") or ""
        ).startswith("#")
        self._elements += 1
        is_boilerplate &= self._elements not in self._never_furniture
        return ElementContext(
            tag,
            Region.ARTICLE if is_article else max(parent.region, Region(is_main)),
            unseen=parent.unseen or tag in _IGNORED_TAGS or is_hidden,
            furniture=(parent.furniture or is_boilerplate) and not is_main,
            header=(parent.header or tag == "header" or "header" in tokens)
            and not is_main,
            heading=parent.heading or tag in _HEADING_TAGS,
            link=parent.link
            or (tag == "a" and "href" in attributes and not is_heading_anchor),
            code=tag in ("pre", "code") or is_in_code,
            article=self._elements if is_article else parent.article,
            element=self._elements if is_block else parent.element,
            depth=len(self._open) if is_block else parent.depth,
            container=parent.element if is_block else parent.container,
        )


def _class_and_id_tokens(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Tokenize an element's classes and id. Heading ids are skipped as they only repeat the text."""
    attribute_names = ("class",) if tag in _HEADING_TAGS else ("class", "id")
    names = (
        name
        for attribute in attribute_names
        for name in (attributes.get(attribute) or "").split()
    )
    non_modifier_names = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(non_modifier_names)))
