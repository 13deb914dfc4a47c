"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The method follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora"
(2011). The first pass classifies each block by length, link density and stop word density. The
second resolves blocks that are too short to classify using their nearest classified neighbours.

Semantic markup is used where available: boilerplate elements such as ``<nav>`` are always dropped,
and if ``<article>`` or ``<main>`` contains text, everything outside it is dropped. Otherwise the
largest run of sibling paragraphs is treated as the article body. Reader comments and teasers for
other articles are detected by their position relative to that run and to the title.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenstep.llm.page_blocks import Block, Region, split_blocks
from evenstep.llm.words import TextBuffer, make_text_udf

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or she so that the their there they this to was we were which will with you
    à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par
    pas plus pour que qui sa se son sont sur un une vous
    aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    in ist mit nach nicht oder sich sie sind und von war wie wir wird zu
    al como con de del el en es esta este ha la las lo los más no o para pero por que se si su sus
    un una y ya
    """.split())

# Patterns that match legal notices and comment section headings.
_NOTICE_PATTERN = re.compile(r"©|all rights reserved|(?:we use|site uses) cookies")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |reader |leave a )?(?:comments?|replies|commentaires?|kommentare?|comentarios?)"
    r"|(?:\d+ |reader |leave a )(?:reply|responses?)|responses(?= ))(?: \(\d+\))?:?"
)

# Tags that hold an article's non-prose content, such as lists, code and tables.
_LISTING_TAGS = frozenset("blockquote dd li pre td".split())


class BlockLabel(Enum):
    BAD = auto()
    DOUBTFUL = auto()
    UNSURE = auto()
    LIKELY = auto()
    GOOD = auto()


type _Judged = tuple[Block, BlockLabel]


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds: block lengths in characters, and link and stop word densities."""

    short_chars: int = 70
    long_chars: int = 200
    most_links: float = 0.5
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the page's main text blocks in document order, separated by blank lines."""
        text = self._text_of(split_blocks(html))
        return text or self._text_of(split_blocks(html, trust_titles=True))

    def _text_of(self, blocks: list[Block]) -> str:
        labelled_blocks = _drop_comments(
            [(block, self._judge(block)) for block in blocks]
        )
        labelled_blocks = _drop_other_articles(labelled_blocks)
        regions = (
            block.context.region
            for block, label in labelled_blocks
            if label != BlockLabel.BAD
        )
        region = max(regions, default=Region.PAGE)
        if region > Region.PAGE:
            labelled_blocks = list(_classify_by_markup(labelled_blocks, region))
        else:
            labelled_blocks = list(_classify_by_layout(labelled_blocks))
        if all(label != BlockLabel.GOOD for _, label in labelled_blocks):
            labelled_blocks = [
                (block, BlockLabel.GOOD if label == BlockLabel.LIKELY else label)
                for block, label in labelled_blocks
            ]
        prev_blocks = _previous_classified_blocks(labelled_blocks)
        next_blocks = reversed(
            list(_previous_classified_blocks(reversed(labelled_blocks)))
        )
        with_neighbours = zip(labelled_blocks, prev_blocks, next_blocks)
        return "\n\n".join(
            current[0].text
            for current, *neighbours in with_neighbours
            if _is_main_text(current, *neighbours)
        )

    def _judge(self, block: Block) -> BlockLabel:
        """Return a block's first-pass label.

        Non-prose content and legal notices are ``DOUBTFUL``: they are kept only inside the article.
        """
        length = len(block.text)
        in_article = block.context.region == Region.ARTICLE
        if block.is_furniture:
            return BlockLabel.BAD
        if block.link_chars > self.most_links * length:
            is_article_content = in_article and (
                block.is_title or _is_sentence_around_link(block)
            )
            return BlockLabel.UNSURE if is_article_content else BlockLabel.BAD
        text = block.text.lower()
        if not in_article and _NOTICE_PATTERN.search(text):
            return BlockLabel.DOUBTFUL
        if length < self.short_chars:
            return BlockLabel.UNSURE
        words = text.split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_word_density < self.few_stop_words:
            return BlockLabel.DOUBTFUL
        is_prose = (
            stop_word_density >= self.many_stop_words and length >= self.long_chars
        )
        return BlockLabel.GOOD if is_prose else BlockLabel.LIKELY


def extract_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text)`` without a shuffle.

    The text is empty if the HTML is null or has no main text. Ids and URLs are passed through
    unchanged, so they may be null or duplicated.
    """

    def extract(html_batch: TextBuffer) -> dict[str, list[str]]:
        return {
            "text": [
                thresholds.main_text(html.decode(errors="replace"))
                for html in html_batch
            ]
        }

    extracted = make_text_udf(extract, "text string")(col("html"))
    return pages.select("page_id", "url", extracted["text"].alias("text"))


def _is_sentence_around_link(block: Block) -> bool:
    has_non_link_text = block.link_chars < len(block.text) - 1
    return (
        block.context.tag == "p"
        and has_non_link_text
        and block.text.endswith((".", "!", "?"))
    )


def _prose_lengths(labelled_blocks: list[_Judged]) -> Iterator[int]:
    """Yield the text length of each prose block, and zero for every other block.

    Any paragraph in the same container as a title counts as prose. This handles short articles and
    languages with no stop word list.
    """
    title_containers = {
        labelled_blocks[index][0].context.container
        for index in _find_title_indices(labelled_blocks)
    }
    for block, label in labelled_blocks:
        is_under_title = (
            block.context.tag == "p" and block.context.container in title_containers
        )
        is_prose = is_under_title or label in (BlockLabel.LIKELY, BlockLabel.GOOD)
        yield len(block.text) if is_prose and label != BlockLabel.BAD else 0


def _find_title_indices(labelled_blocks: list[_Judged]) -> list[int]:
    return [
        index
        for index, (block, label) in enumerate(labelled_blocks)
        if block.is_title
        and label != BlockLabel.BAD
        and not _is_comments_heading(block)
    ]


def _is_comments_heading(block: Block) -> bool:
    return block.context.heading and bool(
        _COMMENTS_HEADING_PATTERN.fullmatch(block.text.lower())
    )


def _find_body_indices(labelled_blocks: list[_Judged]) -> list[int]:
    """Return the indices of the article body: the same-tag sibling blocks with the most prose."""
    prose_by_run = Counter()
    for (block, _), length in zip(labelled_blocks, _prose_lengths(labelled_blocks)):
        if length:
            prose_by_run[block.run] += length
    largest_run = max(prose_by_run, key=prose_by_run.get, default=None)
    return [
        index
        for index, (block, label) in enumerate(labelled_blocks)
        if label != BlockLabel.BAD and block.run == largest_run
    ]


def _drop_comments(labelled_blocks: list[_Judged]) -> list[_Judged]:
    """Truncate the blocks at the first comment section heading after the title and the prose.

    A heading is treated as part of the article if the largest prose run so far continues after it.
    Headings inside boilerplate elements are ignored, as they do not describe what follows those
    elements.
    """
    heading_indices = {
        index
        for index, (block, _) in enumerate(labelled_blocks)
        if _is_comments_heading(block) and not block.is_furniture
    }
    if not heading_indices:
        return labelled_blocks
    last_title_index = max(_find_title_indices(labelled_blocks), default=-1)
    run_ends = {block.run: index for index, (block, _) in enumerate(labelled_blocks)}
    prose_by_run, largest_run = Counter(), None
    for index, ((block, _), length) in enumerate(
        zip(labelled_blocks, _prose_lengths(labelled_blocks))
    ):
        if (
            index in heading_indices
            and largest_run
            and index > max(last_title_index, run_ends[largest_run])
        ):
            return labelled_blocks[:index]
        prose_by_run[block.run] += length
        if prose_by_run[block.run] > prose_by_run[largest_run]:
            largest_run = block.run
    return labelled_blocks


def _drop_other_articles(labelled_blocks: list[_Judged]) -> list[_Judged]:
    """Drop article elements that are teasers or comments.

    If an article has both a title and prose, drop all untitled articles. Otherwise, if the body
    shares a container with a title, drop articles whose heading is a link. The article containing
    the body (see ``_find_body_indices``) is always kept.
    """
    article_ids = {
        block.context.article
        for block, label in labelled_blocks
        if label != BlockLabel.BAD
    }
    if len(article_ids) < 2 or not (
        body_indices := _find_body_indices(labelled_blocks)
    ):
        return labelled_blocks
    body_context = labelled_blocks[body_indices[0]][0].context
    title_contexts = [
        labelled_blocks[index][0].context
        for index in _find_title_indices(labelled_blocks)
    ]
    titled_ids = {title.article for title in title_contexts} - {0}
    with_lengths = zip(labelled_blocks, _prose_lengths(labelled_blocks))
    if any(
        length and block.context.article in titled_ids
        for (block, _), length in with_lengths
    ):
        excluded_ids = article_ids - titled_ids
    elif any(title.container == body_context.container for title in title_contexts):
        bad_blocks = (
            block for block, label in labelled_blocks if label == BlockLabel.BAD
        )
        excluded_ids = {
            b.context.article
            for b in bad_blocks
            if b.context.heading and not b.is_furniture
        }
    else:
        return labelled_blocks
    excluded_ids -= {0, body_context.article}
    return [
        (block, label)
        for block, label in labelled_blocks
        if block.context.article not in excluded_ids
    ]


def _classify_by_markup(
    labelled_blocks: list[_Judged], region: Region
) -> Iterator[_Judged]:
    """Yield the labelled blocks inside a semantic region, resolving all ``DOUBTFUL`` labels.

    Boilerplate elements are dropped. Legal notices outside the body (see ``_find_body_indices``)
    are also dropped, unless the region is an article.
    """
    region_blocks = [
        entry
        for entry in labelled_blocks
        if entry[0].context.region == region and not entry[0].is_furniture
    ]
    body_indices = _find_body_indices(region_blocks) if region == Region.MAIN else []
    for index, (block, label) in enumerate(region_blocks):
        if label != BlockLabel.DOUBTFUL:
            yield block, label
        elif (
            not body_indices
            or body_indices[0] <= index <= body_indices[-1]
            or not _NOTICE_PATTERN.search(block.text.lower())
        ):
            yield block, BlockLabel.UNSURE


def _classify_by_layout(labelled_blocks: list[_Judged]) -> Iterator[_Judged]:
    """Relabel the blocks of a page without article markup, resolving all ``DOUBTFUL`` labels.

    The body (see ``_find_body_indices``), the non-prose content within it and the last title before
    it are promoted to at least ``LIKELY``. Before that title, all but ``GOOD`` blocks become ``BAD``.
    """
    body_indices = _find_body_indices(labelled_blocks)
    body_start, body_end = (
        (body_indices[0], body_indices[-1]) if body_indices else (0, 0)
    )
    title_indices = _find_title_indices(labelled_blocks[:body_start])
    article_start = max(title_indices, default=0)
    article_indices = {*title_indices[-1:], *body_indices}
    for index, (block, label) in enumerate(labelled_blocks):
        is_listing = label == BlockLabel.DOUBTFUL and block.context.tag in _LISTING_TAGS
        if label == BlockLabel.GOOD:
            yield block, label
        elif index in article_indices or (is_listing and body_start < index < body_end):
            yield block, BlockLabel.LIKELY
        else:
            yield block, (
                BlockLabel.BAD
                if index < article_start or label == BlockLabel.DOUBTFUL
                else label
            )


def _previous_classified_blocks(
    labelled_blocks: Iterable[_Judged],
) -> Iterator[_Judged | None]:
    """For each block, yield the nearest preceding ``GOOD`` or ``BAD`` block, or ``None``."""
    previous = None
    for block, label in labelled_blocks:
        yield previous
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            previous = block, label


def _is_main_text(
    current: _Judged, before: _Judged | None, after: _Judged | None
) -> bool:
    """Return whether a block is main text, given its nearest classified neighbours (second pass).

    The boundary of a semantic region counts as ``GOOD``, and a page boundary as ``BAD``. Between a
    ``GOOD`` and a ``BAD`` neighbour, a block is kept if it is ``LIKELY``, is inside the article, is
    a heading above the ``GOOD`` neighbour or shares that neighbour's parent element.
    """
    block, label = current
    if label in (BlockLabel.GOOD, BlockLabel.BAD):
        return label == BlockLabel.GOOD
    context = block.context
    good_neighbours = [
        neighbour
        for neighbour in (before, after)
        if neighbour and neighbour[1] == BlockLabel.GOOD
    ]
    if context.region > Region.PAGE:
        return (
            label == BlockLabel.LIKELY
            or bool(good_neighbours)
            or None in (before, after)
        )
    if len(good_neighbours) != 1:
        return bool(good_neighbours)
    return (
        label == BlockLabel.LIKELY
        or (context.heading and good_neighbours[0] is after)
        or context.container == good_neighbours[0][0].context.container
    )
