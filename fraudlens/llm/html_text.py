"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass labels each block independently by link density, length and stop-word density. The
second resolves ambiguous blocks using their nearest good or bad neighbours. If the markup identifies
an article, blocks outside it are dropped and its boundaries count as good neighbours, which
preserves its title, lists and one-line paragraphs.
"""

import string
from collections import Counter
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudlens.llm.corpus import spread, utf8_bytes_or_empty
from fraudlens.llm.execution import map_batches
from fraudlens.llm.html_blocks import Block, ContentSignal, parse_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i if in is it its not of on or "
    "she that the their there they this to was we were which will with would you "
    "als am auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht "
    "sich sie sind und von war wie wird zu zum "
    "à au aux avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui se sont "
    "sur un une "
    "al como con del el las lo los más no para pero por su sus una y".split()
)


class BlockLabel(Enum):
    """A block's first-pass label. Only ``GOOD`` and ``BAD`` are final."""

    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


_PROSE_LABELS = (BlockLabel.GOOD, BlockLabel.NEAR_GOOD)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.2
    max_article_link_density: float = 0.6
    short_below: int = 70
    long_from: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: Set[str] = STOP_WORDS

    def label(self, block: Block) -> BlockLabel:
        """Classify a block independently of its neighbours."""
        if block.furniture:
            return BlockLabel.BAD
        if block.link_density > (
            self.max_article_link_density if block.mark else self.max_link_density
        ):
            return BlockLabel.BAD
        if len(block.text) < self.short_below:
            return BlockLabel.SHORT
        density = self._stop_word_density(block.text)
        if density >= self.many_stop_words and len(block.text) >= self.long_from:
            return BlockLabel.GOOD
        # Tables, code and other languages lack stop words but still count as content inside an article.
        return (
            BlockLabel.NEAR_GOOD
            if density >= self.some_stop_words or block.mark
            else BlockLabel.BAD
        )

    def _stop_word_density(self, text: str) -> float:
        words = (
            text.lower()
            .encode()
            .translate(None, string.punctuation.encode())
            .decode()
            .split()
        )
        return sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)


def _find_nearest_labels(
    labels: Sequence[BlockLabel], ignored: Set[BlockLabel], boundary_label: BlockLabel
) -> Iterable[tuple[BlockLabel, BlockLabel]]:
    """Return each block's nearest preceding and following labels, skipping those in ``ignored``."""

    def find_preceding(sequence: Sequence[BlockLabel]) -> list[BlockLabel]:
        return list(
            accumulate(
                sequence,
                lambda prev, label: prev if label in ignored else label,
                initial=boundary_label,
            )
        )[:-1]

    return zip(find_preceding(labels), find_preceding(labels[::-1])[::-1])


def classify_by_context(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel = BlockLabel.BAD
) -> list[bool]:
    """Return a mask of the blocks to keep, padding both ends with ``boundary_label`` for context.

    A near-good block needs one good neighbour. A short block needs two, or one plus a near-good
    block on the other side.
    """
    decided_neighbours = _find_nearest_labels(
        labels, {BlockLabel.SHORT, BlockLabel.NEAR_GOOD}, boundary_label
    )
    non_short_neighbours = _find_nearest_labels(
        labels, {BlockLabel.SHORT}, boundary_label
    )
    return [
        label is BlockLabel.GOOD
        or BlockLabel.GOOD in decided
        and (
            label is BlockLabel.NEAR_GOOD
            or label is BlockLabel.SHORT
            and BlockLabel.BAD not in non_short
        )
        for label, decided, non_short in zip(
            labels, decided_neighbours, non_short_neighbours
        )
    ]


def _unflag_content_wrapper(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Unflag a content wrapper misclassified as boilerplate, such as a "sidebar-right" layout or an unclosed menu.

    The wrapper must contain an ``h1`` marked as content and more prose than all non-boilerplate blocks combined.
    """
    title_boilerplate_ids = [
        block.furniture for block in blocks if block.tag == "h1" and block.mark
    ]
    if not title_boilerplate_ids or 0 in title_boilerplate_ids:
        return blocks
    prose_chars = Counter()
    for block in blocks:
        if rules.label(block._replace(furniture=0)) in _PROSE_LABELS:
            prose_chars[block.furniture] += len(block.text)
    wrapper_id = max([0, *title_boilerplate_ids], key=prose_chars.__getitem__)
    return [
        block._replace(furniture=0) if block.furniture == wrapper_id else block
        for block in blocks
    ]


def _find_article_indices(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[int]:
    """Return the block indices for the strongest content signal that covers more than a teaser, or an empty list."""
    for signal in (
        ContentSignal.ARTICLE,
        ContentSignal.MAIN,
        ContentSignal.NAMED_AS_CONTENT,
    ):
        article_indices = [
            i
            for i, block in enumerate(blocks)
            if block.mark >= signal and labels[i] is not BlockLabel.BAD
        ]
        other_prose = [
            block
            for block, label in zip(blocks, labels)
            if block.mark < signal and label in _PROSE_LABELS
        ]
        has_title = any(blocks[i].tag == "h1" for i in article_indices)
        has_most_text = sum(len(blocks[i].text) for i in article_indices) > sum(
            len(block.text) for block in other_prose
        )
        if has_title and (
            has_most_text or signal is not ContentSignal.NAMED_AS_CONTENT
        ):
            return article_indices
        if has_most_text:
            title_indices = [
                i
                for i in range(article_indices[0])
                if blocks[i].tag == "h1" and labels[i] is not BlockLabel.BAD
            ]
            return title_indices[-1:] + article_indices
    return []


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's main text in document order, one block per line."""
    blocks = _unflag_content_wrapper(parse_blocks(html), rules)
    labels, boundary_label = [rules.label(block) for block in blocks], BlockLabel.BAD
    if article_indices := _find_article_indices(blocks, labels):
        blocks, labels, boundary_label = (
            [blocks[i] for i in article_indices],
            [labels[i] for i in article_indices],
            BlockLabel.GOOD,
        )
    elif BlockLabel.GOOD not in labels:
        # A page of short paragraphs has no good blocks, so fall back to the near-good ones.
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEAR_GOOD else label
            for label in labels
        ]
    # Promote short headings based on the text they introduce, regardless of what precedes them.
    for i, (_, next_label) in enumerate(
        _find_nearest_labels(labels, {BlockLabel.SHORT}, boundary_label)
    ):
        if (
            blocks[i].is_heading
            and labels[i] is BlockLabel.SHORT
            and next_label is not BlockLabel.BAD
        ):
            labels[i] = BlockLabel.NEAR_GOOD
    return "\n".join(
        block.text
        for block, keep in zip(blocks, classify_by_context(labels, boundary_label))
        if keep
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML, or a page with no main text, yields an empty string.
    Null ids and URLs are passed through. Duplicate rows are processed independently, so no
    tie-breaking is needed. Other columns are ignored, and empty input yields an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [
            extract_page_text(html.decode(errors="replace"), rules)
            for html in batch["html"].to_pylist()
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        utf8_bytes_or_empty("html").alias("html"),
    )
    return map_batches(
        spread(html_df, "page_id"),
        extract_batch,
        "page_id long, url string, text string",
        "html",
    )
