"""Extract the main content of a page by scoring its tag paths.

The method follows Wu et al., "Web News Extraction via Path Ratios" (2013). An article's blocks share
a few paths with high text and punctuation counts, both in total and per block. Scoring paths instead
of blocks keeps a one-word paragraph among long ones, and drops a long teaser among links.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.common.documents import sanitize_text
from tallyhouse.llm.common.tasks import map_column
from tallyhouse.llm.extraction.blocks import HEADINGS, Block, Path, extract_text_blocks

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

# A path with more than this fraction of its text inside links is treated as a link list.
_MAX_LINK_DENSITY = 0.7

# Applied once to text outside a marked-up article, and once more to text outside the title container.
_OUTSIDE_TITLE_WEIGHT = 0.35

# The fraction of a region's score that its direct child regions inherit.
_INHERITANCE_WEIGHT = 0.5

DEFAULT_THRESHOLD = 0.3


class _PathKey(NamedTuple):
    """A tag path and whether it is in the title container, since teasers often share the article's path."""

    path: Path
    under_title: bool

    @classmethod
    def of(cls, block: Block) -> _PathKey:
        return cls(block.path, block.under_title)

    @property
    def region(self) -> _PathKey:
        return _PathKey(self.path.region, self.under_title)


@dataclass
class _PathStats:
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0

    @property
    def is_link_list(self) -> bool:
        return self.link_length > _MAX_LINK_DENSITY * self.length

    def fused(self) -> float:
        """Return the geometric mean of non-link text length and punctuation count, in total and per block."""
        totals = (self.length - self.link_length, self.punctuation + 1)
        return math.prod(total * total / self.blocks for total in totals) ** 0.25


def _aggregate_by_path(blocks: Iterable[Block]) -> dict[_PathKey, _PathStats]:
    stats_by_path: dict[_PathKey, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        stats = stats_by_path[_PathKey.of(block)]
        stats.blocks += 1
        stats.length += len(block.text)
        stats.link_length += block.link_length
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
    return stats_by_path


def _smooth_scores(
    stats_by_path: Mapping[_PathKey, _PathStats],
) -> dict[_PathKey, float]:
    """Pool path scores by region, so headings, lists and quotes score the same as the surrounding prose."""
    region_scores: dict[_PathKey, float] = defaultdict(float)
    for key, stats in stats_by_path.items():
        region_scores[key.region] += stats.fused() * _OUTSIDE_TITLE_WEIGHT ** (
            2 - key.path.in_article - key.under_title
        )

    def score_region(region: _PathKey) -> float:
        parent_region = region.path.parent.region if region.path.parent else None
        # Don't inherit from the document root, since it contains everything.
        parent_score = (
            region_scores.get(region._replace(path=parent_region), 0)
            if parent_region and parent_region.parent
            else 0
        )
        return region_scores[region] + _INHERITANCE_WEIGHT * parent_score

    return {key: score_region(key.region) for key in stats_by_path}


def extract_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the best, plus their headings."""
    blocks = extract_text_blocks(html)
    stats_by_path = _aggregate_by_path(blocks)
    scores = _smooth_scores(stats_by_path)
    min_score = threshold * max(scores.values(), default=0)
    selected_texts, precedes_content = [], False
    for block in reversed(blocks):
        key = _PathKey.of(block)
        is_heading = block.path.tag in HEADINGS
        if is_heading:
            keep = scores[key] >= min_score or precedes_content
        else:
            keep = scores[key] >= min_score and not stats_by_path[key].is_link_list
        precedes_content = keep and not is_heading
        if keep:
            selected_texts.append(block.text)
    return "\n\n".join(reversed(selected_texts))


def main_text(html: ColumnOrName, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Extract the article text of an HTML page, removing menus, notices, ads, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. A page that is null, empty or has no content yields an empty
    string. Each row is processed independently of all other rows and columns.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(page, threshold) for page in pages.to_pylist()], pa.string()
        )

    return map_column(sanitize_text(html), extract_batch, "string")
