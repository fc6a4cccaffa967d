"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path from the root, and that path has more text and
punctuation per node than those of menus and notices. Pages are processed independently, so
extraction is a single pass with no shuffle and is unaffected by skew in pages per host.
"""

from __future__ import annotations

import math
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillworks.llm.html_blocks import Block, TagPath, parse_page

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Decay factors for propagating a score to the parent and to a child, respectively.
_OUTWARD, _INWARD = 0.15, 0.9
# A block scores at least this fraction of the lower of the peak scores before and after it.
_BETWEEN = 0.5
# Weights for paths outside the marked-up article and inside suspected boilerplate, respectively.
_OUTSIDE_TRUST, _SUSPECT_TRUST = 0.01, 0.01


def _fused_scores(paths: list[TagPath], blocks: list[Block]) -> list[float]:
    """Score paths by the geometric mean of total and per-node text length and punctuation count."""
    path_stats = [[0, 0, 0] for _ in paths]
    for block in blocks:
        non_link_ratio = 1 - block.link_share
        stats = path_stats[block.path]
        stats[0] += 1
        stats[1] += non_link_ratio * len(block.text)
        stats[2] += non_link_ratio * len(_PUNCTUATION.findall(block.text))
    return [
        (
            (length * length / nodes * (1 + n_punct) * (1 + n_punct / nodes)) ** 0.25
            if nodes
            else 0.0
        )
        for nodes, length, n_punct in path_stats
    ]


def _markup_weights(paths: list[TagPath], blocks: list[Block]) -> list[float]:
    """Weight each path by its markup, from 0 (definite boilerplate) to 1 (no penalty)."""
    has_article = any(path.in_article and not path.suspects for path in paths)
    text_paths = [paths[block.path] for block in blocks]
    max_level = max(
        (path.in_article for path in text_paths if not path.suspects), default=0
    )
    suspect_weight = 0.0 if has_article else _SUSPECT_TRUST
    return [
        suspect_weight**path.suspects
        * (1.0 if path.in_article >= max_level else _OUTSIDE_TRUST)
        for path in paths
    ]


def _smooth_path_scores(paths: list[TagPath], scores: list[float]) -> list[float]:
    """Propagate scores through the tag path tree, decaying with distance.

    Sibling paths boost each other first, since an article may span several. Headings and lists have
    little text of their own, so they then inherit the score of neighbouring paragraphs.
    """
    sibling_scores = [[] for _ in paths]
    for path, score in zip(paths, scores):
        sibling_scores[path.parent].append(score)
    boosts = [
        math.hypot(*group) / max(group) if any(group) else 1.0
        for group in sibling_scores
    ]
    smoothed = [score * boosts[path.parent] for path, score in zip(paths, scores)]
    for path_id in range(len(paths) - 1, 0, -1):
        path = paths[path_id]
        skip_decay = (
            path.is_paragraph or paths[path.parent].in_article == TagPath.ARTICLE
        )
        propagated = smoothed[path_id] * (1.0 if skip_decay else _OUTWARD)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path_id in range(1, len(paths)):
        smoothed[path_id] = max(
            smoothed[path_id], _INWARD * smoothed[paths[path_id].parent]
        )
    return smoothed


def _smooth_block_scores(scores: list[float], is_heading: list[bool]) -> list[float]:
    """Smooth block scores in page order: raise dips, and raise headings to the next block's score."""
    left_max = accumulate(scores, max)
    right_max = list(accumulate(reversed(scores), max))[::-1]
    smoothed = [
        max(score, _BETWEEN * min(peaks))
        for score, *peaks in zip(scores, left_max, right_max)
    ]
    for i in range(len(smoothed) - 2, -1, -1):
        if is_heading[i]:
            smoothed[i] = max(smoothed[i : i + 2])
    return smoothed


def _find_link_heavy_paths(blocks: list[Block], max_link_density: float) -> set[int]:
    """Return the ids of the paths whose link density exceeds `max_link_density`."""
    excess_by_path: dict[int, float] = {}
    for block in blocks:
        block_excess = (block.link_share - max_link_density) * len(block.text)
        excess_by_path[block.path] = excess_by_path.get(block.path, 0.0) + block_excess
    return {path_id for path_id, excess in excess_by_path.items() if excess > 0}


def main_text(html: str, threshold: float = 0.3, max_link_density: float = 0.6) -> str:
    """Return the text of the blocks that score at least `threshold` times the best path score."""
    paths, blocks = parse_page(html)
    link_heavy_paths = _find_link_heavy_paths(blocks, max_link_density)
    blocks = [block for block in blocks if block.path not in link_heavy_paths]
    weights = _markup_weights(paths, blocks)
    max_weight = max((weights[block.path] for block in blocks), default=0.0)
    if not max_weight:
        return ""
    weights = [min(weight / max_weight, 1.0) for weight in weights]
    weighted = [
        score * weight for score, weight in zip(_fused_scores(paths, blocks), weights)
    ]
    path_scores = _smooth_path_scores(paths, weighted)
    cutoff = threshold * max(path_scores)
    blocks = [block for block in blocks if weights[block.path] >= threshold]
    is_heading = [paths[block.path].is_heading for block in blocks]
    scores = _smooth_block_scores(
        [path_scores[block.path] for block in blocks], is_heading
    )
    return "\n".join(
        block.text for block, score in zip(blocks, scores) if score >= cutoff
    )


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add `output_col` with the main text of each full page, one line per block in page order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string, and malformed HTML is parsed on a best-effort
    basis. All rows are kept, including duplicates, and empty input returns no rows. Other columns
    are preserved, but an existing `output_col` is overwritten.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "", threshold) for page in batch), pa.string()
        )

    return pages.withColumn(output_col, extract(make_valid_utf8(html_col)))
