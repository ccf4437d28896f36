"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

An article's text blocks share a few tag paths that are rich in text and punctuation. For each page:

1. Compute four features per path: text length and punctuation count, both in total and per block.
2. Smooth each feature over the path tree, so headings and lists are boosted by adjacent
   paragraphs while little propagates between containers.
3. Combine the features into a score using their geometric mean.
4. Classify paths that reach a fraction of the top score as content, unless they are mostly links.

Paths that the markup identifies as boilerplate are excluded. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from blotter.llm.frames import map_text_batches, with_struct_fields
from blotter.llm.tag_paths import PROSE_TAGS, TagPath, read_blocks

DEFAULT_THRESHOLD = 0.4
_MAX_LINK_DENSITY = 2 / 3
_WEIGHT_OUTSIDE_ARTICLE = 0.1
# Decay factors applied when a feature propagates along one edge of the path tree.
_WITHIN_PROSE = 0.95
_INTO_CONTAINER = 0.6
_ACROSS_LAYOUT = 0.3

Features = tuple[float, ...]


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD, html_col: str = "html"
) -> DataFrame:
    """Add ``text`` (space-joined content blocks in page order) and ``n_chars`` (its length in code points).

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed leniently, and
    pages are never truncated. Null, empty or boilerplate-only HTML yields empty text. Paths with tied scores
    are all kept. Rows are processed independently, so duplicates are preserved and empty input yields empty
    output. Other columns pass through, including nulls, unless an added column has the same name.
    """

    def extract_batch(htmls: pa.StringArray) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = map_text_batches(extract_batch, col(html_col), pa.string())
    return with_struct_fields(
        pages, struct(text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    )


def extract_page_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the text of the blocks whose paths score at least ``threshold`` times the page's top score."""
    paths, blocks = read_blocks(html)
    paths = _remove_boilerplate(paths)
    article_paths = _find_paths_under(paths, "article")
    smoothed = _smooth_features(
        _compute_features(paths, article_paths | _find_paths_under(paths, "main")),
        article_paths,
    )
    scores = {
        path: math.prod(features) ** (1 / len(features))
        for path, features in smoothed.items()
    }
    cutoff = threshold * max(scores.values())
    content_paths = {
        path
        for path, score in scores.items()
        if score > 0 and _is_content(path, score, cutoff)
    }
    return " ".join(text for path, text in blocks if path in content_paths)


def _remove_boilerplate(paths: list[TagPath]) -> list[TagPath]:
    """Filter out boilerplate paths and their descendants.

    Name matching gives false positives on the article itself ("has-comments") and on page-level wrappers
    ("with-sidebar"), so both are exempt. A wrapper is a path containing a landmark and most of the text.
    """
    single_article = next(
        (path for path in paths if path.tag == "article" and path.n_elements == 1), None
    )
    landmarks = {
        path for path in paths if path.tag in ("main", "h1") or path is single_article
    }
    landmark_containers = set(landmarks)
    subtree_chars = Counter()
    for path in reversed(paths):
        subtree_chars[path] += path.n_chars
        subtree_chars[path.parent] += subtree_chars[path]
        if path in landmark_containers:
            landmark_containers.add(path.parent)

    retained_paths = {paths[0]}
    for path in paths[1:]:
        is_wrapper = (
            path in landmark_containers
            and 2 * subtree_chars[path] > subtree_chars[paths[0]]
        )
        if path.parent in retained_paths and (
            not path.is_furniture or is_wrapper or path in landmarks
        ):
            retained_paths.add(path)
    return [path for path in paths if path in retained_paths]


def _find_paths_under(paths: list[TagPath], tag: str) -> set[TagPath]:
    """Return the paths ending in ``tag`` and their descendants."""
    matching_paths: set[TagPath] = set()
    for path in paths:
        if path.tag == tag or path.parent in matching_paths:
            matching_paths.add(path)
    return matching_paths


def _compute_features(
    paths: list[TagPath], semantic_paths: set[TagPath]
) -> dict[TagPath, Features]:
    """Compute each path's features. If ``semantic_paths`` contain any text, down-weight all other paths."""
    other_weight = (
        _WEIGHT_OUTSIDE_ARTICLE if any(path.n_chars for path in semantic_paths) else 1.0
    )
    features = dict.fromkeys(paths, (0.0,) * 4)
    for path in paths:
        if path.n_chars and path.n_blocks:
            weight = 1.0 if path in semantic_paths else other_weight
            length = weight * path.n_chars
            punctuation = weight * (path.n_punctuation + 1)
            features[path] = (
                length,
                length / path.n_blocks,
                punctuation,
                punctuation / path.n_blocks,
            )
    return features


def _smooth_features(
    features: dict[TagPath, Features], article_paths: set[TagPath]
) -> dict[TagPath, Features]:
    """Propagate decayed features in one bottom-up and one top-down pass, keeping the maximum at each path."""
    smoothed = dict(features)
    edges = [
        (path, *_get_propagation_weights(path, article_paths))
        for path in features
        if path.parent
    ]

    def propagate(source: TagPath, target: TagPath, weight: float) -> None:
        smoothed[target] = tuple(
            max(dst, weight * src)
            for dst, src in zip(smoothed[target], smoothed[source])
        )

    for path, up_weight, _ in reversed(edges):
        propagate(path, path.parent, up_weight)
    for path, _, down_weight in edges:
        propagate(path.parent, path, down_weight)
    return smoothed


def _get_propagation_weights(
    path: TagPath, article_paths: set[TagPath]
) -> tuple[float, float]:
    """Return the upward and downward weights of the edge between ``path`` and its parent."""
    is_paragraph_div = path.tag == "div" and path.n_blocks >= path.n_elements > 1
    if path.tag in PROSE_TAGS or is_paragraph_div or path.parent in article_paths:
        return _WITHIN_PROSE, _WITHIN_PROSE
    if path.parent.parent is None:
        return _ACROSS_LAYOUT, _ACROSS_LAYOUT
    return _INTO_CONTAINER if path.tag == "section" else _ACROSS_LAYOUT, _INTO_CONTAINER


def _is_content(path: TagPath, score: float, cutoff: float) -> bool:
    if (
        path.tag == "h1"
    ):  # A headline may be a link, and is often one container above the article body.
        return score >= cutoff / 2
    return score >= cutoff and path.n_link_chars <= _MAX_LINK_DENSITY * (
        path.n_chars + path.n_link_chars
    )
