"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share a tag path from the root, and that path holds long, punctuated text,
while menu and teaser paths hold short fragments. Each path has four features: its character and
punctuation counts, in total and per block. These are smoothed over the path tree, so that headings,
lists and quotations are boosted by neighboring paragraphs, and then combined into one score. Blocks
on paths that score close to the page's maximum are selected as content.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.html_blocks import Block, Element, parse_blocks
from martwright.llm.texts import annotate, text_or_empty

# Layout elements. During smoothing, features decay only when they cross one of these.
LAYOUT_TAGS = frozenset("article center div form main section td".split())
INTO_LAYOUT = 0.65
OUT_OF_LAYOUT = 0.25
WITHIN_ARTICLE = 0.8

# Paths inside an <article> are weighted by this factor. Paths that are mostly links are excluded.
ARTICLE_WEIGHT = 3.0
MAX_LINK_DENSITY = 0.6

# Include a headline up to this many blocks before the content, wherever it is in the tree.
MAX_HEADLINE_DISTANCE = 3

PUNCTUATION = re.compile("[.,;:!?…،؛؟।。、，；：！？]")


@dataclass(eq=False)
class _TagPath:
    parent: "_TagPath | None"
    last: Element
    is_furniture: bool = False
    n_blocks: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_marks: int = 0

    @property
    def can_be_content(self) -> bool:
        is_link_list = (
            self.link_chars > MAX_LINK_DENSITY * self.n_chars and self.last.tag != "h1"
        )
        return self.n_blocks > 0 and not self.is_furniture and not is_link_list

    def figures(self) -> list[float]:
        if not self.can_be_content:
            return [0.0] * 4
        weight = ARTICLE_WEIGHT if self.last.in_article else 1.0
        chars = weight * (self.n_chars - self.link_chars + 1)
        punct = weight * (self.n_marks + 1)
        return [chars, punct, chars / self.n_blocks, punct / self.n_blocks]

    def passes(self, layout_decay: float) -> float:
        """Return the decay factor for features propagated between this path and its parent."""
        if self.last.tag not in LAYOUT_TAGS:
            return 1.0
        return WITHIN_ARTICLE if self.parent.last.in_article else layout_decay


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the main text from `html`, returning the `keep` columns, `text` and `n_chars`.

    A path is content if it scores at least `threshold` times the page's top score. Character
    references are decoded, whitespace is collapsed, and blocks are space-joined in document order.

    Null, empty and boilerplate-only pages yield an empty string. Each page is processed
    independently, with no length or depth limit. Duplicate rows are preserved, tied paths are all
    included, and empty input yields no rows. Columns not in `keep` are dropped.
    """

    def extract_batch(htmls: pa.Array) -> list[list]:
        texts = [extract_page_text(html, threshold) for html in htmls.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return annotate(
        pages,
        [text_or_empty("html")],
        extract_batch,
        "text string, n_chars bigint",
        keep,
    )


def extract_page_text(html: str, threshold: float = 0.6) -> str:
    """Return the content blocks of a single page, joined with spaces."""
    elements, blocks = parse_blocks(html)
    path_by_element = _build_tag_paths(elements)
    for block in blocks:
        path = path_by_element[block.element]
        path.n_blocks += 1
        path.n_chars += len(block.text)
        path.link_chars += block.link_chars
        path.n_marks += len(PUNCTUATION.findall(block.text))

    smoothed = _smooth_path_scores(list(dict.fromkeys(path_by_element.values())))
    scores = {
        p: prod(features) ** 0.25
        for p, features in smoothed.items()
        if p.can_be_content
    }
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {path for path, score in scores.items() if score >= min_score}
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if path_by_element[block.element] in content_paths
    ]
    if not content_indices:
        return ""
    preceding = blocks[
        max(0, content_indices[0] - MAX_HEADLINE_DISTANCE) : content_indices[0]
    ]
    headline = [
        b for b in preceding if _is_headline(b) and path_by_element[b.element] in scores
    ][-1:]
    body = [blocks[i] for i in content_indices]
    return " ".join(
        b.text for b in (body if any(map(_is_headline, body)) else headline + body)
    )


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1"


def _build_tag_paths(elements: list[Element]) -> dict[Element, _TagPath]:
    """Map elements to tag paths, keying layout elements by name, or by position in unnamed markup."""
    root = elements[0]
    path_by_element = {root: _TagPath(None, root)}
    paths: dict[tuple, _TagPath] = {}
    unnamed = {root}
    for position, element in enumerate(elements[1:]):
        if element.parent in unnamed and not element.name and not element.in_article:
            unnamed.add(element)
        label = None
        if element.tag in LAYOUT_TAGS:
            label = (
                position
                if element in unnamed and element.n_blocks > 1
                else element.name
            )
        # A form or "sidebar-left" div wrapping the headline and most of the text isn't boilerplate.
        is_page_wrapper = element.has_headline and element.n_blocks > 1
        is_page_wrapper &= 2 * element.n_chars > root.n_chars
        parent = path_by_element[element.parent]
        is_boilerplate = parent.is_furniture or (
            element.is_furniture and not is_page_wrapper
        )
        path_key = (parent, element.tag, label, is_boilerplate)
        if path_key not in paths:
            paths[path_key] = _TagPath(parent, element, is_boilerplate)
        path_by_element[element] = paths[path_key]
    return path_by_element


def _smooth_path_scores(paths: list[_TagPath]) -> dict[_TagPath, list[float]]:
    """Propagate each feature's maximum through the path tree, applying decay along each edge."""
    features = {path: path.figures() for path in paths}

    def propagate(source: _TagPath, target: _TagPath, decay: float) -> None:
        features[target] = [
            max(a, decay * b) for a, b in zip(features[target], features[source])
        ]

    for path in reversed(paths[1:]):
        # Treat sibling containers that each hold one block as paragraphs rather than layout.
        is_paragraph = path.n_blocks > 1 and path.last.n_blocks == 1
        propagate(
            path, path.parent, 1.0 if is_paragraph else path.passes(OUT_OF_LAYOUT)
        )
    for path in paths[1:]:
        propagate(path.parent, path, path.passes(INTO_LAYOUT))
    return features
