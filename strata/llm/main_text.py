"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node's
density is its characters per tag, penalized by its link ratio. The core content node is the one
with the largest sum of child densities. The minimum density on the path from the body to that node
is the threshold other nodes must meet to contribute their own densest subtree.

Three refinements use the page's semantic markup. Blocks labelled as boilerplate are weighted as
links and never output. The search is limited to the *story* container: the nearest ``article``,
``main`` or block with a headline. Within an ``article``, low-density blocks are dropped only if
they are link lists. Headings are too short to be dense, so they are kept if the text that follows
them is kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import sanitize_text
from strata.llm.html_tree import HEADING_TAGS, Node, parse_blocks

# Prevents a logarithm base of 1 in the density formula on pages without links.
_MIN_LINK_RATIO = 0.02


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from ``html``, one line per block in document order.

    Character references are decoded, whitespace within a block is collapsed, and a line break
    starts a new block. Null or empty HTML and pages without an article produce empty text. Pages
    are parsed in full regardless of length, depth or malformed markup, and density ties go to the
    first subtree. Rows are processed independently without a shuffle, so duplicates and nulls in
    other columns are preserved and empty input produces empty output. An existing ``text`` column
    is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py()) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract_text(sanitize_text("html")))


@dataclass(eq=False, repr=False)
class Subtree:
    """Aggregated statistics for a node and its descendants.

    ``prose`` and ``anchors`` count non-link and link characters, excluding boilerplate.
    """

    node: Node
    parent: Subtree | None
    boilerplate: bool
    chars: int
    tags: int
    link_chars: int
    links: int
    prose: int
    anchors: int
    is_story: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    densest: Subtree | None = None

    @property
    def lists_links(self) -> bool:
        """Whether this container consists mostly of links, regardless of how it is labelled."""
        return (
            self.node.tag not in ("", "p")
            and self.links > 1
            and self.anchors > 2 * self.prose
        )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted up for text with few links and down for many."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = chars / max(chars - link_chars, 1) * link_chars
    base = math.log(link_weight + page_link_ratio * chars + math.e)
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    trees = _build_subtrees(parse_blocks(html))
    _compute_densities(trees)
    body = trees[0]
    eligible = _collect_subtrees(trees, {body}, lambda tree: not tree.boilerplate)
    readable = [tree for tree in eligible if tree.densest]
    if not readable:
        return ""
    candidates = (
        [tree for tree in readable if tree.node.tag == "article" and tree.is_story]
        or [tree for tree in readable if tree.node.tag == "main"]
        or [body]
    )
    path = [
        max(
            (tree.densest for tree in candidates),
            key=lambda subtree: subtree.density_sum,
        )
    ]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(tree.density for tree in path)

    articles = [tree for tree in path if tree.node.tag == "article"][:1]
    story_containers = [
        tree for tree in path if tree.is_story and tree.node.tag != "h1"
    ]
    story_root = [*articles, *story_containers, body][0]
    dense_trees = _collect_subtrees(
        eligible, {story_root}, lambda tree: tree.density >= threshold
    )
    story_trees = set(_collect_subtrees(eligible, {story_root}, bool))
    headlines = [tree for tree in story_trees if tree.node.tag == "h1"]
    content_roots = {*(tree.densest for tree in dense_trees), *headlines, *articles}
    selected = _collect_subtrees(
        eligible,
        content_roots,
        lambda tree: tree.density >= threshold or not tree.lists_links,
    )
    text_runs = [tree for tree in trees if tree.node.text]
    return "\n".join(
        run.node.text
        for run in _include_headings(text_runs, set(selected), story_trees)
    )


def _include_headings(
    text_runs: list[Subtree], selected: set, story_trees: set
) -> list[Subtree]:
    """Return the selected text runs plus any story headings that immediately precede them."""
    for next_run, run in pairwise(reversed(text_runs)):
        if (
            next_run in selected
            and run in story_trees
            and run.parent.node.tag in HEADING_TAGS
        ):
            selected.add(run)
    return [run for run in text_runs if run in selected]


def _collect_subtrees(
    trees: list[Subtree], roots: set, predicate: Callable[[Subtree], bool]
) -> list[Subtree]:
    """Return the roots and all descendants reachable through nodes that satisfy ``predicate``."""
    reachable = {}
    for tree in trees:
        if tree in roots or (tree.parent in reachable and predicate(tree)):
            reachable[tree] = None
    return list(reachable)


def _build_subtrees(nodes: list[Node]) -> list[Subtree]:
    """Build a ``Subtree`` for each node, aggregating counts bottom-up."""
    trees = {}
    for node in nodes:
        chars = len(node.text)
        link_chars = node.link_chars
        counts = (
            chars,
            node.tags,
            link_chars,
            node.links,
            chars - link_chars,
            link_chars,
        )
        trees[node] = Subtree(
            node, trees.get(node.parent), node.labelled_boilerplate, *counts
        )
    page_prose_chars = sum(tree.prose for tree in trees.values())
    for node in reversed(nodes[1:]):
        tree, parent = trees[node], trees[node.parent]
        tree.is_story |= node.tag in ("h1", "main") and tree.chars > 0
        # Content wrappers, such as a "with-sidebar" block or a page-wide form, are not boilerplate.
        if tree.is_story and 2 * tree.prose > page_prose_chars and node.tag != "header":
            tree.boilerplate = False
        if tree.boilerplate:
            tree.link_chars, tree.links = tree.chars, tree.tags
        else:
            parent.prose += tree.prose
            parent.anchors += tree.anchors
            parent.is_story |= tree.is_story
        parent.chars += tree.chars
        parent.link_chars += tree.link_chars
        parent.links += tree.links
        parent.tags += tree.tags + bool(node.tag)
    return list(trees.values())


def _compute_densities(trees: list[Subtree]) -> None:
    """Set each subtree's density and record its node with the largest sum of child densities."""
    link_ratio = max(trees[0].link_chars / max(trees[0].chars, 1), _MIN_LINK_RATIO)
    for tree in reversed(trees):
        if tree.boilerplate:
            continue
        tree.density = composite_density(
            tree.chars, tree.tags, tree.link_chars, tree.links, link_ratio
        )
        if tree.prose and not tree.lists_links:
            tree.densest = _pick_denser(tree, tree.densest)
        if tree.parent:
            tree.parent.density_sum += tree.density
            tree.parent.densest = _pick_denser(tree.densest, tree.parent.densest)


def _pick_denser(first: Subtree | None, second: Subtree | None) -> Subtree | None:
    if first and second and second.density_sum > first.density_sum:
        return second
    return first or second
