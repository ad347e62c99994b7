"""Extract numeric features for DOM nodes, and decode node scores into a selection that is consistent with the tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadledger.llm.arrays import lengths_to_offsets
from loadledger.llm.dom import GROUPS, HINTS, Nodes


def page_indices(nodes: Nodes) -> np.ndarray:
    """Return the page index of each node."""
    return np.cumsum(nodes.parent < 0) - 1


def is_in_groups(nodes: Nodes, *groups: str) -> np.ndarray:
    """Return a mask of the nodes in any of the given element groups."""
    return np.isin(nodes.group, [GROUPS.index(group) for group in groups])


def has_boilerplate_marker(nodes: Nodes) -> np.ndarray:
    """Return a mask of the nodes whose tag or attributes suggest boilerplate."""
    return is_in_groups(nodes, "header", "furniture", "form", "control") | (
        nodes.hints > 1
    )


def _has_hint(nodes: Nodes, hint: str) -> np.ndarray:
    return nodes.hints >> HINTS.index(hint) & 1 > 0


def below(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's subtree."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def count_flagged_ancestors(nodes: Nodes, flags: np.ndarray) -> np.ndarray:
    """Count each node's flagged ancestors, including the node itself."""
    return np.cumsum(
        flags - np.bincount(nodes.end[flags], minlength=len(flags) + 1)[:-1]
    )


def _nearest_flagged_ancestor(nodes: Nodes, flags: np.ndarray) -> np.ndarray:
    """Return each node's nearest flagged ancestor, including the node itself, or the root if there is none."""
    ancestor = np.where(flags | (nodes.parent < 0), np.arange(len(flags)), nodes.parent)
    while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
        ancestor = next_ancestor
    return ancestor


def node_features(nodes: Nodes) -> np.ndarray:
    """Build one feature row per node from its tag and attribute tokens, text density, depth, siblings and ancestors."""
    num_nodes = len(nodes.parent)
    page = page_indices(nodes)
    roots = np.flatnonzero(nodes.parent < 0)
    node_idx, root = np.arange(num_nodes), roots[page]
    parent = np.where(nodes.parent < 0, node_idx, nodes.parent)
    texts = pc.utf8_trim_whitespace(pa.array(nodes.texts, pa.large_string()))
    node_chars = pc.utf8_length(texts).to_numpy()
    node_nonlink = np.maximum(node_chars - nodes.link_chars, 0)
    chars = below(nodes, node_chars)
    nonlink_chars = below(nodes, node_nonlink)
    blocks = below(nodes, node_chars > 0)
    link_density = 1 - nonlink_chars / np.maximum(chars, 1)
    text_share = nonlink_chars / np.maximum(nonlink_chars[root], 1)

    # An element containing the headline and the text after it is a page wrapper, regardless of its tag or attributes.
    is_headline = is_in_groups(nodes, "title") & (link_density < 0.5)
    paragraphs = below(nodes, is_in_groups(nodes, "paragraph"))
    headlines = below(nodes, is_headline)
    is_wrapper = (
        (below(nodes, is_in_groups(nodes, "main")) > 0)
        | (text_share == 1)
        | ((headlines > 0) & (blocks > 2) & (text_share > 0.3))
    )
    is_boilerplate = has_boilerplate_marker(nodes) & ~is_wrapper
    boilerplate_depth = count_flagged_ancestors(nodes, is_boilerplate)
    boilerplate_ancestor = _nearest_flagged_ancestor(nodes, is_boilerplate)
    content_chars = below(nodes, node_nonlink * (boilerplate_depth == 0))
    has_content_hint = (nodes.hints == 1) | is_in_groups(nodes, "article", "main")

    in_header = (
        count_flagged_ancestors(
            nodes,
            is_boilerplate & (count_flagged_ancestors(nodes, has_content_hint) == 0),
        )
        > 0
    )
    headline = np.minimum.reduceat(
        np.where(is_headline & ~in_header, node_idx, num_nodes), roots
    )[page]
    has_headline = (node_idx <= headline) & (headline < nodes.end)
    # Find the subtree that branches off the path to the headline, and the nearest container with multiple text blocks.
    branch = _nearest_flagged_ancestor(
        nodes, has_headline | has_headline[parent] | (text_share[parent] == 1)
    )
    container = _nearest_flagged_ancestor(nodes, blocks > 1)
    common_ancestor = _nearest_flagged_ancestor(nodes, has_headline)
    headline_container = container[np.minimum(headline, num_nodes - 1)]

    has_text = (chars > 0) & (parent != node_idx)
    child_counts = np.bincount(parent, has_text, num_nodes)
    max_child_chars = np.zeros(num_nodes)
    np.maximum.at(max_child_chars, parent[has_text], nonlink_chars[has_text])
    next_sibling = np.where(nodes.end < nodes.end[parent], nodes.end, num_nodes)
    prev_sibling = np.full(num_nodes + 1, num_nodes)
    prev_sibling[next_sibling] = node_idx
    _, sibling_group, group_sizes = np.unique(
        parent * len(GROUPS) + nodes.group, return_inverse=True, return_counts=True
    )
    controls = below(nodes, is_in_groups(nodes, "control"))
    # Text that an element contains directly, rather than in a nested container, indicates the article body.
    body_score = np.bincount(
        container, node_nonlink * (boilerplate_depth == 0), num_nodes
    )
    body_score /= np.maximum(np.maximum.reduceat(body_score, roots)[page], 1)
    is_article = is_in_groups(nodes, "article") & (boilerplate_depth == 0)
    content_depth = count_flagged_ancestors(
        nodes, has_content_hint & (boilerplate_depth == 0)
    )

    def get_sibling_values(values: np.ndarray) -> list[np.ndarray]:
        return [
            np.append(values, -1)[sibling]
            for sibling in (prev_sibling[:-1], next_sibling)
        ]

    def get_subtree_stats(idx: np.ndarray) -> list[np.ndarray]:
        return [
            text_share[idx],
            link_density[idx],
            blocks[idx],
            chars[idx] / np.maximum(blocks[idx], 1),
            controls[idx],
        ]

    token_features = [nodes.group == group_idx for group_idx in range(len(GROUPS))]
    token_features += [_has_hint(nodes, hint) for hint in HINTS]
    density_features = [
        *get_subtree_stats(node_idx),
        chars,
        chars / (nodes.end - node_idx),
        below(nodes, pc.count_substring_regex(texts, "[.,;!?]").to_numpy())
        / np.maximum(chars, 1),
        paragraphs / np.maximum(blocks, 1),
        content_chars / np.maximum(content_chars[root], 1),
        content_chars / np.maximum(nonlink_chars, 1),
        below(nodes, has_content_hint & (boilerplate_depth == 0)),
    ]
    position_features = [
        nodes.depth,
        (lengths_to_offsets(node_nonlink)[:-1] - lengths_to_offsets(node_nonlink)[root])
        / np.maximum(nonlink_chars[root], 1),
        np.where(
            headline == num_nodes, -2, np.sign(node_idx - headline) * ~has_headline
        ),
        has_headline,
        np.where(
            headline == num_nodes,
            -9,
            nodes.depth[headline_container] - nodes.depth[common_ancestor],
        ),
    ]
    sibling_features = [
        child_counts[parent],
        group_sizes[sibling_group],
        group_sizes[sibling_group][container],
        nonlink_chars / np.maximum(nonlink_chars[parent], 1),
        nonlink_chars / np.maximum(max_child_chars[parent], 1),
        *get_sibling_values(chars),
        *get_sibling_values(link_density),
    ]
    ancestor_features = [
        boilerplate_depth,
        in_header,
        has_headline[boilerplate_ancestor] & (boilerplate_depth > 0),
        np.where(
            below(nodes, is_article)[root] > 0,
            count_flagged_ancestors(nodes, is_article),
            0.5,
        ),
        content_depth,
        content_depth - np.maximum.reduceat(content_depth, roots)[page],
        below(nodes, has_content_hint & (boilerplate_depth == 0))[root],
        below(nodes, is_boilerplate)[root],
        count_flagged_ancestors(
            nodes, is_in_groups(nodes, "paragraph", "title", "heading", "quote")
        ),
        body_score[container],
        count_flagged_ancestors(nodes, body_score == 1),
        below(nodes, body_score == 1),
        has_headline[container],
        *get_subtree_stats(container),
        *get_subtree_stats(branch),
    ]
    # Attribute hints are less reliable on words within a line, on headings, and in anchors generated from headings.
    is_inline = is_in_groups(nodes, "inline")
    is_loose = _has_hint(nodes, "loose")
    surrounding_chars = np.bincount(
        nodes.block, node_chars * (count_flagged_ancestors(nodes, is_inline) == 0)
    )[nodes.block]
    is_within_text = is_inline & (
        (surrounding_chars > 0)
        | (count_flagged_ancestors(nodes, is_in_groups(nodes, "quote")) > 0)
    )
    is_anchor = is_in_groups(nodes, "title", "heading") | (
        is_loose & _has_hint(nodes, "only_in_id")
    )
    is_ambiguous = is_anchor | (
        is_within_text & (is_loose | ~_has_hint(nodes, "advert"))
    )
    hint_features = [
        count_flagged_ancestors(nodes, is_boilerplate & ~is_ambiguous),
        count_flagged_ancestors(nodes, is_boilerplate & ~is_ambiguous & ~is_loose),
        count_flagged_ancestors(nodes, is_within_text),
        count_flagged_ancestors(nodes, is_boilerplate & is_anchor),
        *(
            np.where(boilerplate_depth > 0, stat, -1)
            for stat in get_subtree_stats(boilerplate_ancestor)
        ),
        np.where(
            boilerplate_depth > 0,
            below(nodes, is_in_groups(nodes, "heading"))[boilerplate_ancestor],
            -1,
        ),
    ]
    return np.array(
        [
            *token_features,
            *density_features,
            *position_features,
            *sibling_features,
            *ancestor_features,
            *hint_features,
        ],
        np.float32,
    ).T.copy()


def decode(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely mask of nodes to keep, given that dropping a node also drops its descendants.

    A bottom-up pass scores each node as its log-odds plus the positive scores of its children. A top-down pass then
    prunes every subtree whose root has a non-positive score.
    """
    scores = [*log_odds.tolist(), 0.0]
    parents = nodes.parent.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0:
            scores[parents[node]] += scores[node]
    return count_flagged_ancestors(nodes, np.array(scores[:-1]) <= 0) == 0
