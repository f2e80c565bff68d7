"""Prune boilerplate branches from a page layout using style tree statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# A branch is part of the template if it appears on at least this many pages, and on at least this
# fraction of the pages that contain the main content node.
_MIN_TEMPLATE_PAGES = 3
_TEMPLATE_SHARE = 0.8


class WeightedNode(NamedTuple):
    """A style tree node. ``information`` is its mean text length per page times its importance."""

    node: int
    parent: int | None
    label: str
    n_pages: int
    headline: bool
    important: bool
    presentation: float
    information: float


def compute_keep_mask(
    nodes: Sequence[WeightedNode], min_share: float, trust_markup: bool
) -> list[bool]:
    """Return whether to keep each node's text. ``nodes`` must list parents before children.

    Unimportant nodes are dropped, as are entire template slots: branches beside the main content
    whose text changes on every page, such as an advert or a dated footer. A branch is a slot if it
    appears on nearly every page, varies less in presentation than the main branch, and has less
    than ``min_share`` of that branch's information. A branch that contains a headline, or has the
    same signature as the main branch, is never a slot.
    """
    idx_by_node = {node.node: idx for idx, node in enumerate(nodes)}
    parents = [idx_by_node.get(node.parent) for node in nodes]
    information = [node.information * node.important for node in nodes]
    main_path = [information.index(max(information))]
    while (parent := parents[main_path[-1]]) is not None:
        main_path.append(parent)
    if trust_markup:
        tags = [_node_signature(nodes[idx]).partition(".")[0] for idx in main_path]
        main_path = main_path[
            next((i for i, tag in enumerate(tags) if tag in ("article", "main")), 0) :
        ]
    main_idx = main_path[0]
    main_signatures = {parents[idx]: _node_signature(nodes[idx]) for idx in main_path}

    style_variation = [node.presentation for node in nodes]
    has_headline = [node.headline and node.important for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        parent = parents[idx]
        information[parent] += information[idx]
        style_variation[parent] = max(style_variation[parent], style_variation[idx])
        has_headline[parent] |= has_headline[idx]

    def is_template_slot(idx: int) -> bool:
        return (
            main_signatures.get(parents[idx]) not in (None, _node_signature(nodes[idx]))
            and nodes[idx].n_pages
            >= max(_MIN_TEMPLATE_PAGES, _TEMPLATE_SHARE * nodes[main_idx].n_pages)
            and style_variation[idx] < style_variation[main_idx]
            and information[idx] < min_share * information[main_idx]
            and not has_headline[idx]
        )

    pruned = [False] * len(nodes)
    for idx in range(1, len(nodes)):
        pruned[idx] = pruned[parents[idx]] or is_template_slot(idx)
    return [node.important and not is_pruned for node, is_pruned in zip(nodes, pruned)]


def _node_signature(node: WeightedNode) -> str:
    """Return a node's tag and classes, without its sibling index."""
    return node.label.rpartition("[")[0]
