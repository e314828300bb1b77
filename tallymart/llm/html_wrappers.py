"""Align a page with its host's exemplar and extract the article using the host's wrapper."""

import json
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence, Set
from itertools import groupby
from typing import NamedTuple

import numpy as np
import xxhash

from tallymart.llm.html_tree import PROSE_TAGS, Block, Node, Page

# Tree structure without text, as (label, child skeletons).
Skeleton = tuple[str, tuple["Skeleton", ...]]
MATCH_CACHE_SIZE = 10_000
MAX_LINK_DENSITY = 0.6
FINGERPRINT_MIN_CHARS = 40
HEADLINE_BONUS = 3


class Wrapper(NamedTuple):
    """Per-slot extraction rules learned from a host's pages."""

    # Average number of characters of varying text per page, keyed by slot.
    weights: Mapping[int, float]
    # Slots that contain only boilerplate, and the `fingerprint`s of constant blocks in other slots.
    template_slots: Set[int]
    template_blocks: Set[int]


def fingerprint(block: Block) -> int:
    """Hash a block's text, using its slot as the seed."""
    return xxhash.xxh3_64_intdigest(block.text, block.node.slot) >> 1


def content_fingerprint(blocks: list[Block]) -> int:
    """Hash a page for deduplication, ignoring short blocks such as dates and counters."""
    min_chars = min(
        max((len(block.text) for block in blocks), default=0), FINGERPRINT_MIN_CHARS
    )
    long_texts = [block.text for block in blocks if len(block.text) >= min_chars]
    return xxhash.xxh3_64_intdigest("\n".join(long_texts)) >> 1


def build_exemplar(page: Page) -> bytes:
    """Serialize a page's full skeleton as JSON, compressed to keep repeated subtrees small."""
    return zlib.compress(json.dumps(_build_skeleton(page.root)).encode())


class TreeAligner:
    """Simple tree matching (Yang, 1991) of pages against one exemplar."""

    def __init__(self, exemplar: bytes | None):
        def to_skeleton(tree: list) -> Skeleton:
            return tree[0], tuple(map(to_skeleton, tree[1]))

        self.exemplar = (
            to_skeleton(json.loads(zlib.decompress(exemplar)))
            if exemplar
            else ("body", ())
        )
        self._known: dict[tuple[Skeleton, Skeleton], tuple[int, dict[int, int]]] = {}

    def align(self, page: Page) -> Page:
        """Assign each node a `slot` id, shared by the corresponding nodes of other pages.

        Nodes with no match in the exemplar are treated as insertions and numbered per label.
        """
        if len(self._known) > MATCH_CACHE_SIZE:
            self._known.clear()
        self._assign(page.root, _build_skeleton(page.root), self.exemplar)
        return page

    def match(self, left: Skeleton, right: Skeleton) -> tuple[int, dict[int, int]]:
        """Return the size of the maximum ordered top-down matching and its child index pairs."""
        if left[0] != right[0] or not (left[1] and right[1]):
            return int(left[0] == right[0]), {}
        if (left, right) not in self._known:
            # A common prefix of children is part of an optimal matching, so skip the DP for it.
            left_nodes, right_nodes, prefix = left[1], right[1], 0
            while (
                prefix < min(len(left_nodes), len(right_nodes))
                and left_nodes[prefix] == right_nodes[prefix]
            ):
                prefix += 1
            size, rest = self._match_children(left_nodes[prefix:], right_nodes[prefix:])
            pairs = {i: i for i in range(prefix)} | {
                prefix + i: prefix + j for i, j in rest.items()
            }
            self._known[left, right] = (
                1 + sum(map(_tree_size, left_nodes[:prefix])) + size,
                pairs,
            )
        return self._known[left, right]

    def _match_children(
        self, left_nodes: Sequence[Skeleton], right_nodes: Sequence[Skeleton]
    ) -> tuple[int, dict[int, int]]:
        """Match children by dynamic programming, storing only where each row's scores increase."""
        if not (left_nodes and right_nodes):
            return 0, {}
        subtree_ids: dict[Skeleton, int] = {}
        columns = np.array(
            [subtree_ids.setdefault(tree, len(subtree_ids)) for tree in right_nodes]
        )
        row = np.zeros(len(right_nodes) + 1, np.int64)
        increase_masks = []
        for child in left_nodes:
            scores = np.array([self.match(child, tree)[0] for tree in subtree_ids])[
                columns
            ]
            prev_row, row = row, np.zeros_like(row)
            np.maximum.accumulate(
                np.maximum(prev_row[1:], prev_row[:-1] + scores), out=row[1:]
            )
            increase_masks.append(
                (_to_bitmask(row[1:] > prev_row[1:]), _to_bitmask(row[1:] > row[:-1]))
            )
        return int(row[-1]), _trace_back(increase_masks, len(right_nodes))

    def _assign(
        self, node: Node, skeleton: Skeleton, exemplar: Skeleton | None
    ) -> None:
        pairs = self.match(skeleton, exemplar)[1] if exemplar else {}
        insertion_counts = Counter()
        for position, (run, subtree) in enumerate(zip(_runs(node), skeleton[1])):
            match_idx = pairs.get(position)
            insertion_counts[subtree[0]] += match_idx is None
            slot_idx = -insertion_counts[subtree[0]] if match_idx is None else match_idx
            slot = zlib.crc32(f"{subtree[0]} {slot_idx}".encode(), node.slot)
            for child in run:
                child.slot = slot
            if subtree[1]:
                self._assign(
                    run[0],
                    subtree,
                    None if match_idx is None else exemplar[1][match_idx],
                )


def _tree_size(tree: Skeleton) -> int:
    return 1 + sum(map(_tree_size, tree[1]))


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _trace_back(increase_masks: list[tuple[int, int]], width: int) -> dict[int, int]:
    pairs = {}
    i = len(increase_masks) - 1
    j = width - 1
    while i >= 0 and j >= 0:
        exceeds_above, exceeds_left = increase_masks[i]
        if not exceeds_above >> j & 1:
            i -= 1
        elif not exceeds_left >> j & 1:
            j -= 1
        else:
            pairs[i] = j
            i, j = i - 1, j - 1
    return pairs


def _runs(node: Node) -> list[list[Node]]:
    """Group a node's children, merging consecutive leaves with the same label (e.g. paragraphs)."""
    runs = groupby(
        node.children, lambda child: child if child.children else child.label
    )
    return [list(run) for _, run in runs]


def _build_skeleton(node: Node) -> Skeleton:
    return node.label, tuple(_build_skeleton(run[0]) for run in _runs(node))


def container_of(block: Block) -> Node:
    """Return the nearest layout (non-prose) element enclosing a block."""
    node = block.node
    while node.tag in PROSE_TAGS:
        node = node.parent
    return node


def main_text(page: Page, wrapper: Wrapper) -> str:
    """Return the non-template blocks around an aligned page's top-scoring slot, one per line."""
    blocks = [
        block
        for block in page.blocks
        if block.node.slot not in wrapper.template_slots
        and not (
            wrapper.template_blocks and fingerprint(block) in wrapper.template_blocks
        )
    ]
    if not blocks:
        return ""
    containers = list(map(container_of, blocks))
    total_chars, link_chars = Counter(), Counter()
    for block, container in zip(blocks, containers):
        total_chars[container] += len(block.text)
        link_chars[container] += block.linked
    body = _find_body_container(blocks, containers, wrapper)
    first, last = _find_article_bounds(blocks, body)
    return "\n".join(
        block.text
        for block, container in zip(blocks[first : last + 1], containers[first:])
        if link_chars[container] <= MAX_LINK_DENSITY * total_chars[container]
        or (container is body and link_chars[body] < total_chars[body])
    )


def _find_body_container(
    blocks: list[Block], containers: list[Node], wrapper: Wrapper
) -> Node:
    """Return the container with the most non-link text, using the wrapper's average if available.

    Containers inside the headline's <article> or inside <main> take priority. A container with
    both a headline and its own paragraphs gets a weight bonus.
    """
    container_chars = Counter()
    slot_chars = Counter()
    block_counts = Counter(containers)
    for block, container in zip(blocks, containers):
        container_chars[container] += len(block.text) - block.linked
        slot_chars[container.slot] += len(block.text) - block.linked
    h1_containers = {
        container
        for block, container in zip(blocks, containers)
        if block.node.tag == "h1"
    }
    articles = {
        node
        for container in h1_containers
        for node in container.ancestry()
        if node.tag == "article"
    }

    def score_container(node: Node) -> tuple:
        ancestors = list(node.ancestry())
        bonus = (
            HEADLINE_BONUS if node in h1_containers and block_counts[node] > 2 else 1
        )
        weight = bonus * wrapper.weights.get(node.slot, slot_chars[node.slot])
        in_main = any(ancestor.tag == "main" for ancestor in ancestors)
        return (
            not articles.isdisjoint(ancestors),
            in_main,
            weight,
            container_chars[node],
        )

    return max(container_chars, key=score_container)


def _find_article_bounds(blocks: list[Block], body: Node) -> tuple[int, int]:
    """Return the first and last block indices of the article whose main container is `body`.

    The range covers the enclosing <article> if there is one, otherwise `body` and its siblings
    with the same slot or label. It is extended to include a preceding headline.
    """
    roots = {body}
    if article := next(
        (node for node in body.ancestry() if node.tag == "article"), None
    ):
        roots = {article}
    elif body.parent:
        match_by_label = body.label != body.tag or body.tag == "section"
        roots = {
            sibling
            for sibling in body.parent.children
            if sibling.slot == body.slot
            or (match_by_label and sibling.label == body.label)
        }
    indices = [
        i
        for i, block in enumerate(blocks)
        if not roots.isdisjoint(block.node.ancestry())
    ]
    headline_indices = [i for i in range(indices[-1] + 1) if blocks[i].node.tag == "h1"]
    return min([indices[0], *headline_indices[-1:]]), indices[-1]
