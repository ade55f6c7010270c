"""Simple tree matching (Yang, 1991): the maximum matching of two trees that preserves parents and sibling order.

The implementation is iterative. It only compares nodes with equal labels under matched parents, once per pair.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple, Protocol


class Node(Protocol):
    label: str
    children: Sequence[Node]


class _Chain(NamedTuple):
    """A sequence of index pairs that increase on both sides, stored as a linked list from last to first."""

    weight: int
    left: int
    right: int
    earlier: _Chain | None


class Matcher:
    """Tree matcher that caches its results. Do not reuse an instance on nodes that have since been modified."""

    def __init__(self) -> None:
        self._chains: dict[tuple[Node, Node], _Chain] = {}

    def size(self, left: Node, right: Node) -> int:
        """Return the number of node pairs in the maximum matching of two trees."""
        return (
            1 + self._best_chain(left, right).weight if left.label == right.label else 0
        )

    def partners(self, left: Node, right: Node) -> dict[int, int]:
        """Map child indices of ``right`` to child indices of ``left`` according to the maximum matching."""
        chain, matches = self._best_chain(left, right), {}
        while chain.earlier:
            matches[chain.right], chain = chain.left, chain.earlier
        return matches

    def _best_chain(self, left: Node, right: Node) -> _Chain:
        if (left, right) not in self._chains:
            queue = [(left, right, list(_iter_equal_label_pairs(left, right)))]
            for node_a, node_b, index_pairs in queue:
                child_pairs = (
                    (node_a.children[i], node_b.children[j]) for i, j in index_pairs
                )
                queue += [
                    (*pair, list(_iter_equal_label_pairs(*pair)))
                    for pair in child_pairs
                ]
            for node_a, node_b, index_pairs in reversed(queue):
                weights = (
                    1 + self._chains[node_a.children[i], node_b.children[j]].weight
                    for i, j in index_pairs
                )
                self._chains[node_a, node_b] = _find_heaviest_chain(
                    zip(index_pairs, weights)
                )
        return self._chains[left, right]


def _iter_equal_label_pairs(left: Node, right: Node) -> Iterator[tuple[int, int]]:
    """Yield index pairs of children with equal labels, by right index ascending, then left index descending."""
    indices_by_label = defaultdict(list)
    for i, child in enumerate(left.children):
        indices_by_label[child.label].append(i)
    return (
        (i, j)
        for j, child in enumerate(right.children)
        for i in reversed(indices_by_label[child.label])
    )


def _find_heaviest_chain(
    weighted_pairs: Iterator[tuple[tuple[int, int], int]],
) -> _Chain:
    """Find the heaviest increasing subsequence (Jacobson and Vo, 1992).

    The frontier stays sorted by both left index and weight.
    """
    frontier = [_Chain(0, -1, -1, None)]
    for (i, j), weight in weighted_pairs:
        insert_idx = bisect_left(frontier, i, key=attrgetter("left"))
        chain = _Chain(
            frontier[insert_idx - 1].weight + weight, i, j, frontier[insert_idx - 1]
        )
        dominated_end = bisect_right(
            frontier, chain.weight, insert_idx, key=attrgetter("weight")
        )
        if dominated_end == len(frontier) or frontier[dominated_end].left > i:
            frontier[insert_idx:dominated_end] = [chain]
    return frontier[-1]
