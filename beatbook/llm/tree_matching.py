"""Simple tree matching (Yang, 1991): optimal top-down alignment of two ordered trees.

The alignment is exact regardless of input size. As in Hirschberg's algorithm, long sibling lists
are split at a point on their optimal alignment path. For lists of length m and n, this takes
O(m + n) memory and O(m * n) time.
"""

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple, Protocol

import numpy as np

# Split sibling lists whose dynamic programming (DP) table would exceed this many cells.
_MAX_CELLS = 10_000


class Tree(Protocol):
    key: tuple
    worth: int
    children: Sequence["Tree"]


class Match(NamedTuple):
    """An alignment's total score (`worth`) and its matched `children`, identified by index."""

    worth: int
    children: list[tuple[int, int, "Match"]]


_NO_MATCH = Match(0, [])


class _Forest:
    """Trees stored as per-level arrays for vectorized scoring against another tree."""

    def __init__(self, trees: Sequence[Tree]) -> None:
        self._numbers = {tree.key: index for index, tree in enumerate(trees)}
        self._keys = np.array([self._numbers[tree.key] for tree in trees])
        children = [child for tree in trees for child in tree.children]
        self._children = _Forest(children) if children else None
        child_counts = np.array([len(tree.children) for tree in trees])
        self._parents = np.flatnonzero(child_counts)
        self._ends = np.cumsum(child_counts)[self._parents]
        # Offset each sibling group's scores above earlier groups so one cumulative max covers all.
        self._floor = np.repeat(np.arange(len(trees)) << 32, child_counts)

    def worths(self, tree: Tree) -> np.ndarray:
        """Return the match score of `tree` against each tree in the forest."""
        if tree.key not in self._numbers:
            return np.zeros_like(self._keys)
        scores = np.full_like(self._keys, tree.worth)
        if tree.children and self._children:
            best = np.append(0, self._floor)
            for child in tree.children:
                diagonal = np.maximum(best[:-1], self._floor) + self._children.worths(
                    child
                )
                np.maximum.accumulate(np.maximum(diagonal, best[1:]), out=best[1:])
            scores[self._parents] += best[self._ends] - (self._parents << 32)
        return scores * (self._keys == self._numbers[tree.key])


def _find_split_point(
    left_head: Sequence[Tree], left_tail: Sequence[Tree], right: Sequence[Tree]
) -> int:
    """Return the index in `right` where the optimal alignment moves from `left_head` to `left_tail`.

    Fills the DP table of `_align` backwards, keeping one row. Each `left_head` cell inherits the
    split point of its successor, so ties are broken the same way as in the full table.
    """
    forest = _Forest(right)
    columns = np.arange(len(right) + 1)
    best = np.zeros_like(columns)
    split_points = columns
    for index, tree in enumerate(reversed([*left_head, *left_tail])):
        row_below, scores = best, forest.worths(tree)
        diagonal = np.append(row_below[1:] + scores, 0)
        best = np.maximum.accumulate(np.maximum(diagonal, row_below)[::-1])[::-1]
        if index >= len(left_tail):
            is_match = np.append(scores > 0, False) & (best == diagonal)
            next_columns = np.where(
                is_match | (best == row_below), columns + is_match, len(right)
            )
            split_points = split_points[np.minimum.accumulate(next_columns[::-1])[::-1]]
    return int(split_points[0])


def _are_equal(left: Tree, right: Tree) -> bool:
    roots_match = left.key == right.key and len(left.children) == len(right.children)
    return roots_match and all(map(_are_equal, left.children, right.children))


def _align_long(
    left: Sequence[Tree], right: Sequence[Tree], rows: range, columns: range
) -> list[tuple[int, int, Match]]:
    """Match the common prefix, which is always optimal, then align the rest by divide and conquer."""
    common_prefix = takewhile(
        lambda pair: _are_equal(left[pair[0]], right[pair[1]]), zip(rows, columns)
    )
    pairs = [
        (row, column, match(left[row], right[column])) for row, column in common_prefix
    ]
    rows = rows[len(pairs) :]
    columns = columns[len(pairs) :]
    if rows and columns:
        left_rest = left[rows.start : rows.stop]
        row = len(rows) // 2
        column = _find_split_point(
            left_rest[:row], left_rest[row:], right[columns.start : columns.stop]
        )
        pairs += _align(left, right, rows[:row], columns[:column])
        pairs += _align(left, right, rows[row:], columns[column:])
    return pairs


def _align(
    left: Sequence[Tree], right: Sequence[Tree], rows: range, columns: range
) -> list[tuple[int, int, Match]]:
    if len(rows) * len(columns) > _MAX_CELLS and min(len(rows), len(columns)) > 30:
        return _align_long(left, right, rows, columns)

    matches = [[match(left[row], right[column]) for column in columns] for row in rows]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in reversed(range(len(rows))):
        for j in reversed(range(len(columns))):
            diagonal = best[i + 1][j + 1] + matches[i][j].worth
            best[i][j] = max(diagonal, best[i + 1][j], best[i][j + 1])

    pairs, i, j = [], 0, 0
    while best[i][j]:
        if (
            matches[i][j].worth
            and best[i][j] == best[i + 1][j + 1] + matches[i][j].worth
        ):
            pairs.append((rows[i], columns[j], matches[i][j]))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs


def match(left: Tree, right: Tree) -> Match:
    """Align two trees, pairing nodes with equal keys and matched parents in sibling order.

    Ties are broken in favor of the alignment that matches the earliest siblings.
    """
    if left.key != right.key:
        return _NO_MATCH
    left_nodes = left.children
    right_nodes = right.children
    pairs = (
        _align(left_nodes, right_nodes, range(len(left_nodes)), range(len(right_nodes)))
        if left_nodes and right_nodes
        else []
    )
    return Match(
        left.worth + sum(child_match.worth for _, _, child_match in pairs), pairs
    )
