"""Streaming tokenization of characters into vocabulary pieces with the Viterbi algorithm.

Each position stores the last piece of its best path as a backpointer. A path can only be extended
from the start of a partially matched piece, which is at most the maximum piece length away.
Everything before the point where those paths converge is final, so it is emitted and discarded.

A unigram model scores a path by summing its piece scores. A BPE model uses merge priorities
instead: one piece may follow another if encoding their concatenation yields the same two pieces.
Exactly one path consists solely of valid transitions, and it equals the BPE encoding of the full
text (Berglund, Martens and van der Merwe, 2024).
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

_UNREACHABLE_SCORE = -math.inf
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1_000_000


class Memo(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


def _backtrack(backpointers: list[str], position: int) -> list[str]:
    pieces = []
    while position:
        pieces.append(backpointers[position])
        position -= len(pieces[-1])
    return pieces[::-1]


def _find_convergence_point(backpointers: list[str], prefix_length: int) -> int:
    """Return the latest boundary shared by the paths to the last `prefix_length` + 1 positions."""
    heads = set(range(len(backpointers) - 1 - prefix_length, len(backpointers)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(backpointers[latest]))
    return heads.pop()


class Segmenter:
    """Segments text using piece `scores`. Each out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool) -> None:
        self._scores, self._is_bpe = scores, is_bpe
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[: end + 1] for piece in scores for end in range(len(piece))
        }
        self._forget()

    def _forget(self) -> None:
        self._remembered = 0
        self._states = Memo(self._state)
        self._predecessors = Memo(lambda piece: Memo(partial(self._may_follow, piece)))

    def _state(self, prefix: str) -> tuple[Memo, list[tuple], int]:
        """Build an automaton state: its transitions, the pieces ending here and the prefix length."""
        suffixes = (sys.intern(prefix[start:]) for start in range(len(prefix)))
        candidates = [
            (piece, -len(piece), self._step_into(piece))
            for piece in suffixes
            if piece in self._scores or len(piece) == 1
        ]
        return Memo(partial(self._advance, prefix)), candidates, len(prefix)

    def _advance(self, prefix: str, character: str) -> tuple:
        self._remembered += 1
        prefix += character
        while len(prefix) > 1 and prefix not in self._prefixes:
            prefix = prefix[1:]
        return self._states[prefix]

    def _step_into(self, piece: str) -> Memo | float:
        """Return the piece's valid-predecessor lookup (BPE) or its score (unigram)."""
        if self._is_bpe:
            return self._predecessors[piece]
        return self._scores.get(piece, self._unknown_score)

    def _may_follow(self, piece: str, previous_piece: str) -> bool:
        self._remembered += 1
        parts = list(previous_piece + piece)
        get_priority = self._scores.get
        priorities = [
            get_priority(left + right, _UNREACHABLE_SCORE)
            for left, right in pairwise(parts)
        ]
        while priorities and (best := max(priorities)) > _UNREACHABLE_SCORE:
            i = priorities.index(best)
            parts[i] += parts.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_priority(
                    parts[i - 1] + parts[i], _UNREACHABLE_SCORE
                )
            if i < len(priorities):
                priorities[i] = get_priority(
                    parts[i] + parts[i + 1], _UNREACHABLE_SCORE
                )
        return parts[-1] == piece

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as they become final. Ties favor the longer last piece."""
        if self._remembered > _MAX_CACHE_SIZE:
            self._forget()
        transitions = self._states[""][0]
        is_bpe = self._is_bpe
        path_scores = [0.0]
        backpointers = [""]
        buffer_limit = 2 * self._longest
        for character in characters:
            transitions, candidates, prefix_length = transitions[character]
            if is_bpe:
                for best_piece, offset, may_follow in candidates:
                    if may_follow[backpointers[offset]]:
                        break
            else:
                best_score = _UNREACHABLE_SCORE
                for piece, offset, score in candidates:
                    if path_scores[offset] + score > best_score:
                        best_score = path_scores[offset] + score
                        best_piece = piece
                path_scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) > buffer_limit:
                convergence_point = _find_convergence_point(backpointers, prefix_length)
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[: -self._longest]
                buffer_limit = 2 * max(self._longest, len(backpointers))
        yield from _backtrack(backpointers, len(backpointers) - 1)
