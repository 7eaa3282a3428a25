"""Single-pass segmentation of a character stream into vocabulary pieces, using a bounded window."""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# Field indices of a path node. Nodes are lists, which are much cheaper to create than objects.
_BACK, _PIECE, _END, _SCORE = range(4)
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 2**18


class StreamingViterbi:
    """Viterbi decoder that emits the best path through the piece lattice as it becomes final.

    A piece can only extend a path that ends within the piece's length, so only the best paths to
    the last few positions are retained. Everything up to the common ancestor of their back
    pointers is final, so it is emitted and released.

    For a unigram model, the best path maximises the sum of ``scores``. For a BPE model, scores only
    rank merges, and the best path is the unique one in which every adjacent pair of pieces is
    reproduced by running BPE on that pair's characters alone. This is equivalent to running BPE on
    the whole text (Berglund and van der Merwe, 2023). Out-of-vocabulary characters are emitted as
    single-character pieces.
    """

    def __init__(self, scores: Mapping[str, float], ranks_merges: bool):
        self._scores = scores
        self._ranks_merges = ranks_merges
        self._prefixes = {
            piece[: end + 1] for piece in scores for end in range(len(piece))
        }
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._advance = lru_cache(_CACHE_SIZE)(self._pieces_ending)
        self._may_follow = lru_cache(_CACHE_SIZE)(self._survives_merging)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        advance = self._advance
        is_valid_pair = self._may_follow
        commit_interval = 2 * self._longest
        path, suffix = [None, "", 0, 0.0], ""
        window = deque([path], self._longest)
        for end, character in enumerate(characters, 1):
            suffix, matches = advance(suffix + character)
            if self._ranks_merges:
                for piece, start in matches:
                    if is_valid_pair(window[start][_PIECE], piece):
                        path = [window[start], piece, end, 0.0]
                        break
            else:
                candidates = (
                    self._scored(window[start], piece, end) for piece, start in matches
                )
                path = max(candidates, key=lambda candidate: candidate[_SCORE])
            window.append(path)
            if not end % commit_interval:
                yield from _commit(_find_common_ancestor(window))
        yield from _commit(path)

    def _scored(self, parent: list, piece: str, end: int) -> list:
        return [
            parent,
            piece,
            end,
            parent[_SCORE] + self._scores.get(piece, self._unknown_score),
        ]

    def _pieces_ending(self, suffix: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix that is a vocabulary prefix, and the pieces it ends with."""
        while len(suffix) > 1 and suffix not in self._prefixes:
            suffix = suffix[1:]
        starts = (
            start for start in range(-len(suffix), -1) if suffix[start:] in self._scores
        )
        return suffix, [(suffix[start:], start) for start in (*starts, -1)]

    def _survives_merging(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def _find_common_ancestor(paths: Iterable[list]) -> list:
    heads = {path[_END]: path for path in paths}
    while len(heads) > 1:
        parent = heads.pop(max(heads))[_BACK]
        heads[parent[_END]] = parent
    return heads.popitem()[1]


def _commit(boundary: list) -> list[str]:
    """Return the pending pieces up to ``boundary`` and truncate the path there."""
    pieces, path = [], boundary
    while path[_BACK]:
        pieces.append(path[_PIECE])
        path = path[_BACK]
    boundary[_BACK] = None
    return pieces[::-1]
