"""Streaming Viterbi segmentation over the pieces of a SentencePiece vocabulary."""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

_UNKNOWN_PENALTY = 10.0
_CACHE_ENTRIES = 2**17
_NO_PIECE_SCORE = float("-inf")


class Lattice:
    """Viterbi lattice that finds the best segmentation of a character stream under a unigram model.

    Each character boundary stores the last piece of its best path as a backpointer. Future pieces can only start
    within the maximum piece length of the latest boundary. Once the paths to all those boundaries converge, the
    pieces before the convergence point are final, so they are emitted and dropped from the buffer.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._prefixes = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._advance = lru_cache(_CACHE_ENTRIES)(self._match_suffixes)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path once it is final. An out-of-vocabulary character becomes its own piece."""
        pieces, path_scores = [""], [0.0]
        open_prefix, flush_threshold = "", self._longest
        advance, extend = self._advance, self._extend
        for character in characters:
            open_prefix, candidates = advance(open_prefix + character)
            extend(pieces, path_scores, candidates)
            if len(pieces) > flush_threshold:
                convergence_point = _find_convergence_point(
                    pieces, len(open_prefix) + 1
                )
                yield from _path(pieces, convergence_point)
                del pieces[:convergence_point], path_scores[:convergence_point]
                # Back off exponentially while the paths have not converged, to keep the running time linear.
                flush_threshold = max(self._longest, 2 * len(pieces))
        yield from _path(pieces, len(pieces) - 1)

    def _extend(
        self, pieces: list[str], path_scores: list[float], candidates: tuple[str, ...]
    ) -> None:
        """Extend the lattice by one boundary, breaking ties in favour of the longest last piece."""
        candidate_scores = [
            path_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)
            for piece in candidates
        ]
        path_scores.append(max(candidate_scores))
        pieces.append(candidates[candidate_scores.index(path_scores[-1])])

    def _match_suffixes(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a proper prefix of a piece, and the pieces ending `text`, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = tuple(
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )


class MergeLattice(Lattice):
    """Lattice for a byte-pair encoding (BPE) model, whose scores are merge priorities, not additive path scores.

    BPE produces the unique path on which every pair of adjacent pieces is also the encoding of its own concatenated
    text (Berglund and van der Merwe, "Formalizing BPE Tokenization"). Transitions between such pairs have zero cost
    and all others are disallowed, so the best path is exactly the BPE encoding.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._may_follow = lru_cache(_CACHE_ENTRIES)(self._stay_apart)

    def _extend(
        self, pieces: list[str], path_scores: list[float], candidates: tuple[str, ...]
    ) -> None:
        for piece in candidates:
            if len(piece) == 1 or self._may_follow(pieces[-len(piece)], piece):
                pieces.append(piece)
                return

    def _stay_apart(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while merge_scores := [
            self._scores.get(first + second, _NO_PIECE_SCORE)
            for first, second in pairwise(symbols)
        ]:
            if max(merge_scores) == _NO_PIECE_SCORE:
                break
            best_index = merge_scores.index(max(merge_scores))
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols[-1] == right


def _find_convergence_point(pieces: list[str], num_active: int) -> int:
    """Return the latest boundary shared by the paths to the last `num_active` boundaries."""
    heads = set(range(len(pieces) - num_active, len(pieces)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(pieces[latest]))
    return heads.pop()


def _path(pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(pieces[boundary])
        boundary -= len(path[-1])
    return path[::-1]
