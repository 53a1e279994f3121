"""Batched Viterbi segmentation that reuses the forward pass across common word prefixes.

The forward state for a prefix does not depend on what follows it. Sorted words are the leaves of a
trie in depth-first order, so they can share one stack of lattice nodes: each word pops the nodes
beyond its common prefix with the previous word and computes only the remaining ones.

The two SentencePiece model types differ only in how a path is scored. A unigram model sums
log-probabilities. A BPE model has a single valid path: the one where re-encoding any two adjacent
pieces from their characters reproduces those two pieces (Berglund and van der Merwe, 2023). This
is equivalent to a transition score of zero or negative infinity.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from math import inf

import numpy as np

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# SentencePiece scores an unknown character as the minimum unigram score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# The best path to a trie node: (score, last piece, backpointer to the node before that piece).
LatticeNode = tuple[float, str, "Cell | None"]
StepFn = Callable[[list[LatticeNode], tuple[str, ...]], LatticeNode]


def segment_sorted(
    words: Iterable[str], scores: Mapping[str, float], step: StepFn
) -> Iterator[list[str]]:
    """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece."""
    match_pieces = _build_piece_matcher(scores)
    lattice: list[LatticeNode] = [(0.0, "", None)]
    states, prev_word = [""], ""
    for word in words:
        depth = 0
        for word_char, prev_char in zip(word, prev_word):
            if word_char != prev_char:
                break
            depth += 1
        del lattice[depth + 1 :], states[depth + 1 :]
        for character in word[depth:]:
            state, candidates = match_pieces(states[-1] + character)
            states.append(state)
            lattice.append(step(lattice, candidates))
        pieces, (_, piece, prev_node) = [], lattice[-1]
        while prev_node:
            pieces.append(piece)
            _, piece, prev_node = prev_node
        pieces.reverse()
        prev_word = word
        yield pieces


def _build_piece_matcher(
    scores: Mapping[str, float],
) -> Callable[[str], tuple[str, tuple[str, ...]]]:
    """Build a cached function that matches the suffixes of a text against the vocabulary.

    It returns the longest suffix that is a prefix of some piece, and the pieces the text ends with.
    """
    prefixes = {piece[:length] for piece in scores for length in range(len(piece) + 1)}

    @cache
    def match_pieces(text: str) -> tuple[str, tuple[str, ...]]:
        suffixes = [text[start:] for start in range(len(text) + 1)]
        state = next(suffix for suffix in suffixes if suffix in prefixes)
        return state, tuple(
            suffix for suffix in suffixes if suffix in scores or len(suffix) == 1
        )

    return match_pieces


def unigram_step(scores: Mapping[str, float]) -> StepFn:
    """Build a step that maximises the float32 path score; ties go to the longer last piece."""
    scores_f32 = {piece: np.float32(score) for piece, score in scores.items()}
    unknown_score = min(scores_f32.values()) - _UNKNOWN_PENALTY

    def step(lattice: list[LatticeNode], candidates: tuple[str, ...]) -> LatticeNode:
        best = None
        for piece in candidates:
            prev_node = lattice[-len(piece)]
            score = prev_node[0] + scores_f32.get(piece, unknown_score)
            if best is None or score > best[0]:
                best = score, piece, prev_node
        return best

    return step


def merge_step(scores: Mapping[str, float]) -> StepFn:
    """Build a BPE step that selects the only last piece compatible with the preceding path."""

    @cache
    def get_merge_history(piece: str) -> list[tuple[float, str, str]] | None:
        """Return each merge's score with the first and last symbols before that merge.

        Returns None if the characters do not merge into ``piece``.
        """
        symbols, merges = list(piece), []
        while True:
            pair_scores = [
                scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            best = max(pair_scores, default=-inf)
            merges.append((best, symbols[0], symbols[-1]))
            if best == -inf:
                return None if pair_scores else merges
            i = pair_scores.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    @cache
    def is_valid_pair(left: str, right: str) -> bool:
        """Replay both pieces' merges by priority, checking that no cross-boundary merge wins."""
        if not left or not get_merge_history(right):
            return bool(get_merge_history(right))
        left_merges = iter(get_merge_history(left))
        right_merges = iter(get_merge_history(right))
        (left_score, _, last), (right_score, first, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, first, _ = next(right_merges)
            elif left_score > -inf:
                left_score, _, last = next(left_merges)
            else:
                return True

    def step(lattice: list[LatticeNode], candidates: tuple[str, ...]) -> LatticeNode:
        for piece in candidates:
            prev_node = lattice[-len(piece)]
            # One candidate is always valid, so the shortest needs no check.
            if len(piece) == 1 or is_valid_pair(prev_node[1], piece):
                return 0.0, piece, prev_node

    return step
