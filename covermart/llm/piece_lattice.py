"""Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge priorities,
so their sum is meaningless. However, a piece sequence is the BPE output if and only if each
adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Disallowing all other transitions leaves only the BPE path.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from covermart.llm.arrays import SortedLookupTable, code_points, extend_hash

NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_048_573


class PieceLattice:
    """Vectorized search for the best segmentation of each word in a batch.

    Args:
        ids: Mapping from each normal (text) piece to its id.
        scores: Scores for the whole vocabulary, indexed by id.
        unk_id: Id for out-of-vocabulary characters.
        merging: Whether the model is BPE rather than unigram.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unk_id: int,
        merging: bool,
    ):
        self.unknown = unk_id
        self.merges = _MergeTable(ids, scores) if merging else None
        if self.merges:
            ids = {
                piece: piece_id
                for piece, piece_id in ids.items()
                if len(piece) == 1 or self.merges.makes(piece_id)
            }
        self.ids = SortedLookupTable(
            _hash_pieces(list(ids)), np.array(list(ids.values()), np.int32), NO_PIECE
        )
        self.lengths = np.ones(len(scores), np.int64)
        self.lengths[list(ids.values())] = [len(piece) for piece in ids]
        # Append a sentinel so that indexing with NO_PIECE (-1) returns -inf.
        self.scores = np.array([*scores, -np.inf])
        self.scores[unk_id] = min(scores) - _UNKNOWN_PENALTY

    def piece_ends(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each code point of concatenated words, or ``NO_PIECE``."""
        lengths = np.diff(offsets)
        end_ids = np.empty(len(chars), np.int32)
        for length in np.unique(lengths):
            positions = offsets[:-1][lengths == length] + np.arange(length)[:, None]
            end_ids[positions] = self._trace_back(self._backpointers(chars[positions]))
        return end_ids

    def _backpointers(self, chars: np.ndarray) -> np.ndarray:
        """Return the best path's last piece at each position. ``chars`` has one word per column."""
        length, num_words = chars.shape
        word_indices = np.arange(num_words)
        max_piece_len = self.lengths.max()
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self.unknown, np.int32)
        # Row n holds the hashes of the n-character substrings ending at the current position.
        hashes = np.zeros((max_piece_len + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            lookback = min(end, max_piece_len)
            hashes[1 : lookback + 1] = extend_hash(hashes[:lookback], chars[end - 1])
            pieces = self.ids[hashes[lookback:0:-1]]
            pieces[-1, pieces[-1] == NO_PIECE] = self.unknown
            if self.merges:
                has_piece = pieces != NO_PIECE
                is_valid = self.merges.stay_apart(
                    backpointers[end - lookback : end][has_piece], pieces[has_piece]
                )
                pieces[has_piece] = np.where(is_valid, pieces[has_piece], NO_PIECE)
            path_scores = best_scores[end - lookback : end] + self.scores[pieces]
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_rows, word_indices],
                pieces[best_rows, word_indices],
            )
        return backpointers

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full_like(backpointers, NO_PIECE)
        word_indices = np.arange(backpointers.shape[1])
        ends = np.full(len(word_indices), len(backpointers) - 1)
        while len(word_indices):
            path[ends, word_indices] = pieces = backpointers[ends, word_indices]
            ends = ends - self.lengths[pieces]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return path[1:]


class _MergeTable:
    """Each piece's BPE merge pair (``halves``) and rank (``times``). Lower ranks merge first."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        self.halves = np.full((self.size, 2), NO_PIECE)
        self.times = np.full(self.size, -np.inf)
        for piece, piece_id in ids.items():
            if (
                len(parts := _merge_to_two(piece, ids, scores)) == 2
                and set(parts) <= ids.keys()
            ):
                self.halves[piece_id], self.times[piece_id] = [
                    ids[part] for part in parts
                ], -scores[piece_id]
        merged_ids = np.flatnonzero(self.times > -np.inf)
        self.pair_times = SortedLookupTable(
            self._pair(*self.halves[merged_ids].T), self.times[merged_ids], np.inf
        )
        self._remembered = None

    def makes(self, piece_id: int) -> bool:
        """Return whether BPE merges can produce the piece."""
        return self.times[piece_id] > -np.inf

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs with no merge across their boundary. Recent results are cached."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        pair_keys = self._pair(left, right)
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if (is_miss := entries >> 1 != pair_keys).any():
            entries[is_miss] = pair_keys[is_miss] << 1 | self._undo_merges(
                left[is_miss], right[is_miss]
            )
            self._remembered[slots[is_miss]] = entries[is_miss]
        return entries & 1 == 1

    def _undo_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo both pieces' merges, latest first, checking that no earlier one spans the boundary.

        Among merges of equal rank, the leftmost applies first.
        """
        is_valid = self.pair_times[self._pair(left, right)] == np.inf
        indices = np.arange(len(left))
        while len(indices):
            is_active = is_valid[indices] & (
                np.maximum(self.times[left], self.times[right]) > -np.inf
            )
            indices = indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_rank = self.times[left]
            right_rank = self.times[right]
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self.halves[left, 1], left)
            right = np.where(undo_left, right, self.halves[right, 0])
            boundary_rank = self.pair_times[self._pair(left, right)]
            is_valid[indices] = np.where(
                undo_left, boundary_rank >= left_rank, boundary_rank > right_rank
            )
        return is_valid

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self.size + right


def _merge_to_two(
    piece: str, ids: Mapping[str, int], scores: Sequence[float]
) -> list[str]:
    parts = list(piece)
    while len(parts) > 2:
        merged_pairs = [first + second for first, second in pairwise(parts)]
        candidates = [
            (-scores[ids[text]], pos)
            for pos, text in enumerate(merged_pairs)
            if text in ids
        ]
        if not candidates:
            break
        _, pos = min(candidates)
        parts[pos : pos + 2] = [merged_pairs[pos]]
    return parts


def _hash_pieces(pieces: Sequence[str]) -> np.ndarray:
    chars, offsets = code_points(pieces)
    lengths = np.diff(offsets)
    hashes = np.zeros(len(pieces), np.uint64)
    for pos in range(lengths.max()):
        has_char = lengths > pos
        hashes[has_char] = extend_hash(
            hashes[has_char], chars[offsets[:-1][has_char] + pos]
        )
    return hashes
