"""Convert a batch of texts into the nodes, features and edges of a skip-chain model."""

from collections.abc import Sequence

import numpy as np

from covermart.llm.arrays import run_start_mask, code_points, extend_hash
from covermart.llm.skip_chain import FEATURE_SLOTS, Graph

_SPACE = 0
_MARK = 1
_SMALL = 2
_CAPITAL = 4
_DIGIT = 8
_LENGTH_STEPS = (2, 4, 8, 16, 32)
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_POSITION_MULTIPLIERS = extend_hash(np.arange(64, dtype=np.uint64), 0) | 1
EDGE_KINDS = _ADJACENT, _REPEATED, _SIMILAR, _ONE_SMALL, _BOTH_SMALL = range(5)


class Tokens:
    """A tokenized batch of texts, with one token per word, punctuation mark and newline.

    Attributes:
        owners: The index of the text that contains each token.
        starts, ends: Code point offsets within that text.
        shapes: The first character's class, the classes of all characters, and a length bucket.
    """

    def __init__(self, texts: Sequence[str]):
        points, offsets = code_points([f"{text}\n" for text in texts])
        char_classes, lowercase = _classify_code_points(points)
        in_word = char_classes > _MARK
        splits = np.flatnonzero(run_start_mask(in_word) | ~in_word)
        is_token = char_classes[splits] != _SPACE
        starts = splits[is_token]
        ends = np.append(splits[1:], len(points))[is_token]
        positions = np.arange(len(points)) - np.repeat(
            splits, np.diff(splits, append=len(points))
        )
        hash_terms = lowercase * _POSITION_MULTIPLIERS[positions & 63]
        self._words = np.add.reduceat(hash_terms, splits)[is_token]
        self._stems = self._words - hash_terms[ends - 1] * (
            lowercase[ends - 1] == ord("s")
        )
        self._first, self._offsets = starts, offsets
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        self.starts, self.ends = (
            starts - offsets[self.owners],
            ends - offsets[self.owners],
        )
        class_mask = np.bitwise_or.reduceat(char_classes, starts)
        length_bin = np.digitize(ends - starts, _LENGTH_STEPS)
        self.shapes = (length_bin << 8 | class_mask << 4 | char_classes[starts]).astype(
            np.uint64
        )

    def labels(self, spans: Sequence[Sequence[tuple[int, int, int]]]) -> np.ndarray:
        """Label each token from the ``(label, start, end)`` span it starts in, defaulting to 0."""
        labels = np.zeros(len(self.owners), np.int64)
        for offset, text_spans in zip(self._offsets[:-1], spans, strict=True):
            for label, start, end in text_spans:
                labels[
                    slice(*np.searchsorted(self._first, [offset + start, offset + end]))
                ] = label
        return labels

    def graph(self) -> Graph:
        """Build the skip-chain graph over all tokens.

        Each token links to adjacent tokens that differ from it, and to its next mention in the text
        (ignoring case and a trailing s) unless that is adjacent. Mentions form a chain, keeping the
        edge count linear in text length. Consecutive repeats add no evidence and get no edges.
        """
        mention_keys = extend_hash(self._stems, self.owners.astype(np.uint64) << 40)
        differs_from_previous = run_start_mask(mention_keys) & ~run_start_mask(
            self.owners
        )
        adjacent = np.flatnonzero(differs_from_previous[1:])
        order = np.argsort(mention_keys, kind="stable")
        repeats = np.flatnonzero(
            ~run_start_mask(mention_keys[order])[1:] & (np.diff(order) > 1)
        )
        earlier = order[repeats]
        later = order[repeats + 1]
        spelling = extend_hash(self._words, self.shapes)
        # Lower-case words are so rarely names that their edges need separate potentials.
        is_lowercase = self.shapes >> 4 & 0xF == _SMALL
        lower = is_lowercase[earlier], is_lowercase[later]
        skip_kinds = np.select(
            [
                lower[0] & lower[1],
                lower[0] | lower[1],
                spelling[earlier] == spelling[later],
            ],
            [_BOTH_SMALL, _ONE_SMALL, _REPEATED],
            _SIMILAR,
        )
        return Graph(
            features=self._features(),
            edges=np.hstack([[adjacent, adjacent + 1], [earlier, later]]),
            edge_kinds=np.concatenate([np.full(len(adjacent), _ADJACENT), skip_kinds]),
        )

    def _features(self) -> np.ndarray:
        """Hash the words and shapes around each token, crossed with its own character classes."""
        words = {}
        shapes = {}
        indices = np.arange(len(self.owners))
        for shift in _CONTEXT_OFFSETS:
            context = np.clip(indices + shift, 0, len(self.owners) - 1)
            valid = (context == indices + shift) & (self.owners[context] == self.owners)
            words[shift], shapes[shift] = (
                self._words[context] * valid,
                self.shapes[context] * valid,
            )
        pairs = extend_hash(words[-2], words[-1] >> 1), extend_hash(
            words[-1], words[1] >> 1
        )
        classes = shapes[0] & 0xFF
        values = [
            classes,
            *words.values(),
            *pairs,
            shapes[0],
            shapes[-1] & 0xFF,
            shapes[1] & 0xFF,
        ]
        hashed = [
            extend_hash(extend_hash(classes, n << 8), val)
            for n, val in enumerate(values)
        ]
        return (np.array(hashed) % FEATURE_SLOTS).astype(np.int64)


def _classify_code_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class and lower-case form of each code point."""
    points = points.astype(np.intp)
    counts = np.bincount(points)
    classes = np.zeros(len(counts), np.uint8)
    lower = np.zeros(len(counts), np.uint64)
    for point in np.flatnonzero(counts):
        classes[point], lower[point] = _classify_character(chr(point)), ord(
            chr(point).lower()[0]
        )
    return classes[points], lower[points]


def _classify_character(character: str) -> int:
    if character.isspace():
        return _MARK if character == "\n" else _SPACE
    if character.isdigit():
        return _DIGIT
    if character.isalpha() or character == "_":
        return _CAPITAL if character.isupper() else _SMALL
    return _MARK
