"""Signature trees that prune candidate set pairs in bulk using an upper bound on their overlap.

Each token maps to a bit in its set's bitmap; the set's *slack* is the number of tokens that collide
with an earlier one. The overlap of two sets is at most their common bits plus the smaller slack. A
tree node stores the OR of its descendants' bitmaps, their maximum slack and their size range, so
the same bound holds for all pairs under two nodes. Pairs that meet the threshold are never pruned.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from covermart.llm.arrays import run_start_mask, flatten_bytes

_BITS_PER_TOKEN = 8
_NARROWEST_BITS, _WIDEST_BITS = 1 << 8, 1 << 17
_WORDS_PER_STEP = 1 << 19
_MIXED = -1


def build_bitmap(tokens: np.ndarray) -> bytes:
    """Build a set's bitmap, with a power-of-two width so it can be folded to any narrower one."""
    target_bits = 1 << (_BITS_PER_TOKEN * len(tokens) - 1).bit_length()
    bits = np.zeros(min(max(target_bits, _NARROWEST_BITS), _WIDEST_BITS), bool)
    bits[(tokens & len(bits) - 1).view(np.int64)] = True
    return np.packbits(bits).tobytes()


def find_candidate_pairs(
    cells: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs (``node`` > ``other``) with an upper ``bound`` on their similarity.

    ``cells`` must contain complete cells of sets, sorted by ``cell``, ``tile`` and ``size``. Each
    set also has a ``node``, ``root``, ``bitmap`` and ``room`` (its maximum overlap in this cell, at
    most its size). One tree is built per tile. A ``crossed`` cell joins its two trees; any other
    cell self-joins its single tree. Pairs are skipped if they share a root, or if they share a
    ``previous`` token, since they are already compared under that token.
    """
    cell, tile, crossed, nodes, sizes, room, *labels = (
        cells[name].to_numpy(zero_copy_only=False)
        for name in (
            "cell",
            "tile",
            "crossed",
            "node",
            "size",
            "room",
            "root",
            "previous",
        )
    )
    group_ids = np.transpose(
        [np.unique(label, return_inverse=True)[1] for label in labels]
    )
    for rows, bitmaps in _group_by_width(cells["bitmap"], sizes, threshold):
        tree_start = run_start_mask(cell[rows]) | run_start_mask(tile[rows])
        forest = _Forest(
            np.cumsum(tree_start), bitmaps, sizes[rows], room[rows], group_ids[rows]
        )
        first_rows = rows[tree_start]
        self_roots = forest.tops[~crossed[first_rows]]
        right = np.flatnonzero(~run_start_mask(cell[first_rows]))
        roots = np.hstack(
            [[self_roots, self_roots], [forest.tops[right - 1], forest.tops[right]]]
        )
        for leaves, bounds in forest.traverse(roots, threshold):
            pairs = nodes[rows[leaves]]
            yield pa.record_batch(
                {"node": pairs.max(0), "other": pairs.min(0), "bound": bounds}
            )


def _group_by_width(
    bitmaps: pa.Array, sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and bitmaps per width, folding in wider sets small enough to match."""
    data, offsets = flatten_bytes(bitmaps)
    words = data.view(np.uint64)
    starts = offsets[:-1] // 8
    widths = np.diff(offsets) // 8
    for width in np.unique(widths):
        max_size = (
            sizes[widths == width].max() * threshold.denominator // threshold.numerator
        )
        rows = np.flatnonzero((widths >= width) & (sizes <= max_size))
        folded = np.zeros((len(rows), width), np.uint64)
        for shift in range(0, widths[rows].max(), width):
            is_wider = widths[rows] > shift
            folded[is_wider] |= words[
                starts[rows[is_wider], None] + shift + np.arange(width)
            ]
        yield rows, folded


class _Forest:
    """Balanced binary trees over runs of leaves, stored leaves first and parents after children.

    Leaves that share a value in any column of ``group_ids`` are never paired.
    """

    def __init__(
        self,
        tree_ids: np.ndarray,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        room: np.ndarray,
        group_ids: np.ndarray,
    ):
        self.leaves = num_nodes = len(tree_ids)

        def pad_for_parents(values: np.ndarray) -> np.ndarray:
            return np.concatenate([values, np.zeros_like(values)])

        self.bits = pad_for_parents(bitmaps)
        self.kin = pad_for_parents(group_ids)
        self.smallest = pad_for_parents(sizes)
        self.largest = pad_for_parents(room)
        self.slack = pad_for_parents(sizes - _count_bits(bitmaps))
        self.children = np.zeros((2, 2 * num_nodes), np.int64)
        self.tops = np.arange(num_nodes)
        while len(left := _pair_start_indices(tree_ids)):
            a = self.tops[left]
            b = self.tops[left + 1]
            parents = num_nodes + np.arange(len(left))
            self.children[:, parents] = a, b
            self.bits[parents] = self.bits[a] | self.bits[b]
            self.smallest[parents] = np.minimum(self.smallest[a], self.smallest[b])
            self.largest[parents] = np.maximum(self.largest[a], self.largest[b])
            self.slack[parents] = np.maximum(self.slack[a], self.slack[b])
            self.kin[parents] = np.where(
                self.kin[a] == self.kin[b], self.kin[a], _MIXED
            )
            self.tops[left] = parents
            self.tops = np.delete(self.tops, left + 1)
            tree_ids = np.delete(tree_ids, left + 1)
            num_nodes += len(left)

    def traverse(
        self, start_pairs: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Descend from node pairs (one per column) and yield unpruned leaf pairs with their bounds.

        Pairs are processed depth-first in batches, which bounds memory even if few are pruned.
        """
        batch_size = _WORDS_PER_STEP // self.bits.shape[1]
        stack = [start_pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > batch_size:
                stack += [pairs[:, batch_size:], pairs[:, :batch_size]]
                continue
            a, b, bounds = self._survivors(pairs.max(0), pairs.min(0), threshold)
            is_leaf_pair = a < self.leaves
            if is_leaf_pair.any():
                yield np.array([a[is_leaf_pair], b[is_leaf_pair]]), bounds[is_leaf_pair]
            if not is_leaf_pair.all():
                stack.append(self._descend(a[~is_leaf_pair], b[~is_leaf_pair]))

    def _survivors(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_eligible = ((self.kin[a] != self.kin[b]) | (self.kin[a] == _MIXED)).all(
            axis=1
        )
        a, b = a[is_eligible], b[is_eligible]
        overlap = np.minimum(
            _count_bits(self.bits[a] & self.bits[b])
            + np.minimum(self.slack[a], self.slack[b]),
            np.minimum(self.largest[a], self.largest[b]),
        )
        union = np.maximum(self.smallest[a] + self.smallest[b] - overlap, 1)
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        return a[is_candidate], b[is_candidate], (overlap / union)[is_candidate]

    def _descend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Expand the higher node ``a`` into its children; a self-pair gives three pairs."""
        left, right = self.children[:, a]
        is_self_pair = a == b
        return np.hstack(
            [
                [left, np.where(is_self_pair, left, b)],
                [right, np.where(is_self_pair, right, b)],
                [left[is_self_pair], right[is_self_pair]],
            ]
        )


def _pair_start_indices(tree_ids: np.ndarray) -> np.ndarray:
    """Return the indices at even offsets in a run of equal values, except the run's last index."""
    indices = np.arange(len(tree_ids))
    is_run_start = run_start_mask(tree_ids)
    is_even = (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
    return np.flatnonzero(is_even[:-1] & ~is_run_start[1:])


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
