"""Row blocks of the document-shingle matrix and their products, for use on executors."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

_PANEL_COLUMNS = 8192


@dataclass(frozen=True)
class Block:
    """A compressed sparse row (CSR) block: row ``i`` has ``lengths[i]`` consecutive ``entries``.

    Each entry is an index into the sorted ``columns``. ``sizes`` is the total shingle count per
    row, including unshared shingles that have no column. ``copies`` is the number of documents
    each row represents.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    entries: np.ndarray

    def overlaps(self, other: Self) -> np.ndarray:
        """Count shared shingles per row pair, as this block times the transpose of ``other``.

        Only columns present in both blocks are multiplied, one dense panel at a time.
        """
        _, left_idx, right_idx = np.intersect1d(
            self.columns, other.columns, assume_unique=True, return_indices=True
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(left_idx), _PANEL_COLUMNS):
            panel = slice(start, start + _PANEL_COLUMNS)
            counts += (
                self._dense(left_idx[panel]) @ other._dense(right_idx[panel]).T
            ).astype(np.int64)
        return counts

    def links(self, other: Self, threshold: Fraction) -> np.ndarray:
        """Flag row pairs with Jaccard similarity >= ``threshold``, excluding self-pairs."""
        intersection = self.overlaps(other)
        union = self.sizes[:, None] + other.sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        return is_similar & (self.doc_ids[:, None] != other.doc_ids)

    def _dense(self, column_indices: np.ndarray) -> np.ndarray:
        # Entries outside the panel map to an extra last column, which is dropped.
        panel_index = np.full(len(self.columns), len(column_indices))
        panel_index[column_indices] = np.arange(len(column_indices))
        dense = np.zeros((len(self.sizes), len(column_indices) + 1), np.float32)
        dense[
            np.arange(len(self.sizes)).repeat(self.lengths), panel_index[self.entries]
        ] = 1
        return dense[:, :-1]


def propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum label reachable from each row over the edges ``(left[i], right[i])``."""
    unique_labels, row_nodes = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    left = row_nodes[left]
    right = row_nodes[right]
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    return unique_labels[root[row_nodes]]
