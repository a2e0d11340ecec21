"""Binary fuse filters (Graf and Lemire, 2022) over arrays of 64-bit keys, for use on executors."""

import itertools
import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillcast.llm.hashing import mix64
from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

_SLOTS_PER_KEY = 3


@dataclass(frozen=True)
class FuseFilter:
    """An immutable approximate membership filter using about nine bits per key.

    There are no false negatives, and the false positive rate is 1/256. Each key maps to one slot
    in each of three consecutive segments. For a member, those three bytes XOR to its fingerprint.
    """

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from ``keys``. Order and duplicates do not affect the result."""
        keys = np.unique(keys)
        num_keys = max(len(keys), 2)
        # Use the segment length and slots per key recommended in the paper.
        segment_length = 1 << min(int(math.log(num_keys, 3.33) + 2.25), 18)
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        for seed in itertools.count():
            num_segments = (
                max(math.ceil(capacity / segment_length), _SLOTS_PER_KEY) + seed // 4
            )
            num_slots = num_segments * segment_length
            slot_indices, fingerprints = _locate(keys, seed, segment_length, num_slots)
            if (layers := _peel(slot_indices, num_slots)) is None:
                continue
            slots = np.zeros(num_slots, np.uint8)
            for key_indices, assigned_slots in reversed(layers):
                slot_xor = np.bitwise_xor.reduce(
                    slots[slot_indices[key_indices]], axis=1
                )
                slots[assigned_slots] = fingerprints[key_indices] ^ slot_xor
            return cls(seed, segment_length, slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for keys that are definitely absent."""
        slots = np.frombuffer(self.slots, np.uint8)
        slot_indices, fingerprints = _locate(
            keys, self.seed, self.segment_length, len(slots)
        )
        return np.bitwise_xor.reduce(slots[slot_indices], axis=1) == fingerprints


def _locate(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hashed = mix64(mix64(keys.view(np.uint64)) + np.uint64(seed))
    first_segment = (hashed >> 8) % (num_slots // segment_length - _SLOTS_PER_KEY + 1)
    steps = np.arange(_SLOTS_PER_KEY, dtype=np.uint64)
    offsets = (mix64(hashed)[:, None] >> 20 * steps) % segment_length
    slot_indices = (first_segment[:, None] + steps) * segment_length + offsets
    return slot_indices.astype(np.int32), hashed.astype(np.uint8)


def _peel(
    slot_indices: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys from singleton slots in layers. Return the layers, or None if any keys remain."""
    key_counts = np.bincount(slot_indices.ravel(), minlength=num_slots)
    # When a slot has one key left, the sum of its key indices is that key's index.
    index_sums = np.zeros(num_slots, np.int64)
    np.add.at(
        index_sums,
        slot_indices.ravel(),
        np.arange(len(slot_indices)).repeat(_SLOTS_PER_KEY),
    )
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slot_indices[key_indices].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, key_indices.repeat(_SLOTS_PER_KEY))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return None if key_counts.any() else layers
