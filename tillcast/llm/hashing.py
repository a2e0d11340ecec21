"""64-bit hashing of words and word n-grams in Arrow string arrays, for use on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

# Hashing needs about fifteen times the size of the texts in memory.
SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """One list of hashes per text, where text ``i`` has ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def lists(self) -> Iterator[np.ndarray]:
        """Yield a view of each list."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def where(self, mask: np.ndarray) -> Self:
        """Filter each list to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sorted(self) -> Self:
        """Return a copy with each list sorted in ascending order."""
        result = RaggedArray(self.values.copy(), self.bounds)
        for values in result.lists():
            values.sort()
        return result

    def starts_run(self) -> np.ndarray:
        """Return a mask of values that start a list or differ from the previous value."""
        mask = np.ones(len(self.values) + 1, bool)
        mask[1:-1] = self.values[1:] != self.values[:-1]
        mask[self.bounds] = True
        return mask[:-1]

    def distinct(self) -> Self:
        """Return a copy with each list deduplicated and sorted in ascending order."""
        ordered = self.sorted()
        return ordered.where(ordered.starts_run())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``SLICE_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def hash_tokens(tokens: pa.ListArray) -> RaggedArray:
    """Hash the tokens in each list, dropping empty strings."""
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    values = hashes[encoded.indices.to_numpy()]
    return RaggedArray(values, tokens.offsets.to_numpy()).where(
        values != xxhash.xxh3_64_intdigest(b"")
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each word. Texts must not be null."""
    return hash_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each run of ``n`` consecutive words. A shorter, non-empty list yields one n-gram."""
    sizes = words.sizes
    remaining_words = words.bounds[1:].repeat(sizes) - np.arange(len(words.values))
    ngrams = words.values.copy()
    for offset in range(1, n):
        extended = mix64(ngrams[:-offset]) + words.values[offset:]
        np.copyto(ngrams[:-offset], extended, where=remaining_words[:-offset] > offset)
    return RaggedArray(ngrams, words.bounds).where(
        remaining_words >= np.minimum(sizes, n).repeat(sizes)
    )
