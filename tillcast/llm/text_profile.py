"""Document-level quality metrics that separate prose from junk in space-delimited languages."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tillcast.llm.hashing import (
    RaggedArray,
    hash_ngrams,
    hash_tokens,
    iter_slices,
    hash_words,
)
from tillcast.runtime import register_module_by_value

register_module_by_value(__name__)

_PUNCTUATION = ".,;:'\"()-?"
# Character classes to count, each identified by its UTF-8 leading bytes.
_CHARACTER_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "spaces": string.whitespace.encode(),
    "line_breaks": b"\n",
}
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Smoothing terms added to the denominators, so very short texts cannot produce extreme ratios.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 20, 4

PROFILE_METRICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_words",
    "top_word",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)


def text_profile(text: Column | str) -> Column:
    """Return each text's ``PROFILE_METRICS`` as an array, treating null as an empty string."""
    return arrow_udf(_compute_profiles, "array<float>")(coalesce(text, lit("")))


def _compute_profiles(texts: pa.Array) -> pa.Array:
    values = np.zeros((len(texts), len(PROFILE_METRICS)), np.float32)
    for row_slice in iter_slices(texts):
        metrics = _compute_metrics(texts[row_slice])
        values[row_slice] = np.column_stack([metrics[name] for name in PROFILE_METRICS])
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(PROFILE_METRICS), values.ravel()
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_arrays = (np.frombuffer(text, np.uint8) for text in encoded)
    byte_counts = np.array(
        [np.bincount(byte_array, minlength=256) for byte_array in byte_arrays]
    )
    n_chars = (
        byte_counts.sum(axis=1)
        - byte_counts[:, _CONTINUATION_BYTES].sum(axis=1)
        + _EXTRA_CHARACTERS
    )
    words = hash_words(texts)
    lines = hash_tokens(pc.split_pattern(texts, "\n"))
    sorted_words = words.sorted()
    n_words = words.sizes + _EXTRA_WORDS
    return {
        **{
            name: byte_counts[:, list(codes)].sum(axis=1) / n_chars
            for name, codes in _CHARACTER_CLASSES.items()
        },
        "log_words": np.log(n_words),
        "log_word_length": np.log(n_chars / n_words),
        "log_line_words": np.log(n_words / (lines.sizes + 1)),
        "top_word": _max_run_lengths(sorted_words) / n_words,
        "stutters": _consecutive_duplicate_ratio(words),
        "repeated_words": _consecutive_duplicate_ratio(sorted_words),
        "repeated_pairs": _consecutive_duplicate_ratio(hash_ngrams(words, 2).sorted()),
        "repeated_phrases": _consecutive_duplicate_ratio(
            hash_ngrams(words, 4).sorted()
        ),
        "repeated_lines": _consecutive_duplicate_ratio(lines.sorted()),
    }


def _consecutive_duplicate_ratio(hashes: RaggedArray) -> np.ndarray:
    """Return the smoothed fraction of values in each list that equal the previous value."""
    return hashes.where(~hashes.starts_run()).sizes / (hashes.sizes + _EXTRA_WORDS)


def _max_run_lengths(hashes: RaggedArray) -> np.ndarray:
    """Return the length of each list's longest run of equal values, excluding its first value."""
    run_starts = np.flatnonzero(hashes.starts_run())
    repeat_counts = np.append(np.diff(run_starts, append=len(hashes.values)) - 1, 0)
    max_repeats = np.maximum.reduceat(
        repeat_counts, np.searchsorted(run_starts, hashes.bounds[:-1])
    )
    return np.where(hashes.sizes > 0, max_repeats, 0)
