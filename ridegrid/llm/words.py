"""Tokenize text batches into flat arrays, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    bounds = sizes_to_offsets(is_non_empty)[offsets - offsets[0]]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return segment_indices, np.arange(len(segment_indices)) - offsets[segment_indices]
