"""Helpers for Arrow text batches: size-bounded chunking and dictionary encoding of words.

Most words in a batch repeat, so operators compute once per distinct word and gather by index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Peak task memory can reach 80 times this size while processing a chunk.
CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` in an Arrow UDF to size-bounded chunks of rows, never splitting a text.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_batch(batch, pc.binary_length(batch).to_numpy()))
            pa.default_memory_pool().release_unused()

    return apply(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def split_batch(
    batch: pa.Array, sizes: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose size, excluding the last row, is within ``chunk_size``."""
    _, starts, lengths = np.unique(
        sizes_to_offsets(sizes)[:-1] // chunk_size,
        return_index=True,
        return_counts=True,
    )
    for start, length in zip(starts.tolist(), lengths.tolist()):
        yield batch.slice(start, length)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: their cumulative sum with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Given one integer per vocabulary entry, sum the values over each text's words."""
        return np.diff(sizes_to_offsets(vocab_values[self.codes])[self.offsets])

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, concatenate the lists for each text's words."""
        gathered = vocab_lists.take(self.codes)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.offsets])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = word_lists.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix whose high output bits depend on every input bit."""
    mixed = hashes >> np.uint64(29)
    mixed ^= hashes
    mixed *= HASH_MULTIPLIER
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive 64-bit values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64) * HASH_MULTIPLIER
    for offset in range(width):
        hashes += values[offset : offset + num_windows]
        hashes = mix_hashes(hashes)
    return hashes
