"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Each word's tree has one leaf per adjacent symbol pair, keyed by (merge rank, position), and each
internal node stores the minimum of its children. The root is therefore the leftmost merge with the
lowest rank, and each merge costs three O(log n) point updates, even for very long words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    split_batch,
)
from curbside.llm.frames import with_struct_fields
from curbside.sources import storage

# Pre-tokenization regex used by byte-level tokenizers. Merges never cross word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
POSITION_BITS = 32
NO_MERGE = np.iinfo(np.int64).max
# One vectorized step costs about as much as this many scalar merges.
VECTORIZATION_THRESHOLD = 16


class _BatchedMinSegmentTree:
    """Min segment trees of equal power-of-two size, stored contiguously, each rooted at index 1."""

    def __init__(self, leaves: np.ndarray):
        num_trees, self.width = leaves.shape
        nodes = np.empty((num_trees, 2 * self.width), np.int64)
        nodes[:, self.width :] = leaves
        level_start = self.width
        while level_start > 1:
            children = nodes[:, level_start : 2 * level_start]
            np.minimum(
                children[:, ::2],
                children[:, 1::2],
                out=nodes[:, level_start // 2 : level_start],
            )
            level_start //= 2
        self.nodes = nodes.ravel()

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each selected tree."""
        return self.nodes[tree_indices * 2 * self.width + 1]

    def update(
        self, tree_indices: np.ndarray, leaf_indices: np.ndarray, values: np.ndarray
    ) -> None:
        """Set the given leaves and recompute their ancestors."""
        base = tree_indices * 2 * self.width
        node = leaf_indices + self.width
        self.nodes[base + node] = values
        for _ in range(self.width.bit_length() - 1):
            child = base + node
            node >>= 1
            self.nodes[base + node] = np.minimum(
                self.nodes[child], self.nodes[child ^ 1]
            )

    def single(self, tree_index: int) -> _MinSegmentTree:
        """Return a view of one tree that shares the underlying buffer."""
        return _MinSegmentTree(self.nodes.reshape(-1, 2 * self.width)[tree_index])


class _MinSegmentTree:
    """A single min segment tree, for point updates without NumPy overhead."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = memoryview(nodes)
        self.width = len(nodes) // 2

    def root(self) -> int:
        """Return the minimum leaf value."""
        return self.nodes[1]

    def update(self, leaf_index: int, value: int) -> None:
        """Set a leaf and recompute its ancestors, stopping at the first unchanged node."""
        nodes, node = self.nodes, leaf_index + self.width
        while node and nodes[node] != value:
            nodes[node] = value
            if (sibling := nodes[node ^ 1]) < value:
                value = sibling
            node >>= 1


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec. The merge of rank ``r`` turns ``merge_pairs[r]`` into ``merge_results[r]``."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    special_ids: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = _split_at_word_boundaries(texts)
        chunk_words = pa.array(
            map(self._words_of, chunks.vocabulary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.large_string()),
        )
        encoded = chunk_words.values.dictionary_encode()
        words = TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            chunk_words.offsets.to_numpy(),
        )
        return chunks.expand(words.expand(self._encode_words(words.vocabulary)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of in-vocabulary ids; invalid UTF-8 becomes replacement characters."""
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        joined = pc.binary_join(
            to_list_array(self.token_bytes.take(ids.flatten()), offsets), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def encode_and_verify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and whether they decode back to the original text."""
        ids = self.encode(texts)
        round_trips = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trips"]
        )

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        vocab_size = len(self.token_bytes)
        return {
            divmod(pair, vocab_size): rank
            for rank, pair in enumerate(self.merge_pairs.tolist())
        }

    @cached_property
    def _splitter(self) -> tokenizers.pre_tokenizers.Split:
        """Pre-tokenizer using the regex engine and Unicode tables the vocabulary was built for."""
        return tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(WORD_PATTERN), "isolated"
        )

    def _words_of(self, chunk: str) -> list[str]:
        if chunk.removeprefix(" ").isalpha():
            return [chunk]
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids, batching words with the same segment tree width."""
        data, offsets = _get_bytes_and_offsets(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        for token, token_id in self.special_ids.items():
            is_special = pc.equal(words, token).to_numpy(zero_copy_only=False)
            symbols[np.repeat(is_special, np.diff(offsets))] = -1
            symbols[offsets[:-1][is_special]], lengths[is_special] = token_id, 1
        # Pad each word with a sentinel at both ends so merges cannot cross word boundaries.
        depths = np.ceil(np.log2(lengths + 2)).astype(int)
        for depth in np.unique(depths):
            word_indices = np.flatnonzero(depths == depth)
            positions = np.arange(1 << depth) - 1
            has_symbol = (positions >= 0) & (positions < lengths[word_indices, None])
            symbol_indices = (offsets[word_indices, None] + positions)[has_symbol]
            padded_words = np.full(has_symbol.shape, -1, np.int64)
            padded_words[has_symbol] = symbols[symbol_indices]
            self._merge(padded_words)
            symbols[symbol_indices] = padded_words[has_symbol]
        return to_list_array(
            symbols[symbols >= 0], sizes_to_offsets(symbols >= 0)[offsets]
        )

    def _merge(self, padded_words: np.ndarray) -> None:
        """Apply all merges to each row of symbols in place, marking removed symbols with -1."""
        num_words, width = padded_words.shape
        symbols = padded_words.ravel()
        positions = np.arange(padded_words.size)
        prev_pos, next_pos = positions - 1, positions + 1
        trees = _BatchedMinSegmentTree(
            self._leaves(symbols, np.roll(symbols, -1), positions % width).reshape(
                num_words, width
            )
        )
        active_rows = np.arange(num_words)
        while (
            len(active_rows := active_rows[trees.roots(active_rows) != NO_MERGE])
            >= VECTORIZATION_THRESHOLD
        ):
            rank, position = np.divmod(trees.roots(active_rows), 1 << POSITION_BITS)
            left = active_rows * width + position
            right = next_pos[left]
            symbols[left], symbols[right] = self.merge_results[rank], -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left, right])
            tree, leaf = np.divmod(changed, width)
            trees.update(
                tree,
                leaf,
                self._leaves(symbols[changed], symbols[next_pos[changed]], leaf),
            )
        for row in active_rows:
            self._merge_alone(padded_words[row], trees.single(row))

    def _merge_alone(self, row: np.ndarray, tree: _MinSegmentTree) -> None:
        """Apply one word's remaining merges with scalar operations.

        Used when too few words remain to benefit from vectorization, e.g. a single 1 MB word.
        """
        positions = np.concatenate([[0], np.flatnonzero(row >= 0), [len(row) - 1]])
        links = np.zeros((2, len(row)), np.int32)
        links[0, positions[1:]], links[1, positions[:-1]] = (
            positions[:-1],
            positions[1:],
        )
        symbols, prev_pos, next_pos = map(memoryview, (row, *links))
        ranks = self._ranks
        get_merged_id = self.merge_results.item
        while (root := tree.root()) != NO_MERGE:
            rank, left = divmod(root, 1 << POSITION_BITS)
            right = next_pos[left]
            symbols[left], symbols[right] = get_merged_id(rank), -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for leaf in (right, prev_pos[left], left):
                rank = ranks.get((symbols[leaf], symbols[next_pos[leaf]]))
                tree.update(
                    leaf, NO_MERGE if rank is None else rank << POSITION_BITS | leaf
                )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        leaves = np.full(len(left), NO_MERGE)
        pairs = np.flatnonzero((left >= 0) & (right >= 0))
        ranks = self.merge_pairs.get_indexer(
            left[pairs] * len(self.token_bytes) + right[pairs]
        )
        leaves[pairs] = np.where(
            ranks < 0, NO_MERGE, ranks << POSITION_BITS | positions[pairs]
        )
        return leaves


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous bytes and the zero-based offsets into them."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_at_word_boundaries(texts: pa.Array) -> TokenizedTexts:
    """Split texts before each space that starts a word, where ``WORD_PATTERN`` also splits."""
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def load_codec(spark: SparkSession, path: str) -> BytePairCodec:
    """Load a byte-level BPE from a ``tokenizers`` JSON file on any Spark-supported file system.

    Truncation, padding and post-processing settings are ignored.
    """
    spec = json.loads(storage.read_bytes(spark, path))
    _validate_tokenizer_spec(spec)
    vocab = spec["model"]["vocab"]
    alphabet = _byte_level_alphabet()
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        id_: token.translate(byte_decoder).encode("latin-1")
        for token, id_ in vocab.items()
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
    vocab_size = max(id_to_bytes) + 1
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    ]
    return BytePairCodec(
        token_bytes=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(vocab_size)], pa.binary()
        ),
        byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
        merge_pairs=pd.Index(
            [vocab[left] * vocab_size + vocab[right] for left, right in merges], "int64"
        ),
        merge_results=np.array(
            [vocab[left + right] for left, right in merges], np.int32
        ),
        special_ids=special_ids,
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
    )
    if not is_supported:
        raise ValueError(
            "only a byte-level BPE without normalisation or affixes is supported"
        )
    for token in spec["added_tokens"]:
        has_options = token["lstrip"] or token["rstrip"] or token["single_word"]
        if has_options or " " in token["content"] or token["content"].isalpha():
            raise ValueError(
                f"the added token {token['content']!r} is not a plain marker"
            )


def _byte_level_alphabet() -> list[str]:
    """Return the character that represents each byte in vocabulary files.

    Printable non-space bytes map to themselves; the rest map to code points starting at U+0100.
    """
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, verify: bool = False
) -> DataFrame:
    """Append untruncated ``token_ids`` for each ``text``, and ``round_trips`` if ``verify`` is set.

    Special tokens are never added, but any that appear in the text map to their ids. Null or empty
    text yields an empty list. Merges of equal rank are applied leftmost first. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output.
    """
    if verify:
        result_schema = "token_ids array<int>, round_trips boolean"
        return with_struct_fields(
            docs, map_texts(F.col("text"), codec.encode_and_verify, result_schema)
        )
    return docs.withColumn(
        "token_ids", map_texts(F.col("text"), codec.encode, "array<int>")
    )


def decode_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """

    def drop_invalid_ids(ids: pa.ListArray) -> pa.ListArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(codec.token_bytes))
        return to_list_array(
            flat_ids[is_valid],
            sizes_to_offsets(is_valid)[sizes_to_offsets(_list_lengths(ids))],
        )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch, _list_lengths(batch), CHUNK_BYTES // 4):
                yield codec.decode(drop_invalid_ids(chunk))

    return docs.withColumn("decoded", decode("token_ids"))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
