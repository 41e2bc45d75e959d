"""Word-level edit distance: locality-sensitive hashing (LSH) and exact computation.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk. Each step emits the
current word, then advances or stays based on a random bit determined by the step and that word. Two
walks misaligned by an edit soon realign, so a small edit distance gives a small Hamming distance.
Keys sampled from a few coordinates then have a good chance of colliding (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from curbside.llm.batches import HASH_MULTIPLIER

KEYS_PER_WALK = 4
COORDINATES_PER_KEY = 3
# Number of embedded words held in memory per batch.
EMBEDDING_CELLS = 2 << 20
# Number of edited passages used to estimate recall, and number of walks added per iteration.
TRIALS, WALKS_PER_TRY = 1000, 4


@dataclass(frozen=True)
class Embeddings:
    """Independent random walks over windows of ``width`` words, each sampled into several keys.

    ``coins[step, walk]`` is an odd multiplier; the top bit of its product with a word decides
    whether the walk advances. ``coordinates[walk, key]`` lists the steps sampled for a key.
    """

    width: int
    coins: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> Embeddings:
        """Generate random walks with two steps per word, the expected number needed to advance.

        Each key's coordinates are stratified across the full length of its walk.
        """
        n_steps = 2 * width
        multipliers = rng.integers(
            0, 2**32, (n_steps, n_walks), np.uint32
        ) | np.uint32(1)
        jitter = rng.random((n_walks, KEYS_PER_WALK, COORDINATES_PER_KEY))
        coordinates = (
            (np.arange(COORDINATES_PER_KEY) + jitter) * n_steps / COORDINATES_PER_KEY
        )
        return cls(width, multipliers, coordinates.astype(int))

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``starts`` and its LSH keys, with one column per window."""
        batch_size = max(1, EMBEDDING_CELLS // self.coins.size)
        for offset in range(0, len(starts), batch_size):
            batch_slice = slice(offset, offset + batch_size)
            yield batch_slice, self._sample(self._embed(words, starts[batch_slice]))

    def _embed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the word each walk emits at each step, zero-padded past the end of its window."""
        windows = words.take(starts[:, None] + np.arange(self.width + 1), mode="clip")
        windows = windows.astype(np.uint32)
        windows[:, -1] = 0
        n_steps, n_walks = self.coins.shape
        positions = np.tile(np.arange(len(starts)) * (self.width + 1), (n_walks, 1))
        embedded = np.empty((n_steps, n_walks, len(starts)), np.uint32)
        for step_words, multipliers in zip(embedded, self.coins):
            windows.take(positions, out=step_words, mode="clip")
            positions += (step_words * multipliers[:, None]) >> 31
        return embedded

    def _sample(self, embedded: np.ndarray) -> np.ndarray:
        _, n_walks, n_windows = embedded.shape
        walk_indices = np.arange(n_walks)[:, None]
        keys = np.arange(n_walks * KEYS_PER_WALK, dtype=np.uint64).reshape(
            n_walks, KEYS_PER_WALK, 1
        )
        for step_indices in np.moveaxis(self.coordinates, 2, 0):
            keys = keys * HASH_MULTIPLIER + embedded[step_indices, walk_indices]
        return keys.reshape(-1, n_windows)


def embeddings_for_recall(width: int, n_edits: int, recall: float) -> Embeddings:
    """Generate enough walks to reach ``recall`` on passages with ``n_edits`` random edits."""
    rng = np.random.default_rng([width, n_edits])
    passages = rng.integers(1, 2**32, (TRIALS, width + n_edits), np.uint64)
    edited = np.array(
        [_apply_random_edits(passage, width, n_edits, rng) for passage in passages],
        np.uint64,
    )
    word_arrays, unmatched, walk_batches = (
        (passages[:, :width].ravel(), edited.ravel()),
        np.arange(TRIALS),
        [],
    )
    while len(unmatched) > (1 - recall) * TRIALS or not walk_batches:
        walk_batches.append(Embeddings.draw(width, WALKS_PER_TRY, rng))
        original_keys, edited_keys = (
            np.hstack(
                [keys for _, keys in walk_batches[-1].keys(words, unmatched * width)]
            )
            for words in word_arrays
        )
        unmatched = unmatched[~(original_keys == edited_keys).any(axis=0)]
    multipliers = np.hstack([batch.coins for batch in walk_batches])
    return Embeddings(
        width, multipliers, np.vstack([batch.coordinates for batch in walk_batches])
    )


def _apply_random_edits(
    passage: np.ndarray, width: int, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return the first ``width`` words after ``n_edits`` random deletions, substitutions or insertions."""
    words = passage.tolist()
    for position in sorted(rng.choice(width, n_edits, replace=False), reverse=True):
        new_word = int(rng.integers(1, 2**32))
        words[position : position + 1] = ([], [new_word], [words[position], new_word])[
            new_word % 3
        ]
    return words[:width]


def find_best_substring_match(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``words`` closest to ``pattern``.

    Ties go to the earliest end. Uses the bit-parallel algorithm of Myers (1999), which stores a
    column of the distance matrix as bit vectors of deltas: ``vp`` and ``vn`` mark positive and
    negative vertical deltas, and ``hp`` and ``hn`` mark the horizontal ones.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = diagonal_zero & vp
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = hp << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
