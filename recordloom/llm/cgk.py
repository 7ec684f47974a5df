"""Find benchmark items in texts by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a shared random bit per step and symbol decides whether to
advance. Two walks misaligned by an edit soon realign, so a small edit distance becomes a small
Hamming distance, which is detected by sampling a few steps (Zhang and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from recordloom.llm.batches import concat_ranges, slice_by_weight
from recordloom.llm.hashing import rolling_hashes, mix64, hash_words

# Typographic quotes, dashes and spaces that editors substitute for their ASCII equivalents.
_TYPOGRAPHIC_MARKS = "‘’‚“”„«»–—…¿¡ "
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Minimum search window size, as a fraction of the words in an item (or in a long item's chunk).
_WINDOW_FRACTION = 0.8
# In longer windows, two walks drift so far apart that their samples rarely match.
_MAX_WINDOW_SIZE = 128
_TRIALS = 1_000
_MAX_WALKS = 1_000
_CELLS_PER_STEP = 1 << 20


def hash_normalized_words(text: str) -> np.ndarray:
    """Hash each word of a text, ignoring case and punctuation."""
    text = text.casefold()
    for mark in _TYPOGRAPHIC_MARKS:
        text = text.replace(mark, " ")
    return hash_words(text.encode().translate(_PUNCTUATION_TO_SPACE).split())


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and target recall for the item search.

    A passage matches if its edit distance (insertions, deletions and substitutions) is at most
    ``edit_percent`` of the item's word count, rounded down. Matches at the maximum distance are
    found with probability ``recall``; exact matches are always found. Items shorter than
    ``min_words`` are ignored because they would match by chance.
    """

    edit_percent: int = 15
    recall: float = 0.99
    min_words: int = 5
    samples_per_walk: int = 12
    steps_per_sample: int = 3

    def max_edits(self, n_words):
        return n_words * self.edit_percent // 100

    def keys(
        self, words: np.ndarray, starts: np.ndarray, size: int, walk: int
    ) -> np.ndarray:
        """Embed the windows of ``size`` words at ``starts``, and hash each sample of steps."""
        # A walk advances every other step on average, so 2 * size steps nearly cover the window.
        n_steps = 2 * size
        shape = (self.steps_per_sample, self.samples_per_walk)
        n_draws = n_steps + np.prod(shape)
        draws = hash_words([f"{size} {walk} {n}".encode() for n in range(n_draws)])
        embedded = np.empty((n_steps, len(starts)), np.uint64)
        positions, last = starts.copy(), starts + size - 1
        for step, multiplier in enumerate(draws[:n_steps] | np.uint64(1)):
            embedded[step] = words[positions]
            positions += ((embedded[step] * multiplier).view(np.int64) < 0) & (
                positions < last
            )

        # Sample one step per segment of the walk, so that a sample rarely reads a word twice.
        offsets = draws[n_steps:].reshape(shape) % np.uint64(n_steps)
        sampled = (
            np.arange(shape[0])[:, None] * n_steps + offsets.astype(np.int64)
        ) // shape[0]
        keys = draws[-self.samples_per_walk :, None]
        for steps in sampled:
            keys = mix64(keys + embedded[steps])
        return keys

    def walks_needed(self, size: int, n_words: int) -> int:
        """Simulate random edits to estimate how many walks reach the recall for ``n_words``."""
        rng = np.random.default_rng(size)
        n_edits = self.max_edits(n_words)
        n_trials = max(100, min(_TRIALS, _CELLS_PER_STEP // n_words))
        items = rng.integers(1 << 64, size=(n_trials, n_words), dtype=np.uint64)
        edited = [_apply_random_edits(item, n_edits, rng) for item in items]
        padding = rng.integers(1 << 64, size=n_edits, dtype=np.uint64)
        prefixes = [np.concatenate([words, padding])[:size] for words in edited]
        suffixes = [np.concatenate([padding, words])[-size:] for words in edited]
        windows = np.ravel([[items[:, :size], items[:, -size:]], [prefixes, suffixes]])
        found = np.zeros(n_trials, bool)
        for walk in range(_MAX_WALKS):
            keys = self.keys(windows, np.arange(0, len(windows), size), size, walk)
            keys = keys.reshape(-1, 2, 2, n_trials)
            found |= (keys[:, 0] == keys[:, 1]).any(axis=(0, 1))
            if found.mean() >= self.recall:
                return walk + 1
        raise ValueError(
            f"a recall of {self.recall} is out of reach at {n_edits} edits"
        )


class ItemIndex:
    """An LSH index over a bounded set of items, with one hash table per window size.

    Long items are indexed as consecutive chunks. In any match, at least one chunk has no more than
    its proportional share of the edits, so recall is preserved. Candidates are then verified
    against the whole item.
    """

    def __init__(self, items: Sequence[np.ndarray], config: MatchConfig) -> None:
        self._items, self._matching = items, config
        chunks = [
            (item_id, chunk)
            for item_id, item in enumerate(items)
            if len(item) >= max(1, config.min_words)
            for chunk in np.array_split(item, -(-len(item) // _MAX_WINDOW_SIZE))
        ]
        lengths = np.array([len(chunk) for _, chunk in chunks], np.int64)
        remaining, self._tables = np.arange(len(chunks)), []
        while len(remaining):
            in_range = lengths[remaining] * _WINDOW_FRACTION <= lengths[remaining].min()
            self._tables.append(
                _HashTable([chunks[n] for n in remaining[in_range]], config)
            )
            remaining = remaining[~in_range]

    def search(
        self, texts: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, edit distance, end offset) for each pair's best match."""
        # Pad each text so windows can extend past it, since a match can be shorter than its item.
        padding = np.zeros(
            max((table.max_edits for table in self._tables), default=0), np.uint64
        )
        words = np.concatenate(
            [part for text in texts for part in (padding, text, padding)]
        )
        bounds = np.cumsum([0, *(len(text) + 2 * len(padding) for text in texts)])
        spans = np.column_stack([bounds[:-1] + len(padding), bounds[1:] - len(padding)])
        bigrams = rolling_hashes(words, 2)

        def to_text_ids(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(bounds, positions, side="right") - 1

        collisions = defaultdict(list)
        for table in self._tables:
            starts = table.plausible_starts(bigrams, len(words))
            starts = starts[starts + table.size <= bounds[to_text_ids(starts) + 1]]
            items, starts = table.candidates(words, starts)
            items, offsets = np.unique(items, return_index=True)
            for item, item_starts in zip(items.tolist(), np.split(starts, offsets[1:])):
                collisions[item].append(item_starts)
        for item, parts in collisions.items():
            starts = np.concatenate(parts)
            for text, hit in self._verify(
                item, words, spans, to_text_ids(starts), starts
            ).items():
                yield text, item, *hit

    def _verify(
        self,
        item_id: int,
        words: np.ndarray,
        spans: np.ndarray,
        text_ids: np.ndarray,
        starts: np.ndarray,
    ) -> dict[int, list[int]]:
        """Align the whole item around its candidate windows and return the best match per text."""
        item, best = self._items[item_id], {}
        max_length = len(item) + self._matching.max_edits(len(item))
        regions = starts - (starts - spans[text_ids, 0]) % max_length
        long_enough = (
            spans[text_ids, 1] - spans[text_ids, 0] >= 2 * len(item) - max_length
        )
        text_ids, regions = np.unique(
            [text_ids[long_enough], regions[long_enough]], axis=1
        )
        begins = np.maximum(regions - max_length, spans[text_ids, 0])
        ends = np.minimum(regions + 2 * max_length, spans[text_ids, 1])
        for batch in slice_by_weight(
            np.full(len(regions), 3 * max_length), _CELLS_PER_STEP
        ):
            n_edits, match_ends = find_closest_passages(
                item, words, begins[batch], ends[batch]
            )
            hits = np.column_stack(
                [text_ids[batch], n_edits, match_ends - spans[text_ids[batch], 0]]
            )
            for text_id, *hit in hits[n_edits <= max_length - len(item)].tolist():
                best[text_id] = min(hit, best.get(text_id, hit))
        return best


def find_closest_passages(
    item: np.ndarray, words: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact edit distance and end offset of the closest passage in each word range."""
    columns = np.arange((ends - begins).max() + 1, dtype=np.int32)
    segments = words.take(begins[:, None] + columns[:-1], mode="clip")
    distances = np.zeros((len(begins), len(columns)), np.int32)
    for word in item:
        substitution_costs = distances[:, :-1] + (segments != word)
        distances += 1
        np.minimum(distances[:, 1:], substitution_costs, out=distances[:, 1:])
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
    distances[columns > (ends - begins)[:, None]] = len(item)
    return distances.min(axis=1), begins + distances.argmin(axis=1)


class _HashTable:
    """LSH keys for chunks of similar length, each indexed by a prefix and suffix that cover it."""

    def __init__(
        self, item_chunks: list[tuple[int, np.ndarray]], config: MatchConfig
    ) -> None:
        item_ids, chunks = zip(*item_chunks)
        lengths = [len(chunk) for chunk in chunks]
        self._matching, self.size = config, min(lengths)
        self.max_edits = config.max_edits(max(lengths))
        self._n_walks = config.walks_needed(self.size, max(lengths))
        self._word_pairs = _BitSet(
            np.concatenate([rolling_hashes(chunk, 2) for chunk in chunks])
        )

        windows = np.ravel(
            [(chunk[: self.size], chunk[-self.size :]) for chunk in chunks]
        )
        starts = np.arange(0, len(windows), self.size)
        keys = np.ravel(
            [config.keys(windows, starts, self.size, n) for n in range(self._n_walks)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._known_keys = _BitSet(keys)
        self._owners = np.array(item_ids, np.int32)[order % len(starts) // 2]

    def plausible_starts(self, bigrams: np.ndarray, n_words: int) -> np.ndarray:
        """Return the starts of windows that contain enough indexed bigrams to be a match.

        An edit changes at most two bigrams, so this prefilter has no false negatives.
        """
        cum_hits = np.append(0, np.cumsum(self._word_pairs.holds(bigrams)))
        n_hits = (
            cum_hits[self.size - 1 : n_words]
            - cum_hits[: max(0, n_words - self.size + 1)]
        )
        return np.flatnonzero(n_hits >= self.size - 1 - 2 * self.max_edits)

    def candidates(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item ids and window starts that share a key, sorted by item in each batch."""
        pairs = [np.empty(0, np.int64)]
        for batch in slice_by_weight(
            np.full(len(starts), 2 * self.size), _CELLS_PER_STEP
        ):
            hits = [
                self._collisions(words, starts[batch], walk)
                for walk in range(self._n_walks)
            ]
            pairs.append(np.unique(np.concatenate(hits)))
        return np.divmod(np.concatenate(pairs), max(1, len(words)))

    def _collisions(
        self, words: np.ndarray, starts: np.ndarray, walk: int
    ) -> np.ndarray:
        keys = self._matching.keys(words, starts, self.size, walk).ravel()
        hits = np.flatnonzero(self._known_keys.holds(keys))
        offsets = np.searchsorted(self._keys, keys[hits])
        n_matches = np.searchsorted(self._keys, keys[hits], side="right") - offsets
        item_ids = self._owners[concat_ranges(offsets, n_matches)].astype(np.int64)
        return item_ids * len(words) + np.repeat(starts[hits % len(starts)], n_matches)


class _BitSet:
    """An approximate set of hashes with a false positive rate of about 1 in 30."""

    def __init__(self, hashes: np.ndarray) -> None:
        n_bits = max(8, (24 * len(hashes)).bit_length())
        self._shift = np.uint64(64 - n_bits)
        flags = np.zeros(1 << n_bits, bool)
        flags[hashes >> self._shift] = True
        self._bytes = np.packbits(flags, bitorder="little")

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        positions = (hashes >> self._shift).view(np.int64)
        return self._bytes[positions >> 3] >> (positions.astype(np.uint8) & 7) & 1


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the words with insertions, deletions and substitutions at random positions."""
    positions = rng.choice(len(words), n_edits, replace=False)
    repeats = np.ones(len(words), np.int64)
    repeats[positions] = rng.integers(3, size=n_edits)
    edited = np.repeat(words, repeats)
    changed = positions[repeats[positions] > 0]
    new_words = rng.integers(1 << 64, size=len(changed), dtype=np.uint64)
    edited[np.cumsum(repeats)[changed] - 1] = new_words
    return edited
