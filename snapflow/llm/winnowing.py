"""Text-level helpers for substring deduplication: seed selection by winnowing and seed extension."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile
from operator import eq

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 16_384

Span = tuple[int, int]


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def span_digests(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of the words in each `[start, end)` span."""
    spans = map(slice, (starts * 8).tolist(), (ends * 8).tolist())
    digests = map(xxhash.xxh3_64_intdigest, map(hashes.tobytes().__getitem__, spans))
    return np.fromiter(digests, np.uint64).view(np.int64)


def winnow(hashes: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    """Return a text's seeds as an array with rows `anchor`, `context`, `start`, `at` and `end`.

    Each sliding window of `window` words selects its minimum-hash n-gram of `anchor_words` words as
    an anchor, so identical windows select the same one (Schleimer et al., 2003). A seed is an anchor
    at word offset `at`. Its context, from `start` to `end`, covers all windows that selected it.
    """
    if len(hashes) < window:
        return np.empty((5, 0), np.int64)
    factors = np.full(anchor_words, _MULTIPLIER).cumprod()
    ngram_hashes = (sliding_window_view(hashes, anchor_words) @ factors).view(np.int64)
    windows = sliding_window_view(ngram_hashes, window - anchor_words + 1)
    min_offsets = np.arange(len(windows))
    for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        min_offsets[batch] += windows[batch].argmin(axis=1)
    starts = np.flatnonzero(np.diff(min_offsets, prepend=-1))
    ends = np.append(starts[1:], len(min_offsets)) + window - 1
    offsets = min_offsets[starts]
    return np.stack(
        [
            ngram_hashes[offsets],
            span_digests(hashes, starts, ends),
            starts,
            offsets,
            ends,
        ]
    )


def extend(seeds: Sequence[dict], window: int) -> Iterator[tuple[dict, Span]]:
    """Extend one anchor's seeds into spans of at least `window` words found in an earlier document.

    The `words` of two contexts are compared outwards from the anchor up to the first mismatch.
    """
    seen_contexts = []
    for seed in sorted(seeds, key=lambda seed: seed["doc_id"]):
        words = seed["words"].split()
        anchor_offset = seed["at"] - seed["start"]
        left = words[:anchor_offset][::-1]
        right = words[anchor_offset:]
        longest_left = longest_right = 0
        for doc_id, other_left, other_right in seen_contexts:
            if doc_id == seed["doc_id"] or longest_left + longest_right == len(words):
                break
            left_len = _common_prefix_length(left, other_left)
            right_len = _common_prefix_length(right, other_right)
            if left_len + right_len >= window:
                longest_left = max(longest_left, left_len)
                longest_right = max(longest_right, right_len)
        if longest_left + longest_right:
            yield seed, (seed["at"] - longest_left, seed["at"] + longest_right)
        seen_contexts.append((seed["doc_id"], left, right))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge any that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))
