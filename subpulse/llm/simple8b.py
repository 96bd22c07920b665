"""Simple-8b coding of non-negative integers: each 64-bit word holds as many equal-width values as fit.

The top four bits of a word select one of 14 layouts; the other 60 bits hold the values, first value
lowest. Values are cut into blocks of ``BLOCK``. Each block starts a new word, and the offset of its
first word is kept, so blocks can be read singly. A value too wide to share a word escapes into a
word of its own. Both directions work on whole arrays.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK = 1024


def block_sizes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the blocks of lists with these lengths, list by list, and each list's number of blocks."""
    blocks = -(-lengths // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK, np.int64)
    last = np.cumsum(blocks)[blocks > 0] - 1
    sizes[last] = (lengths - (blocks - 1) * BLOCK)[blocks > 0]
    return sizes, blocks


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code lists that lie on end in ``values``; gives the words and each block's first word."""
    n = len(values)
    sizes, _ = block_sizes(lengths)
    ends = np.repeat(np.cumsum(sizes), sizes)
    # The first layout that is wide enough for each value; zeros between the blocks fit any.
    at = np.arange(n) + np.repeat(np.arange(len(sizes)) * COUNTS[0], sizes)
    need = np.zeros(n, np.uint8)
    for width in WIDTHS[:-1]:
        need += values >= np.uint64(1 << int(width))
    most = np.zeros(n + (len(sizes) + 1) * COUNTS[0], np.uint8)
    most[at] = need
    # A word takes the layout of the longest run from its first value on that is narrow enough.
    layout, span = np.full(len(most), len(COUNTS) - 1, np.uint8), 1
    for k in range(len(COUNTS) - 2, -1, -1):
        while 2 * span <= COUNTS[k]:
            most, span = np.maximum(most[:-span], most[span:]), 2 * span
        run = np.maximum(most[: len(most) - COUNTS[k] + span], most[COUNTS[k] - span :])
        np.copyto(layout[: len(run)], k, where=run <= k)
    layout = layout[at]
    take = np.minimum(COUNTS[layout], ends - np.arange(n))
    # Blocks start words of their own, so all blocks go from word to word together.
    begins, at = np.zeros(n, bool), np.cumsum(sizes) - sizes
    while len(at):
        begins[at] = True
        after = at + take[at]
        at = after[after < ends[at]]
    starts = np.flatnonzero(begins)
    words = layout[starts].astype(np.uint64) << np.uint64(60)
    padded = np.append(values, np.zeros(COUNTS[0], np.uint64))
    for k, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        rows = np.flatnonzero(layout[starts] == k)
        at, stop = starts[rows], ends[starts[rows]]
        for i in range(count if len(rows) else 0):
            words[rows] |= np.where(at + i < stop, padded[at + i], np.uint64(0)) << np.uint64(i * width)
    return words, np.searchsorted(starts, np.cumsum(sizes) - sizes)


def decode(words: np.ndarray, block_at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of blocks that start at the words ``block_at`` and hold ``sizes`` values."""
    layout = (words >> np.uint64(60)).astype(np.int64)
    full = np.append(0, np.cumsum(COUNTS[layout]))
    in_block = np.diff(np.append(block_at, len(words)))
    before = full[:-1] - np.repeat(full[block_at], in_block)
    held = np.minimum(COUNTS[layout], np.repeat(sizes, in_block) - before)
    to = np.repeat(np.cumsum(sizes) - sizes, in_block) + before
    values = np.zeros(int(sizes.sum()), np.uint64)
    for k, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        rows = np.flatnonzero(layout == k)
        if len(rows):
            places = np.arange(count)
            mask = np.uint64((1 << int(width)) - 1)
            found = (words[rows, None] >> (places * width).astype(np.uint64)) & mask
            real = places < held[rows, None]
            values[(to[rows, None] + places)[real]] = found[real]
    return values
