"""Periodic runs in texts: stretches in which the same few words come over and over.

A run of period q ends in a square, q words that occur twice, which the word after it breaks. Suffixes that begin
q words apart there agree on exactly these q words. So for each interval of the suffix array whose suffixes share
their first q words (an LCP interval), the test looks whether the suffix q words before or after one of them lies in the
interval too, but in another of its children. It is enough to ask the suffixes outside the largest child, which keeps the
work near-linear in the text. Each square found is then rotated to the left for as long as it stays one; squares
that come to the same stretch are one run.

The suffix arrays of many texts are built together, in plain arrays, and each text's words count as symbols of its own. The
ranks of the steps that sort the suffixes are kept: equal ranks tell equal stretches of 1, 2, 4, ... words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are worked on in blocks of about so many words; a longer text is a block of its own.
BLOCK_WORDS = 200_000
#: So many suffixes are tested at a time.
TESTED = 1_000_000

RESULT = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                    ("collapsed", pa.string())])


def stretch_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... symbols from each position, until all are unique.

    A rank is the place in sorted order of the first stretch of its kind, so the last ranks invert the suffix
    array. The last symbol must be unique.
    """
    order = np.argsort(symbols, kind="stable")
    new = np.concatenate([[True], np.diff(symbols[order]) != 0])
    place = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int32)
    ranks[order] = np.maximum.accumulate(np.where(new, place, 0))
    found, width = [ranks], 1
    shared = ~(new & np.append(new[1:], True))
    rest = order[shared]  # positions whose stretch occurs elsewhere too
    while len(rest):
        key = (ranks[rest].astype(np.int64) << 32) | ranks[rest + width]
        by_key = np.argsort(key, kind="stable")
        rest, key = rest[by_key], key[by_key]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.concatenate([[True], (key[1:] >> 32) != (key[:-1] >> 32)])
        place = np.arange(len(rest))
        starts = np.maximum.accumulate(np.where(group, place, 0))
        ranks = ranks.copy()
        ranks[rest] = (key >> 32) + np.maximum.accumulate(np.where(new, place, 0)) - starts
        found.append(ranks)
        rest = rest[~(new & np.append(new[1:], True))]
        width *= 2
    return found


def common_prefixes(ranks: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """How many symbols each suffix of the suffix array shares with the one before it; 0 for the first."""
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for k in range(len(ranks) - 2, -1, -1):
        step = (ranks[k][left] == ranks[k][right]).astype(np.int64) << k
        left += step
        right += step
    return np.concatenate([[0], left - suffixes[:-1]])


def reach(values: np.ndarray, at: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The first position after each of ``at`` whose value is less than its ``below``; the end must have one."""
    # least[k][i] is the smallest of the 2**k values from i.
    least = [values]
    longest = int(np.diff(np.flatnonzero(np.append(values, 0) == 0), prepend=-1).max())
    while 1 << len(least) <= longest:
        half = 1 << (len(least) - 1)
        last = least[-1]
        least.append(np.minimum(last, np.append(last[half:], np.full(min(half, len(last)), -1))[:len(last)]))
    position = at + 1
    for k in range(len(least) - 1, -1, -1):
        inside = np.minimum(position, len(values) - 1)
        position = position + (((least[k][inside] >= below) & (position < len(values))).astype(np.int64) << k)
    return position


def squares(suffixes: np.ndarray, places: np.ndarray, prefixes: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that the next symbol breaks, of periods up to ``longest`` at the start.

    ``places`` inverts ``suffixes``, and ``prefixes`` are their common prefixes.
    """
    size = len(suffixes)
    split = np.flatnonzero((prefixes > 0) & (prefixes <= longest[suffixes]))
    depth = prefixes[split]
    # An interval ends where fewer symbols are shared; its children end where no more are.
    end, child_end = reach(prefixes, split, depth), reach(prefixes, split, depth + 1)
    # From right to left, the value between two suffixes belongs to the other one.
    mirrored, back = prefixes[::-1], size - 1 - split
    begin, child_begin = size - 1 - reach(mirrored, back, depth), size - 1 - reach(mirrored, back, depth + 1)
    # The children right of each split, and the one left of the first.
    first = child_begin == begin
    low = np.concatenate([split, child_begin[first]])
    high = np.concatenate([child_end, split[first]])
    begin, end, depth = (np.concatenate([v, v[first]]) for v in (begin, end, depth))
    # Leave out the largest child of each interval.
    order = np.lexsort([high - low, depth, begin])
    largest = np.append((np.diff(begin[order]) != 0) | (np.diff(depth[order]) != 0), True) if len(order) else np.zeros(0, bool)
    small = order[~largest]
    low, high, begin, end, depth = (v[small] for v in (low, high, begin, end, depth))

    found = []
    sizes = high - low
    parts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), TESTED), side="right")
    for a, b in zip(parts, np.append(parts[1:], len(sizes))):
        child = np.repeat(np.arange(a, b), sizes[a:b])
        offset = np.arange(len(child)) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b])
        suffix, period = suffixes[low[child] + offset], depth[child]
        for start, other in ((suffix, suffix + period), (suffix - period, suffix - period)):
            place = np.where(other >= 0, places[other], -1)
            apart = (place < low[child]) | (place >= high[child])
            hit = (place >= begin[child]) & (place < end[child]) & apart
            found.append(np.stack([start[hit], period[hit]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = np.unique(np.concatenate(found, axis=1), axis=1)
    return both[0], both[1]


def find_runs(symbols: np.ndarray, sizes: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows of (text, start, length, period) of all runs, by text, start and period.

    ``symbols`` holds the words of all texts end to end, as whole numbers from 0, and ``sizes`` each text's number of words.
    """
    texts = len(sizes)
    # A symbol of its own ends each text, and words of different texts are different.
    text = np.repeat(np.arange(texts), sizes + 1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    is_end = np.zeros(len(text), bool)
    is_end[begins + sizes] = True
    words = np.zeros(len(text), np.int64)
    words[~is_end] = symbols + 1
    ranks = stretch_ranks(text * (int(words.max(initial=0)) + 1) + words)
    places = ranks[-1].astype(np.int64)
    suffixes = np.empty(len(places), np.int64)
    suffixes[places] = np.arange(len(places))
    start, period = squares(suffixes, places, common_prefixes(ranks, suffixes), (sizes // min_periods)[text])
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):
        left = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (ranks[k][left] == ranks[k][left + period])
        start = np.where(same, left, start)
    length = end - start
    long_enough = length >= np.maximum(min_length, min_periods * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # A stretch also has the multiples of its period; the smallest comes first.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)]) if len(start) else np.zeros(0, bool)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort([period, start])
    start, end, period = start[order], end[order], period[order]
    return np.stack([text[start], start - begins[text[start]], end - start, period], axis=1)


def blocks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in blocks of about BLOCK_WORDS words."""
    block, size = [], 0
    for text in texts:
        # On bytes, split() parts at ASCII white space alone.
        words = (text or "").encode("utf-8", "replace").split()
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, each run cut down to its first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for _, start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8", "replace")


def runs_of_texts(texts: list[str | None], min_length: int, min_periods: int) -> pa.StructArray:
    """The runs and the collapsed text of each text."""
    runs, collapsed = [], []
    for block in blocks(texts):
        flat = np.empty(sum(map(len, block)), object)
        flat[:] = [w for words in block for w in words]
        found = find_runs(pd.factorize(flat)[0], np.array([len(words) for words in block]), min_length, min_periods)
        bounds = np.searchsorted(found[:, 0], np.arange(len(block) + 1))
        for i, words in enumerate(block):
            own = found[bounds[i]:bounds[i + 1]]
            runs.append([{"start": s, "length": n, "period": p} for _, s, n, p in own.tolist()])
            collapsed.append(collapse(words, own))
    return pa.StructArray.from_arrays([pa.array(runs, RESULT.field("runs").type), pa.array(collapsed, pa.string())], fields=list(RESULT))


def with_runs(docs: DataFrame, text: str = "text", name: str = "repeats", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Adds ``name``: each text's ``runs`` as ``(start, length, period)``, and the ``collapsed`` text.

    Words are parted by ASCII white space and counted from 0. A run is a stretch of words that repeat after ``period`` words, its
    smallest period, and that no neighbouring word continues. It has at least ``min_length`` words and ``min_periods`` periods.
    Runs are in the order of start and period. The collapsed text has the words joined by single spaces, without those
    that any run holds after its first period. Null and empty texts have no runs and collapse to an empty text. Rows are independent of each
    other; other columns are kept, but one called ``name`` is replaced.
    """
    if min_periods < 2 or min_length < 2:
        raise ValueError("a run has at least two words and two periods")

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def repeats(texts: pa.Array) -> pa.Array:
        return runs_of_texts(texts.to_pylist(), min_length, min_periods)

    return docs.withColumn(name, repeats(F.col(text)))
