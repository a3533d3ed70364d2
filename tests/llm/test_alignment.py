"""Banded alignment and the bounds before it against a plain edit distance. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from playlens.llm import near_copies


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def changed(r: random.Random, text: str, letters: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        i = r.randint(0, len(chars))
        chars[i:i + r.randint(0, 1)] = r.choice(["", *letters])
    return "".join(chars)


def test_alignment_matches_the_edit_distance():
    r = random.Random(2)
    for _ in range(5000):
        letters = "abcd"[:r.randint(1, 4)]
        a = changed(r, "", letters, r.randint(0, 16))
        b, most = changed(r, a, letters, r.randint(0, 7)), r.randint(0, 8)
        assert near_copies.within_edits(a, b, most) == (distance(a, b) <= most), (a, b, most)


def test_bounds_exclude_no_similar_pair():
    r, words = random.Random(3), np.random.default_rng(3).integers(1, 2**63, 40).astype(np.uint64)
    texts = [[r.randrange(40) for _ in range(r.randint(20, 60))] for _ in range(15)]
    texts += [[w if r.random() > 0.15 else r.randrange(40) for w in t] for t in texts] + [[7] * 600, [7] * 500 + [3] * 90]
    sizes = np.array([len(t) for t in texts])
    flat = np.concatenate([words[t] for t in texts])
    shapes = near_copies.outlines(flat, sizes)
    n = len(texts)
    table = pa.table({"node": np.tile(np.arange(n), 2), "component": np.tile(np.arange(n), 2), "size": np.tile(sizes, 2), "inner": [False] * 2 * n,
                      "outside": [True] * n + [False] * n, "outline": [o.tobytes() for o in shapes] * 2,
                      "sketch": [5] * 2 * n, "sketches": [[i, 5, 6] for i in range(n)] * 2})
    left, right = near_copies.plausible_pairs(table, 0.8)
    found = {(a, b - n) for a, b in zip(left.tolist(), right.tolist())}
    spelt = [near_copies.spelt(words[t]) for t in texts]
    similar = {(i, j) for i in range(n) for j in range(i + 1, n)
               if near_copies.within_edits(spelt[i], spelt[j], int(0.2 * max(sizes[i], sizes[j]) + 1e-9))}
    later = table.set_column(table.column_names.index("sketch"), "sketch", pa.array([6] * 2 * n))
    assert not len(near_copies.plausible_pairs(later, 0.8)[0])
    assert similar <= found and len(similar) >= 10 and len(found) < n * (n - 1) / 4
