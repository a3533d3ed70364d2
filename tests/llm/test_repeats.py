"""Periodic runs against a plain comparison of all words with those one period on. All texts are made up."""

import random
import re

import numpy as np
import pytest

from playlens.llm import repeats


def brute(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(min_length, min_periods * period) and (i, length) not in {f[:2] for f in found}:
                found.append((i, length, period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(r: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < r.choice([0, 3, 20, 60, 150]):
        words += [r.choice("abcdefgh"[:r.choice([1, 2, 8])]) for _ in range(r.randint(1, 9))] * r.choice([1, 1, 2, 4, 5, 9])
    return words


@pytest.mark.parametrize("min_length, min_periods", [(6, 4), (2, 2), (5, 3)])
def test_runs_of_small_alphabets(min_length, min_periods):
    r = random.Random(min_length)
    for _ in range(100):
        texts = [repetitive(r) for _ in range(r.randint(1, 12))]
        symbols = np.array([ord(w) - 97 for words in texts for w in words], np.int64)
        found = repeats.find_runs(symbols, np.array([len(words) for words in texts]), min_length, min_periods)
        assert [tuple(f) for f in found.tolist()] == [(i, *run) for i, words in enumerate(texts) for run in brute(words, min_length, min_periods)]


def test_runs_of_a_table(spark):
    r = random.Random(3)
    texts = [None, "", " \n", "one", "a b c " * 5000, "x" * 100_000, "a b a b a b\ta b a b  a b c",
             *[" ".join(repetitive(r)) for _ in range(40)]]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id int, text string, runs int").coalesce(1)
    found = repeats.with_runs(rows)
    assert found.columns == ["doc_id", "text", "runs", "repeats"]
    got = found.collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", row.text or "") if w]
        runs = brute(words, 6, 4) if len(words) < 10_000 else [(0, 15_000, 3)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.repeats.runs] == runs
        assert row.repeats.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repeats.with_runs(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeats.with_runs(rows, min_periods=1)


def test_blocks_do_not_change_the_runs(monkeypatch):
    texts = ["a b " * 8, None, "c " * 30, "d e f"]
    whole = repeats.runs_of_texts(texts, 6, 4)
    monkeypatch.setattr(repeats, "BLOCK_WORDS", 1)
    monkeypatch.setattr(repeats, "TESTED", 1)
    assert repeats.runs_of_texts(texts, 6, 4) == whole
