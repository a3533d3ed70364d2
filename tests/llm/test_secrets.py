"""Secrets by pattern and entropy against a plain search with character counts. All secrets here are made up."""

import math
import random
import re
from collections import Counter

import pytest

from playlens.llm import secrets


def brute_entropy(value: str, window: int) -> float:
    parts = [value[i:i + window] for i in range(len(value) - window + 1)]
    return max(-sum(c / window * math.log2(c / window) for c in Counter(p).values()) for p in parts)


def brute(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), m.end(), "assign") for m in re.finditer(secrets.ASSIGNED, text, re.ASCII) if len(m[2]) >= 8]
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
        found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    for each in secrets.CLASSES:
        for m in re.finditer(f"[{each.alphabet}]+", text):
            if (len(m[0]) >= each.window and all(re.search(p, m[0]) for p in each.must_have)
                    and not any(re.search(p, m[0]) for p in secrets.ALLOWED)
                    and not any(s < m.end() and e > m.start() for s, e, _ in found)
                    and brute_entropy(m[0], each.window) >= each.entropy - 1e-9):
                found.append((m.start(), m.end(), each.kind))
    kinds = ["assign", "access", "hex", *[c.kind for c in secrets.CLASSES]]
    return sorted(found, key=lambda s: (s[0], kinds.index(s[2])))


def made_up(seed: int, n: int, letters: str) -> str:
    r = random.Random(seed)
    return "".join(r.choice(letters) for _ in range(n))


HEX = "0123456789abcdef"
MIXED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
TEXTS = [
    None, "", "plain words and nothing else", "ünï 😀 token = \"" + made_up(1, 40, HEX) + "\" wörter",
    "PassWord: short then passwd:longenough1 api_key='abc12345' API-KEY=abc12345",
    "token= secret: abcdefgh12", "token = " * 50, "AKIA" + made_up(2, 16, "ABCDEFGHIJ0123456789") + " AKIASHORT AKIA",
    "😀" + made_up(3, 31, HEX) + " " + made_up(4, 32, HEX) + made_up(5, 24, HEX).upper(),
    "key " + made_up(6, 44, MIXED) + " and " + made_up(7, 36, MIXED[:62]) + "\n" + made_up(8, 300, MIXED),
    "getUserAccountByIdentifierAndName2 /usr/local/Share/python3/site-packages/Module " + "aB1" * 20,
    "123e4567-e89b-12d3-a456-426614174000 Example" + made_up(9, 30, MIXED[:62]) + " 9807915762804490980791576280449",
    " ".join(made_up(i, 18 + i % 30, HEX if i % 2 else MIXED) for i in range(700)), "x" * 100_000,
]


def test_secrets_match_a_plain_search(spark):
    rows = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] * 2, "doc_id int, text string, _spans string, start string")
    found = secrets.find_secrets(rows)
    assert found.columns == ["doc_id", "text", "_spans", "start", "secrets"]
    got = found.collect()
    assert len(got) == 2 * len(TEXTS)
    for row in got:
        assert [tuple(s) for s in row.secrets] == brute(row.text), row.doc_id
    assert secrets.find_secrets(rows.limit(0)).count() == 0
    kinds = {s.kind for row in got for s in row.secrets}
    assert kinds == {"assign", "access", "hex", "hex_entropy", "mixed_entropy"}


def test_random_strings_are_told_from_names(spark):
    keys = [made_up(i, 40, MIXED[:62]) for i in range(300)]
    names = ["".join(w.title() for w in (made_up(i, 6, "aeioulnrst"), made_up(i + 1, 7, "aeioulnrst"), made_up(i + 2, 8, "aeioulnrst"))) + "2"
             for i in range(300)]
    rows = spark.createDataFrame([(True, k) for k in keys] + [(False, n) for n in names], "key boolean, text string")
    found = secrets.find_secrets(rows).selectExpr("key", "size(secrets) > 0 AS found").groupBy("key").agg({"found": "count_if"}).collect()
    shares = {r[0]: r[1] / 300 for r in found}
    assert shares[True] > 0.99 and shares[False] < 0.01


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 1000])
def test_running_sums(spark, count):
    rows = spark.range(1).selectExpr(f"transform(slice(sequence(1, 2000), 1, {count}), v -> v % 7) AS v")
    if count:
        values = rows.first().v
        got = rows.select(secrets.running_sums(rows.v)).first()[0]
        assert got == [sum(values[:i + 1]) for i in range(count)]
