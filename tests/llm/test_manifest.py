"""Merkle manifests against a plain recursive build. Rows and damage are made up."""

import hashlib
from collections import defaultdict

import pytest

from playlens.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings left and right at every level."""
    proofs, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for at, (_, leaves) in enumerate(run):
                for i in leaves:
                    proofs[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
        nodes = [(digest(*[d for d, _ in run]), [i for _, leaves in run for i in leaves]) for run in runs]
    return nodes[0][0], proofs


def brute(rows: list[tuple]) -> set:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3])))
    trees = [tree([leaf(r[:3]) for r in groups[name]]) for name in names]
    root, upper = tree([t[0] for t in trees])
    found = []
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for row, proof in zip(groups[name], proofs):
            node = leaf((row[0], row[1], row[3]))
            for left, right in proof + above:
                node = digest(left, node, right)
            found.append((row[0], leaf(row[:3]), subroot, root, tuple(proof + above), node, node == root))
    return sorted(found, key=repr)


def texts(count: int, lang: str | None, first: int = 0) -> list[tuple]:
    """Rows of id, language, text and received text; every fifth one was damaged."""
    return [(first + i, lang, f"Text {i}", f"text {i}" if i % 5 == 0 else f"Text {i}") for i in range(count)]


CASES = {
    "odd": [*texts(65, "en"), *texts(8, None, 100), *texts(9, "zß", 200), *texts(1, "", 300), *texts(3, "Z", 400),
            (None, "en", None, None), (None, None, "", None), (7, "en", "again", "again"), *[(7, "en", "Text 7", "Text 7")] * 20],
    "one row": texts(1, "en"), "one group": texts(64, None), "many groups": [r for i in range(70) for r in texts(1 + i % 3, f"g{i}", 10 * i)],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_match_a_plain_tree(spark, case):
    rows = CASES[case]
    # The fifth column's name is one that the steps use themselves.
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, lang string, text string, received string, size int").repartition(5)
    found = manifest.prove_rows(table, COLUMNS, "doc_id", "lang", {"text": "received"}).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof), r.folded_root, r.verified) for r in found]
    assert sorted(got, key=repr) == brute(rows)


def test_manifest_of_an_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.prove_rows(table, COLUMNS, "doc_id", "lang").count() == 0
