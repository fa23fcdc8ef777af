"""Manifests against a plain construction of the trees. All texts are made up for these tests."""

import hashlib
import random

import pytest

from txrisk.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, hash string, at int"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(leaves):
    """The root, and for each leaf the hashes beside its way up."""
    proofs, level, owner = [""] * len(leaves), list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(owner):
            proofs[i] += level[at ^ 1] if at ^ 1 < len(level) else ""
        level, owner = [_h("".join(level[i:i + 2])) for i in range(0, len(level), 2)], [at // 2 for at in owner]
    return level[0], proofs


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], {})[row[0]] = _leaf(row)
    languages = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _tree([leaf for _, leaf in sorted(groups[lang].items())]) for lang in languages}
    root, tops = _tree([trees[lang][0] for lang in languages])
    return sorted((doc_id, leaf, trees[lang][0], root, _h(proof + top)) for lang, top in zip(languages, tops)
                  for (doc_id, leaf), proof in zip(sorted(groups[lang].items()), trees[lang][1]))


def _rows():
    pick = random.Random(8)
    ids = [*range(2600), -5, -2**62, 2**62, 2**62 + 1, 10**12]
    rows = [(i, "site", pick.choice(["en"] * 8 + ["de", "", None]), pick.choice([1, None]), f"text {i} é", "x", 0) for i in ids]
    return [*rows, (7_000_000, None, "only", None, None, "x", 0), (7_000_001, "", "日本", 0, "w " * 100_000, "x", 0)]


def test_hashes_and_proofs_match_a_plain_construction(spark):
    rows = _rows()
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    altered = {5, 2**62, 7_000_001}
    received = spark.createDataFrame([(*r[:3], 99, *r[4:]) if r[0] in altered else r for r in rows], SCHEMA)
    found = merkle.verify(received, merkle.build_manifest(docs)).collect()
    assert sorted(tuple(r)[:5] for r in found) == _expected(rows)
    assert {r["doc_id"] for r in found if not r["verified"]} == altered
    assert all((r["folded_root"] == r["root"]) == r["verified"] and len(r["folded_root"]) == 64 for r in found)


@pytest.mark.parametrize("n", [1, 2, 3, 1024, 1025])
def test_trees_of_one_language(spark, n):
    rows = [(3 * i, "s", "en", i, "t", "", 0) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.verify(docs, merkle.build_manifest(docs)).collect()
    assert sorted(tuple(r)[:5] for r in found) == _expected(rows) and all(r["verified"] for r in found)


def test_repeated_unknown_and_missing_ids(spark):
    row, other = (1, "s", "en", 1, "a", "", 0), (1, "s", "en", 1, "b", "", 0)
    docs = spark.createDataFrame([row, row, other, (None, None, None, None, None, None, None)], SCHEMA)
    manifest = merkle.build_manifest(docs)
    found = merkle.verify(docs.union(spark.createDataFrame([(9, "s", "en", 1, "new", "", 0)], SCHEMA)), manifest).collect()
    first = min(row, other, key=_leaf)
    want = [(1, first == row), (1, first == row), (1, first == other), (9, False), (None, True)]
    assert sorted(((r["doc_id"], r["verified"]) for r in found), key=repr) == sorted(want, key=repr)


def test_an_empty_table_has_no_leaves(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify(docs, merkle.build_manifest(docs)).count() == 0
