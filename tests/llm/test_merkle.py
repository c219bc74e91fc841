"""The manifest and its proofs against a plain recursive version."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_proofs(digests):
    """Top of the tree and, for each leaf, its siblings with the leaf's place."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 8] for i in range(0, len(digests), 8)]
        for leaf, place in enumerate(at):
            run = runs[place // 8]
            proofs[leaf].append((run[:place % 8], run[place % 8 + 1:]))
        digests, at = [h(*run) for run in runs], [place // 8 for place in at]
    return digests[0], proofs


def fold(digest, proof):
    for before, after in proof:
        digest = h(*before, digest, *after)
    return digest


def check(spark, tmp_path, rows):
    """Compare the whole result with the plain version."""
    spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in merkle.document_proofs(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[2], []).append(r)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: plain_proofs([plain_leaf(*r) for r in trees[n]]) for n in names}
    root, above = plain_proofs([built[n][0] for n in names])
    for place, name in enumerate(names):
        subroot, proofs = built[name]
        for r, proof in zip(trees[name], proofs):
            out, proof = got[r[0]], proof + above[place]
            changed = zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[1] is not None
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1]) if changed else r[1]
            folded = fold(plain_leaf(r[0], lower, *r[2:]), proof)
            assert (out["leaf"], out["subroot"], out["root"]) == (plain_leaf(*r), subroot, root)
            assert out["proof_sha256"] == h(*[d for before, after in proof for d in [*before, *after]])
            assert (out["folded_root"], out["verified"]) == (folded, folded == root)


TEXTS = ["Plain Text", "no capitals", None, "", "Ünï©ode 漢字 Ä", "x" * 100_000, "A:1-\n"]


def test_proofs_match_the_plain_version(spark, tmp_path):
    rows = [(i * 3, TEXTS[i % 7], ["en", "en", "en", None, "é", "z"][i % 6], None if i % 5 else "s", i % 4 or None)
            for i in range(700)]
    check(spark, tmp_path, [*rows, (9999, "Alone", "aa", "s", 1)])


def test_trees_of_several_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 8)
    monkeypatch.setattr(merkle, "LEVELS", 1)
    check(spark, tmp_path, [(i, f"Text {i}", "en" if i % 10 else "fr", "s", i) for i in range(600)])


@pytest.mark.parametrize("rows", [[(5, "One", None, None, None)], [(5, "One", "a", "b", 1), (4, "Two", "b", "b", 1)]])
def test_lone_leaves(spark, tmp_path, rows):
    check(spark, tmp_path, rows)


def test_repeated_and_null_ids_and_an_empty_table(spark, tmp_path):
    rows = [(1, "Same", "en", "s", 4, "", "")] * 3 + [(1, "Other", "en", "s", 5, "", ""), (None, "A", None, None, None, "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/a/documents.parquet")
    out = merkle.document_proofs(spark, f"{tmp_path}/a").collect()
    assert len(out) == 5 and len({r["root"] for r in out}) == 1
    assert all(r["verified"] for r in out if r["doc_id"] is None)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert merkle.document_proofs(spark, f"{tmp_path}/b").collect() == []


def test_missing_nodes_of_a_few_leaves():
    digests = [h(str(i)) for i in range(70)]
    nodes, level, size = {(0, i): d for i, d in enumerate(digests)}, 0, 70
    while size > 1:
        for r in range(-(-size // 8)):
            nodes[level + 1, r] = h(*[nodes[level, p] for p in range(r * 8, min(r * 8 + 8, size))])
        level, size = level + 1, -(-size // 8)
    wanted = merkle.missing_nodes([3, 4, 69], 70)
    # Runs of the three leaves, then the nodes beside their parents; none is asked for twice or could be derived.
    assert len(wanted) == len(set(wanted)) == 6 + 5 + 7
    known = {(0, i): digests[i] for i in (3, 4, 69)} | {n: nodes[n] for n in wanted}
    root, proofs = plain_proofs(digests)
    for leaf, path in merkle._paths(known, [3, 4, 69], 70).items():
        assert path == [("".join(b), "".join(a)) for b, a in proofs[leaf]]
