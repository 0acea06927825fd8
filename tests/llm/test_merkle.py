"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tradewind.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, position int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _tree(leaves, fanout):
    """Root, and per leaf the list of its siblings' hashes."""
    proofs, nodes, held = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        parents, below = [], []
        for first in range(0, len(nodes), fanout):
            run = range(first, min(first + fanout, len(nodes)))
            for own in run:
                for leaf in held[own]:
                    proofs[leaf] += [nodes[i] for i in run if i != own]
            parents.append(_h(*[nodes[i] for i in run]))
            below.append([leaf for i in run for leaf in held[i]])
        nodes, held = parents, below
    return nodes[0], proofs


def _expected(rows, fanout):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        members = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((members, *_tree([_leaf(r) for r in members], fanout)))
    root, upper = _tree([t[1] for t in trees], fanout)
    return sorted(
        (str(r[0]), _leaf(r), subroot, root, _h(*proof, *above))
        for (members, subroot, proofs), above in zip(trees, upper)
        for r, proof in zip(members, proofs)
    )


def _rows(n):
    made_up = [(i * 3, f"text {i} ä" * (i % 4), ["en", "de", None, "en", "é", ""][i % 6] if i % 5 else "en", None if i % 7 == 0 else "web", i, 1) for i in range(n)]
    return made_up + [made_up[0], (None, None, None, None, None, None), (None, "", "en", "", 0, 2)]


@pytest.mark.parametrize("n, fanout, block_levels", [(60, 2, 1), (61, 3, 1), (45, 2, 2), (1, 2, 10), (70, 2, 10)])
def test_manifest_equals_a_plain_tree(spark, n, fanout, block_levels):
    rows = _rows(n)
    out = merkle.document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), None, fanout, block_levels)
    digests = out.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("p"))
    assert sorted((str(r[0]), *r[1:]) for r in digests.collect()) == _expected(rows, fanout)


def test_proofs_hold_only_for_unchanged_rows(spark):
    changed = merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text")])
    out = merkle.document_manifest(spark.createDataFrame(_rows(40), SCHEMA), {"changed": changed}, 2, 2)
    held = out.select(
        (merkle.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
        (merkle.folded_root(F.col("changed"), F.col("proof")) == F.col("root")).alias("forged"),
        (F.col("changed") == F.col("leaf")).alias("untouched"),
    ).collect()
    assert all(r.same for r in held) and all(r.forged == r.untouched for r in held) and any(r.untouched for r in held)


def test_no_documents(spark):
    assert merkle.document_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
