"""The manifest against a plain Merkle tree, and the stored layout against its definition."""

from hashlib import sha256

import numpy as np
import pytest

from barsmith.llm import merkle_manifest as mm


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf its siblings from the leaf up."""
    siblings, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 8
            siblings[leaf] += row[start:i] + row[i + 1:start + 8]
            at[leaf] = i // 8
        row = [h("".join(row[i:i + 8])) for i in range(0, len(row), 8)]
    return row[0], siblings


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 5])
def test_addresses_fill_the_block_in_halves(rows):
    places = [mm.address(r, np.arange(8 ** r), rows) for r in range(rows)]
    assert sorted(np.concatenate(places).tolist()) == list(range(mm.n_nodes(rows)))
    upper = rows // 2
    if upper:
        assert max(p.max() for p in places[:upper]) == mm.n_nodes(upper) - 1
        below = [p[:8 ** (r - upper)] for r, p in enumerate(places) if r >= upper] if upper < rows else []
        assert sorted(np.concatenate([b for b in below]).tolist()) == list(
            range(mm.n_nodes(upper), mm.n_nodes(upper) + mm.n_nodes(rows - upper)))


@pytest.mark.parametrize("rows_per_block", [3, 4])
def test_roots_and_proofs_equal_a_plain_tree(spark, rows_per_block):
    sizes = {None: 9, "": 1, "A": 65, "a": 700, "é": 8, "漢": 2}
    rows = [(i, part, h(f"{part}{i}")) for part, n in sizes.items() for i in range(n)]
    changed = {(3, "a"), (0, ""), (64, "A")}
    df = spark.createDataFrame([(i, p, leaf, h("x") if (i, p) in changed else leaf, 7) for i, p, leaf in rows[::-1]],
                               "doc_id bigint, part string, leaf string, received string, tree int")
    got = {r.leaf: r for r in mm.verify_copies(df, "part", "doc_id", rows_per_block).collect()}
    order = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([leaf for _, q, leaf in rows if q == p]) for p in order}
    root, above = plain_tree([trees[p][0] for p in order])
    assert len(got) == len(rows)
    for i, part, leaf in rows:
        row = got[leaf]
        proof = h("".join(trees[part][1][i] + above[order.index(part)]))
        assert (row.doc_id, row.subroot, row.root, row.proof_sha256) == (i, trees[part][0], root, proof)
        assert row.verified == ((i, part) not in changed) == (row.folded_root == root)


def test_odd_records(spark):
    schema = "doc_id bigint, text string, part string"
    odd = spark.createDataFrame([(None, None, None), (None, "", None), (1, "é", "x"), (1, "é", "x")], schema)

    def verified(df):
        leaf = mm.record_digest(df.doc_id, df.text)
        return mm.verify_copies(df.withColumn("leaf", leaf).withColumn("received", leaf), "part", "doc_id").collect()

    got = verified(odd)
    assert len(got) == 4 and all(r.verified for r in got)
    assert {r.leaf for r in got} == {h("--"), h("-0:"), h("1:12:é")}
    assert verified(spark.createDataFrame([(5, "only", None)], schema))[0].root == h("1:54:only")
    assert verified(spark.createDataFrame([], schema)) == []
