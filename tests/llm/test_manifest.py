"""The Merkle manifest against a plain tree built in Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hopledger.llm.manifest import manifest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = (row[0], row[3], row[2], row[4], row[1])
    return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings before and after it on every level."""
    owners, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, groups = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in owners[at + k]:
                    proofs[i].append((run[:k], run[k + 1:]))
            above.append(sha(*run))
            groups.append(sum(owners[at:at + 16], []))
        nodes, owners = above, groups
    return nodes[0], proofs


def test_manifest_equals_a_tree_built_row_by_row(spark):
    # made-up documents: one source of 300, one of 17, many of a single document, a null source, nulls in every column
    rows = [(i, f"Text ß {i}", "en", "big", 7, "x") for i in range(0, 900, 3)] + [(i, None, None, "é", None, "x") for i in range(1, 52, 3)]
    rows += [(10_000 + i, "", "de", f"s{i:02}", 0, "x") for i in range(20)] + [(5, "a", "en", None, 1, None), (None, "B", "en", None, 1, None)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(7)
    checked = docs.withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {row.doc_id: row for row in manifest(checked, "now").collect()}
    assert len(found) == len(rows)

    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    sources: dict = {}
    for row in sorted(rows, key=lambda row: order(row[0])):
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=order)
    trees = {name: tree([leaf(row) for row in sources[name]]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    for name, above in zip(names, upper):
        for row, proof in zip(sources[name], trees[name][1]):
            got, steps = found[row[0]], proof + above
            assert (got.leaf, got.subroot, got.root) == (leaf(row), trees[name][0], root)
            assert got.proof_sha256 == sha(*(d for before, after in steps for d in before + after))
            changed = row[0] is not None and row[0] % 2 == 0 and row[1] is not None
            own = leaf((row[0], row[1].lower(), *row[2:])) if changed else leaf(row)
            for before, after in steps:
                own = sha(*before, own, *after)
            assert got.folded_root == own and got.verified == (own == root)
    assert not all(row.verified for row in found.values())


def test_single_repeated_and_no_documents(spark):
    one = [(1, "a", "en", "s", 1, None)]
    row = manifest(spark.createDataFrame(one, COLUMNS)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(one[0]) and row.verified
    twice = manifest(spark.createDataFrame(one * 2, COLUMNS)).collect()
    assert [r.root for r in twice] == [sha(leaf(one[0]) * 2)] * 2 and all(r.verified for r in twice)
    assert manifest(spark.createDataFrame([], COLUMNS)).isEmpty()
