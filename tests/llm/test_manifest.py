"""Merkle proofs against a tree built node by node, over rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from optcost.llm.manifest import fold_proof, leaf_digest, prove_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes`` and, for each, what stands left and right of its way up."""
    sides, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for side, i in zip(sides, at):
            run = i - i % 8
            side.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], sides


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 9}, {None: 70, "": 1, "a": 513, "é": 8, "z": 4097}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i, group) for group, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, grp string").withColumn("leaf", leaf_digest(F.col("id"), F.col("grp")))
    found = prove_rows(table.repartition(3), "grp", "id", "leaf", ["id", "grp"]).select("*", fold_proof(F.col("digest"), F.col("proof")).alias("folded"))
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([digest(encode(i), encode(g)) for i in range(sizes[g])]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, sides = trees[r["kept"]["grp"]]
        assert (r["subroot"], r["root"], r["folded"]) == (subroot, root, root)
        assert [tuple(side) for side in r["proof"]] == sides[r["kept"]["id"]] + above[groups.index(r["kept"]["grp"])]


def test_repeated_rows_altered_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, "x"), (1, "x"), (1, "y")], "id long, text string")
    leaves = rows.withColumn("leaf", leaf_digest(F.col("id"), F.col("text"))).withColumn("grp", F.lit("g"))
    proven = prove_rows(leaves, "grp", "id", "leaf", ["text"])
    altered = fold_proof(F.lit(digest("other")), F.col("proof")).alias("altered")
    found = proven.select("*", fold_proof(F.col("digest"), F.col("proof")).alias("folded"), altered).collect()
    assert len(found) == 5
    assert all(r["folded"] == r["root"] != r["altered"] for r in found)
    assert prove_rows(leaves.where("id > 5"), "grp", "id", "leaf", ["text"]).count() == 0
