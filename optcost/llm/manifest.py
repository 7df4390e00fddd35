"""Hash manifests: a Merkle tree over the rows of a table, with a proof for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optcost.llm.texts import let, partition_of, stage_in_order
from optcost.operators.joins import broadcast_if_small
from optcost.session import stage

FAN_IN = 8  # consecutive nodes that share a parent
LEVELS = 3  # of parents that are worked out within one row
BLOCK = FAN_IN**LEVELS  # nodes whose digests one row holds
DIGEST = 64  # characters of a SHA-256 in hex
RUN = FAN_IN * DIGEST


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each its length in UTF-8 bytes, a colon and the value as text, or ``-`` for null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf's ``digest`` leads to by the siblings in ``proof``."""
    return F.aggregate(proof, digest, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def _parents(level: Column) -> Column:
    """The next level of a level, both strings of digests in hex, one after the other."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: F.sha2(level.substr(run * RUN + 1, F.lit(RUN)), 256)), "")


def _with_parents(levels: Column, more: Column) -> Column:
    """``levels`` and one above them; as they are where a tree has no ``more`` than one node left."""
    return let(levels, lambda found: F.when(more, F.concat(found, F.array(let(F.element_at(found, -1), _parents)))).otherwise(found))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node's ancestors among their siblings, for all levels but the last."""

    def at(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(float(FAN_IN)), height)).cast("int")
        before = (node % FAN_IN) * DIGEST
        return let(
            level.substr(F.floor(node / FAN_IN).cast("int") * RUN + 1, F.lit(RUN)),
            lambda run: F.struct(
                run.substr(F.lit(1), before).alias("left"), run.substr(before + DIGEST + 1, F.lit(RUN)).alias("right")
            ),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), at)


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their place ``nth`` in their ``tree`` by ``keys``, from 0, and the tree's number of rows, ``total``."""
    ordered = stage_in_order(rows, ["tree", *keys], "tree-leaves")
    part = partition_of("_at").alias("part")
    counts = ordered.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    tree = Window.partitionBy("tree")
    shifts = counts.select(
        F.col("tree").alias("t"), F.col("part").alias("p"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"),
    )
    same = F.col("tree").eqNullSafe(F.col("t")) & (partition_of("_at") == F.col("p"))
    placed = ordered.join(broadcast_if_small(shifts), same)
    return placed.select("tree", "total", (F.col("_at") + F.col("shift")).alias("nth"), "digest", "kept")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The trees over ``nodes`` as layers of blocks, each row holding up to BLOCK nodes and their LEVELS of parents."""
    layers = []
    while True:
        member = F.struct("nth", "digest", "kept")
        blocks = nodes.groupBy("tree", "total", F.floor(F.col("nth") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(member)).alias("members")
        )
        levels = F.array(F.array_join("members.digest", ""))
        for height in range(LEVELS):
            levels = _with_parents(levels, F.col("total") > FAN_IN**height)
        blocks = stage(blocks.select("tree", "total", "block", F.col("members.kept").alias("kept"), levels.alias("levels")), "tree-blocks")
        layers.append(blocks)
        if blocks.where(F.col("total") > BLOCK).isEmpty():
            return layers
        nodes = blocks.select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("nth"),
            F.element_at("levels", -1).alias("digest"), F.lit(None).alias("kept"),
        )


def _prove(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of the trees in ``layers`` with their proofs, going down from ``above``, which holds each tree's own."""
    for blocks in reversed(layers):
        same = F.col("tree").eqNullSafe(F.col("above.tree")) & (F.col("block") == F.col("above.nth"))
        rows = blocks.join(above.select(F.struct("*").alias("above")), same)
        proven = F.transform(
            "kept",
            lambda kept, i: F.struct(
                (F.col("block") * BLOCK + i).alias("nth"), kept.alias("kept"), _siblings(F.col("levels"), i).alias("proof"),
                F.element_at("levels", 1).substr(i * DIGEST + 1, F.lit(DIGEST)).alias("digest"),
            ),
        )
        leaves = rows.select("tree", "above", F.explode(proven).alias("leaf"))
        above = leaves.select(
            "tree", "leaf.nth", "leaf.kept", "leaf.digest",
            F.concat("leaf.proof", "above.proof").alias("proof"), F.col("above.subroot").alias("subroot"), "above.root",
        )
    return above


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str, keep: list[str]) -> DataFrame:
    """Build a Merkle tree over ``rows`` and return each row's proof.

    ``leaf`` names the column with each row's digest (see :func:`leaf_digest`).
    Within a ``group``, the leaves stand by ``order``, equal ones by digest
    (nulls first; equal rows are neighbours, each with a proof of its own).
    Every 8 consecutive nodes, or what is left of them, have the SHA-256 of
    their digests as parent until one node is left, the group's ``subroot``.
    The subroots, by group (null first, then by bytes), lead to the ``root``
    in the same way.

    A row of the working tables keeps each level of a block of 512 nodes as
    one string, out of which parents and siblings are cut by position; the
    blocks' roots are nodes of the next layer.  A group of any size is thus
    spread over tasks.  Returns the columns ``keep`` as ``kept``, ``digest``,
    ``proof`` (for each level the digests left and right of the way up),
    ``subroot`` and ``root``.  No rows give no rows.
    """
    leaves = rows.select(
        F.col(group).alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct(*keep).alias("kept")
    )
    layers = _grow(_numbered(leaves, ["place", "digest"]))
    subroots = layers[-1].select(
        F.lit(0).alias("tree"), F.element_at("levels", -1).alias("digest"), F.struct(F.col("tree").alias("group")).alias("kept")
    )
    top = _grow(_numbered(subroots.withColumn("group", F.col("kept.group")), ["group"]))
    root = top[-1].select(
        "tree", F.lit(0).alias("nth"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"),
        F.lit(None).cast("string").alias("subroot"), F.element_at("levels", -1).alias("root"),
    )
    groups = _prove(top, root).select(F.col("kept.group").alias("tree"), F.lit(0).alias("nth"), "proof", F.col("digest").alias("subroot"), "root")
    return _prove(layers, groups).select("kept", "digest", "proof", "subroot", "root")
