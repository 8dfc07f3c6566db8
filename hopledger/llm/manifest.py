"""Merkle manifest of a document table: a digest for every document, source and the whole table, with proofs.

A leaf is the digest of one document's fields. The leaves of a source, ordered by id, are joined sixteen at a time
into parents until one node, the source's, remains; the sources' nodes are joined likewise into the table's root.

Nodes carry the interval of leaf ranks they cover. A node's parent is the node of the next level whose interval
contains it; both fall in the same bucket of the parents' width, so finding it is an equality join. A node's
siblings are what its parent's interval holds beside its own. Proofs are handed down from the root: one parent's
proof serves its sixteen children, so long proofs never move with every document.

Only ids, sources and digests are shuffled, never texts. A source of any size is spread over all tasks. Rows with
equal or null ids are leaves of their own, null ids first and equal ids by digest; equal rows are interchangeable.
An empty table gives an empty manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopledger.llm.storage import stored

#: Fields of a leaf; the text follows them.
FIELDS = ("doc_id", "source", "lang", "n_chars")
#: Children of a node.
FAN = 16
#: What stands left and right of a node among its siblings, for each level up to the root.
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts after one another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(text: str) -> Column:
    """Digest of a document's fields with the text of column ``text``.

    Each field is its length in bytes, a colon and its value, or a dash for null.
    """
    values = [F.col(name).cast("string") for name in (*FIELDS, text)]
    return digest(*(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values))


def ranked(leaves: DataFrame, tree: str, *order: str) -> DataFrame:
    """``leaves`` with ``lo``, their rank from 0 in their ``tree``, and ``size``, its number of leaves.

    Rows are sorted over all tasks and numbered by their place in the stored result; ranks follow from one small
    row for each tree and part.
    """
    placed = stored(leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "ranked-leaves")
    parts = placed.groupBy(tree, "part").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col(tree).alias("_tree"), F.col("part").alias("_part"), (before - F.col("start")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    here = (F.col("part") == F.col("_part")) & F.col(tree).eqNullSafe(F.col("_tree"))
    return placed.join(parts, here).withColumn("lo", F.col("place") + F.col("shift")).drop("place", "part", "_tree", "_part", "shift")


def parents(nodes: DataFrame, tree: str, width: int) -> DataFrame:
    """The next level: nodes that cover ``width`` leaves, each with its children."""
    grouped = nodes.groupBy(tree, "size", F.expr(f"lo div {width}L").alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
    return grouped.select(tree, "size", F.expr("children[0].lo").alias("lo"), F.expr("element_at(children, -1).hi").alias("hi"),
                          digest(F.array_join("children.digest", "")).alias("digest"), "children")


def grown(leaves: DataFrame, tree: str) -> list[DataFrame]:
    """All levels of the trees over ranked ``leaves``; each tree ends at the level where one node covers it."""
    levels, width = [leaves.withColumn("hi", F.col("lo"))], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        unfinished = levels[-1].where(F.col("size") > width)
        width *= FAN
        levels.append(stored(parents(unfinished, tree, width), "manifest-level"))
    return levels


def tops(levels: list[DataFrame], *columns: str) -> DataFrame:
    """The node of each tree that covers all of it."""
    whole = (F.col("lo") == 0) & (F.col("hi") == F.col("size") - 1)
    return reduce(DataFrame.unionByName, (level.where(whole).select(*columns) for level in levels))


def siblings(side: str) -> str:
    """Digests of what the parent's interval holds on one side of the node's own interval."""
    return f"array_join(transform(filter(siblings, other -> {side}), other -> other.digest), '')"


def with_proofs(levels: list[DataFrame], tree: str, above: DataFrame) -> DataFrame:
    """The leaves with ``proof``, their siblings on every level from their own to the root.

    ``above`` holds the ``proof`` of each tree's top node, with columns that its leaves get too; ``of`` names the tree.
    """
    handed = [name for name in above.columns if name != "of"]
    known = None
    for height in range(len(levels) - 1, -1, -1):
        nodes, width = levels[height], FAN ** (height + 1)
        top = F.col("size") <= FAN ** height
        found = nodes.where(top).join(above, F.col(tree).eqNullSafe(F.col("of"))).drop("of")
        if known is not None:
            over = known.select(F.col(tree).alias("of"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("siblings"), *handed)
            contains = (F.col(tree).eqNullSafe(F.col("of")) & (F.expr(f"lo div {width}L") == F.expr(f"from div {width}L"))
                        & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to")))
            step = f"named_struct('before', {siblings('other.hi < lo')}, 'after', {siblings('other.lo > hi')})"
            below = nodes.where(~top).join(over, contains).withColumn("proof", F.expr(f"concat(array({step}), proof)"))
            found = found.unionByName(below.select(found.columns))
        known = found
    return known


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """Per document: ``leaf``, its source's ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``received`` names a column with the texts to check. ``folded_root`` is computed from the document with that text
    and from its siblings' digests; it equals ``root``, and ``verified`` is true, only if nothing has changed.
    """
    leaves = stored(docs.select("doc_id", "source", leaf_digest("text").alias("digest"), leaf_digest(received).alias("seen")), "manifest-leaves")
    documents = grown(ranked(leaves, "source", "doc_id", "digest"), "source")
    subroots = stored(tops(documents, "source", "digest").withColumn("table", F.lit(0)), "manifest-sources")
    sources = grown(ranked(subroots, "table", "source"), "table")
    root = tops(sources, F.col("table").alias("of"), F.col("digest").alias("root"), F.expr(f"cast(array() as {PROOF})").alias("proof"))
    above = stored(with_proofs(sources, "table", root).select(F.col("source").alias("of"), F.col("digest").alias("subroot"), "root", "proof"), "manifest-proofs")
    fold = "aggregate(proof, seen, (own, step) -> sha2(cast(concat(step.before, own, step.after) as binary), 256))"
    proofs = with_proofs(documents, "source", above).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        digest(F.expr("array_join(transform(proof, step -> concat(step.before, step.after)), '')")).alias("proof_sha256"),
        F.expr(fold).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
