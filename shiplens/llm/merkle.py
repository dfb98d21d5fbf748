"""Merkle manifest of a dataset: digests that tell whether, and prove that, a document is unchanged.

The documents of a source are the leaves of a tree in which up to 16 nodes have a parent.  The roots of
all sources are the leaves of another tree, whose root stands for the whole dataset.  Conditional
aggregates spread the children of a parent into 16 columns: joined they give the parent's digest, and
without a child's own column they are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import written
from shiplens.llm.positions import with_places

FANOUT = 16
#: The fields that a document's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SLOTS = [f"slot{k}" for k in range(FANOUT)]


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over all fields: ``-`` for a null, else its size in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row per parent, with a column for each child.  A tree of one node keeps it as it is."""
    child = F.struct("digest", *carried)
    slot = F.col("place") % FANOUT
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.max("size").alias("size"), *[F.first(F.when(slot == k, child), ignorenulls=True).alias(s) for k, s in enumerate(_SLOTS)])
    joined = F.concat(*[F.coalesce(F.col(s)["digest"], F.lit("")) for s in _SLOTS])
    return runs.withColumn("digest", F.when(F.col("size") > 1, F.sha2(joined, 256)).otherwise(F.col("slot0")["digest"]))


def grow(nodes: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The parents on each level of all trees, those of the leaves first.

    ``nodes`` are the leaves: ``tree``, ``place``, ``size`` (leaves of the tree), ``digest`` and the
    ``carried`` columns.  The last level has one row per tree.
    """
    most, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        levels.append(written(_parents(nodes, carried), "tree"))
        most, carried = -(-most // FANOUT), []
        if most <= 1:
            return levels
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), "digest")


def descend(levels: list[DataFrame], roots: DataFrame, carried: list[str]) -> DataFrame:
    """All leaves with the columns of their tree's row in ``roots`` (``tree``, ``path`` and others).

    ``path`` grows by the siblings met on the way from the root: for each level, from the leaf on, the
    digests before and after the node, joined.
    """
    own = [c for c in roots.columns if c not in ("tree", "path")]
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for k, level in reversed(list(enumerate(levels))):
        digests = F.transform("children", lambda c: c["digest"])
        siblings = F.struct(F.array_join(F.slice(digests, 1, F.col("slot")), "").alias("before"),
                            F.array_join(F.slice(digests, F.col("slot") + 2, FANOUT), "").alias("after"))
        met = level.drop("digest").join(above, ["tree", "place"]).withColumn("children", F.array_compact(F.array(*_SLOTS))).drop(*_SLOTS)
        each = met.select("*", F.posexplode("children").alias("slot", "child"))
        above = each.select(
            "tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), *own,
            F.when(F.col("size") > 1, F.concat(F.array(siblings), "path")).otherwise(F.col("path")).alias("path"),
            *([] if k else [F.col("child")[c].alias(c) for c in ("digest", *carried)]))
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def build_manifest(docs: DataFrame, presented: Column | None = None, fields: tuple[str, ...] = FIELDS, source: str = "source",
                   doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``path`` and ``presented``.

    ``leaf`` is the digest of the document's ``fields``, ``subroot`` that of its source and ``root`` that of
    the dataset.  ``path`` holds its siblings on every level (``before`` and ``after`` it), enough to
    compute the root again with :func:`fold`.  ``presented`` is a digest to check against the manifest, made
    from columns of ``docs`` in the same scan; without it, the leaf itself.

    Leaves are ordered by id within a source, sources by their UTF-8 bytes; nulls come first in both and
    count as values of their own.  Rows with equal ids are ordered by their digests, and repeated rows are
    leaves of their own.  An empty table has an empty manifest.  Other columns of ``docs`` play no part.
    """
    leaf = leaf_digest([F.col(f"`{f}`") for f in fields])
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # null before all others
    leaves = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), key.alias("tree"), leaf.alias("digest"),
                         (leaf if presented is None else presented).alias("presented"), F.monotonically_increasing_id().alias("row"))
    carried = ["doc_id", "source", "presented"]
    # Written first: dealing rows out by ranges reads them twice, and digests of whole texts are dear.
    of_sources = grow(with_places(written(leaves, "leaves"), "tree", ["doc_id", "digest", "row"]).drop("row"), carried)
    subroots = of_sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    of_dataset = grow(with_places(subroots, "tree", ["key"]), ["key"])
    nowhere = F.array().cast("array<struct<before:string,after:string>>")
    top = of_dataset[-1].select("tree", F.col("digest").alias("root"), nowhere.alias("path"))
    sources = descend(of_dataset, top, ["key"]).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return descend(of_sources, sources, carried).select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "path", "presented")


def check_manifest(manifest: DataFrame) -> DataFrame:
    """``manifest`` without ``path`` and ``presented``, with what they show.

    ``proof_sha256`` is the digest of all siblings from the leaf to the root, ``folded_root`` the root that
    the presented digest leads to, and ``verified`` whether that is the manifest's root.
    """
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = manifest.withColumn("proof_sha256", F.sha2(siblings, 256)).withColumn("folded_root", fold(F.col("presented"), F.col("path")))
    return folded.drop("path", "presented").withColumn("verified", F.col("folded_root") == F.col("root"))
