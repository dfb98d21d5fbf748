"""Near-duplicate embeddings: all pairs of vectors with a cosine of at least a threshold.

Vectors are scaled to length one and rounded to 8-bit integers.  Blocks of rounded vectors are
multiplied with each other (a tile); the rounding error of each vector bounds how far a product can
be from the cosine, and only pairs that may reach the threshold are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import free_name, with_fields
from shiplens.llm.local_groups import merge_groups
from shiplens.operators.components import connected_components
from shiplens.operators.materialize import checkpointed

#: Vectors of a block; a task compares two blocks.
BLOCK = 8192
_PART = 2048  # rows of a block multiplied at a time
_PAIRS = 100_000  # pairs computed in double precision at a time
_EXACT = 1040  # so many products of 8-bit integers add up exactly in single precision


class RoundedVectors:
    """Vectors of length one, their 8-bit roundings and the length of each rounding error."""

    def __init__(self, vectors: np.ndarray):
        # Scaled by the largest component first, so that squares neither overflow nor vanish.
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        self.step = np.abs(self.unit).max(axis=1) / 127
        whole = np.rint(self.unit / self.step[:, None])
        self.error = np.linalg.norm(self.unit - whole * self.step[:, None], axis=1)
        self.whole = whole.astype(np.int8)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of 8-bit vectors; single-precision multiplication is the fastest way to them."""
    total = 0.0
    for at in range(0, a.shape[1], _EXACT):
        total = total + a[:, at : at + _EXACT].astype(np.float32) @ b[:, at : at + _EXACT].astype(np.float32).T
    return total


def close_pairs(a: RoundedVectors, b: RoundedVectors, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs with a cosine of at least ``threshold``."""
    for i0 in range(0, len(a.step), _PART):
        for j0 in range(0, len(b.step), _PART):
            i, j = slice(i0, i0 + _PART), slice(j0, j0 + _PART)
            near = _products(a.whole[i], b.whole[j]) * b.step[j].astype(np.float32)
            # |cosine - product| <= error of a + (1 + error of a) * error of b; 1e-5 covers single precision.
            bound = a.error[i] + (1 + a.error[i]) * b.error[j].max()
            rows, columns = np.nonzero(near >= ((threshold - bound - 1e-5) / a.step[i]).astype(np.float32)[:, None])
            for k in range(0, len(rows), _PAIRS):
                r, c = rows[k : k + _PAIRS] + i0, columns[k : k + _PAIRS] + j0
                reached = np.einsum("ij,ij->i", a.unit[r], b.unit[c]) >= threshold
                yield r[reached], c[reached]


def _tile(threshold: float):
    def compare(rows: pa.Table) -> pa.Table:
        """For each vector with a link in this tile: how many, and the first vector of its local group."""
        rows = rows.sort_by("node")
        second = rows["second"].to_numpy()
        same = bool(rows["same"][0].as_py())
        vectors = rows["vector"].combine_chunks()
        dim = len(vectors[0])
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim).astype(np.float64)
        copies = rows["copies"].to_numpy()
        label, links = np.arange(len(values)), np.zeros(len(values), np.int64)
        left = np.arange(len(values)) if same else np.flatnonzero(~second)
        right = left if same else np.flatnonzero(second)
        if len(left) and len(right):
            a = RoundedVectors(values[left])
            b = a if same else RoundedVectors(values[right])
            for i, j in close_pairs(a, b, threshold):
                i, j = left[i], right[j]
                if same:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(links)).astype(np.int64) + np.bincount(j, copies[i], len(links)).astype(np.int64)
                label = merge_groups(label, i, j)
        linked = np.flatnonzero(links)
        node = rows["node"].combine_chunks()
        return pa.table({"node": node.take(linked), "first": node.take(label[linked]), "links": links[linked]})

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding",
                 block: int = BLOCK) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``; ``component_id`` is the
    smallest id reachable by such links, the row's own included; ``kept`` tells whether that is the
    row's own id.  Every pair is compared.  Equal vectors are compared once and counted as often as
    they occur; rows with equal ids count as different rows.  Vectors that are null, empty, all zeros or hold null or
    non-finite components link with nothing, and neither do vectors of different lengths.  Other
    columns are kept, except those with the name of a result.
    """
    e = F.col(embedding)
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    digest = F.unhex(F.md5(F.array_join(e.cast("array<string>"), ","))).alias("node")
    distinct = checkpointed(
        vectors.where(sound).select(digest, e.alias("vector"), F.col(vec_id).alias("id"))
        .groupBy("node").agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id"))
    )
    sizes = {r["dim"]: -(-r["n"] // block) for r in distinct.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n")).collect()}
    blocks = F.element_at(F.create_map(*(F.lit(x).cast("int") for kv in (sizes or {0: 1}).items() for x in kv)), F.size("vector"))
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tiles = distinct.select("node", "vector", "copies", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "node", "vector", "copies", (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("same"),
        F.size("vector").alias("dim"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    found = checkpointed(tiles.groupBy("dim", "i", "j").applyInArrow(_tile(threshold), "node binary, first binary, links long"))
    groups = connected_components(found, "node", "first")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.drop("vector").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("id").alias("component_id"))
    key, result = free_name(vectors, "node"), free_name(vectors, "found")
    named = checkpointed(named.join(first, "component").select(
        F.col("node").alias(key),
        F.struct((F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id").alias(result)))
    joined = vectors.withColumn(key, F.when(sound, digest)).join(named, key, "left").drop(key)
    component = F.when(F.col(result).isNull(), F.col(vec_id)).otherwise(F.col(result)["component_id"])
    all_fields = F.struct(F.coalesce(F.col(result)["n_links"], F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                          F.col(vec_id).eqNullSafe(component).alias("kept"))
    return with_fields(joined, all_fields, ["n_links", "component_id", "kept"]).drop(result)
