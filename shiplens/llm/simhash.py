"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

A fingerprint holds, for each bit, the majority among the hashes of a text's word shingles.  Two
fingerprints within the radius agree on at least two of ``radius + 2`` parts of their bits, so they
meet in a bucket of fingerprints that share two parts.  Buckets are compared bit by bit for many
pairs at once: the fingerprints are stored as 64 planes, one per bit, and carry-save counters add up
the differing bits of 64 pairs in each machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiplens.llm.columns import byte_texts, free_name, frees_memory, text_digest, with_fields
from shiplens.llm.local_groups import merge_groups
from shiplens.operators.components import connected_components
from shiplens.operators.materialize import checkpointed

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Shingles of a text that are held in memory at a time.
_AT_ONCE = 200_000
#: Fingerprints compared with each other at a time; small buckets share such a block.
_PACK = 1024
#: A bucket with more fingerprints is dealt out in blocks of this size, each pair of blocks a task group.
_BLOCK = 8192
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    set_bits, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, total, _AT_ONCE):
        part = words[at : at + _AT_ONCE + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts = np.concatenate(([0], ends[: len(part) - shingle]))
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[shingle - 1 :] - 1).tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<i8")[0])


def near_pairs(prints: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j of all fingerprints (unsigned 64-bit) that differ in at most ``radius`` bits."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    width = -(-n // 64)
    planes = np.zeros((64, width * 8), np.uint8)
    packed = np.packbits(bits, axis=1, bitorder="little")
    planes[:, : packed.shape[1]] = packed
    planes = planes.view("<u8")
    own = np.where(bits == 1, _ALL, np.uint64(0))
    digits = radius.bit_length()  # the counters start so high that they run over at radius + 1
    start = 2**digits - (radius + 1)
    for first in range(0, n, step := max(1, 32_768 // width)):
        rows = np.arange(first, min(n, first + step))
        row, word = np.repeat(rows, width), np.tile(np.arange(width), len(rows))
        keep = word >= row // 64
        row, word = row[keep], word[keep]
        # Bits that are out of the comparison from the start: positions up to the row's own, and past the end.
        own_word = word == row // 64
        over = np.where(own_word, _ALL >> (np.uint64(63) - (row % 64).astype(np.uint64)), np.uint64(0))
        if n % 64:
            over[word == width - 1] |= _ALL << np.uint64(n % 64)
        counters = [np.full(len(row), _ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        for plane in range(64):
            carry = planes[plane][word] ^ own[plane][row]
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            over |= carry
            if plane % 8 == 7 and plane >= 15:  # give up words in which every pair has run over
                alive = over != _ALL
                if 2 * alive.sum() < len(alive):
                    row, word, over = row[alive], word[alive], over[alive]
                    counters = [c[alive] for c in counters]
        left = np.flatnonzero(over != _ALL)
        hit = np.unpackbits((~over[left]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(hit)
        yield row[left[at]], word[left[at]] * 64 + bit


def _stars(radius: int):
    """For buckets that follow one another: links from each fingerprint to the first of its local group."""

    def link(prints: np.ndarray) -> pa.RecordBatch:
        prints = np.unique(prints)
        label = np.arange(len(prints))
        for i, j in near_pairs(prints.view(np.uint64), radius):
            label = merge_groups(label, i, j)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[label[moved]])], ["a", "b"])

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            buckets = np.concatenate((buckets, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            ends = np.flatnonzero(np.diff(buckets)) + 1  # where a bucket ends; the last may go on
            done = 0
            while len(ends) and ends[-1] - done >= _PACK:
                end = ends[min(np.searchsorted(ends, done + _PACK), len(ends) - 1)]
                yield link(prints[done:end])
                done = end
            buckets, prints = buckets[done:], prints[done:]
        if len(prints):
            yield link(prints)

    return compare


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of the column ``print`` within ``radius`` bits.

    Pairs within a group of near fingerprints are reachable through the links, not all listed.
    """
    parts = radius + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(signed(x | y)).cast("long")))
                     for k, (x, y) in enumerate(combinations(masks, 2))))
    rows = prints.select("print", F.explode(keys).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("long")
    own = F.pmod(F.xxhash64("print", "bucket"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: (blocks == 1) | (j != own))
    pair = lambda j: F.when(blocks == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least(own, j), F.greatest(own, j)))
    tiles = rows.join(shared, "bucket").select(F.explode(F.transform(others, pair)).alias("bucket"), "print")
    return tiles.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_stars(radius), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``docs`` with ``fingerprint`` (16 hex digits), ``group_print`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.  ``component_id``
    is the smallest id among all documents reachable by links; ``group_print`` names the same group by
    its smallest fingerprint, and also serves where ids are null.  A text of fewer than ``shingle``
    words is one shingle; null, empty and blank texts have the fingerprint zero and are linked like
    any other.  Repeated rows stay.  Other columns are kept, except those with the name of a result.
    """

    @F.arrow_udf("long")
    @frees_memory
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle) for t in byte_texts(texts)], pa.int64())

    # Equal texts are told by their digest, so that the fingerprints are computed once and texts stay put.
    digest = text_digest(F.col(text))
    narrow = checkpointed(docs.select(digest.alias("digest"), F.col(doc_id).alias("id"), prints(text).alias("print")))
    distinct = checkpointed(narrow.groupBy("print").agg(F.min("id").alias("id")))
    groups = connected_components(near_links(distinct.select("print"), radius))
    named = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "id", F.coalesce("component", "print").alias("group_print"))
    first = named.groupBy("group_print").agg(F.min("id").alias("component_id"))
    by_print = named.drop("id").join(first, "group_print")
    by_text = checkpointed(narrow.select("digest", "print").distinct().join(by_print, "print").select(
        F.col("digest").alias(key := free_name(docs, "digest")),
        F.struct(F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "group_print", "component_id")
        .alias(found := free_name(docs, "found"))))
    joined = docs.withColumn(key, digest).join(by_text, key).drop(key)
    return with_fields(joined, F.col(found), ["fingerprint", "group_print", "component_id"]).drop(found)
