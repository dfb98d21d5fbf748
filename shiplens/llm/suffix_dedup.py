"""Removal of long passages that occur more than once, found with suffix arrays.

Texts can't all be sorted together, so anchors decide what needs sorting: every long string holds an
anchor chosen by its own bytes, hence equal strings meet at equal anchors.  Where the whole
surroundings of an anchor occur twice, all of them repeat.  Only where they differ, at the edges of
repeats, suffix arrays of the surroundings tell which strings occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shiplens.llm.anchors import COVERED, find_anchors
from shiplens.llm.columns import byte_texts, free_name, frees_memory, text_digest, with_fields, written
from shiplens.llm.suffix_array import MOST_GROUPS, aligned_repeats, repeated_starts
from shiplens.operators.materialize import checkpointed

#: Bytes of a string that is removed when it occurs again.
LENGTH = 400
#: Surroundings that one task sorts for an anchor.  Where there are more, they are divided by longer parts that equal strings share.
SORTED_TOGETHER = 2000
_PARTS = 7  # starts of strings are divided into this many ranges, again and again
_PACK = 1000  # surroundings sorted together, when their anchors have few
_TEXTS = 500


def _runs(starts: np.ndarray, length: int) -> list[int]:
    """The bytes covered by strings that begin at ``starts`` (ascending): start, end, start, end and so on."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return np.column_stack((starts[np.concatenate(([0], new))], starts[np.append(new - 1, len(starts) - 1)] + length)).ravel().tolist()


def _anchors(length: int):
    @frees_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                texts = byte_texts(part.column(1))
                rows = np.array(list(find_anchors(texts, length)), dtype=np.uint64).reshape(-1, 6)
                text = rows[:, 0].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), *(pa.array(np.ascontiguousarray(rows[:, k]).view(np.int64)) for k in range(1, 6))],
                    ["digest", "first", "size", "before", "anchor", "around"])

    return find


def _aligned_spans(rows: pa.Table, length: int) -> list[list[int]]:
    starts = aligned_repeats(rows["bytes"].to_pylist(), rows["anchor"].to_numpy(), rows["before"].to_numpy(), rows["n"].to_numpy() > 1, length, length - COVERED)
    return [_runs(s, length) for s in starts]


def _spans_anywhere(rows: pa.Table, length: int) -> list[list[int]]:
    texts = rows["bytes"].to_pylist()
    starts = repeated_starts(texts, rows["anchor"].to_numpy(), rows["place"].to_numpy(), rows["n"].to_numpy() > 1, length)
    ends = np.cumsum([len(t) for t in texts])
    return [_runs(s - (e - len(t)), length) for s, e, t in zip(np.split(starts, np.searchsorted(starts, ends[:-1])), ends.tolist(), texts, strict=True)]


def _sorted_repeats(length: int, spans: Callable[[pa.Table, int], list[list[int]]]):
    """Per surroundings: the bytes in strings that occur twice around the same anchor (rows come by anchor)."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks(), rows["around"].combine_chunks(), pa.array(spans(rows, length), pa.list_(pa.int64()))], ["anchor", "around", "spans"])

    @frees_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in chain(batches, [None]):
            if batch is not None:
                left = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
            if left is None:
                return
            ends = np.flatnonzero(np.diff(left["anchor"].to_numpy())) + 1  # the last anchor may go on
            if batch is None:
                ends = np.append(ends, len(left))
            done = group = 0
            while group < len(ends) and (batch is None or ends[-1] - done >= _PACK):
                last = min(int(np.searchsorted(ends, done + _PACK)), group + MOST_GROUPS - 1, len(ends) - 1)
                end = int(ends[last])
                if end > done:
                    yield compare(left.slice(done, end - done))
                done, group = end, last + 1
            left = left.slice(done)

    return find


_PIECES = ("part long, hull long, anchor long, around long, n long, place long, first long, low long, high long, zero long, bytes binary")


def _divide(length: int):
    """Cuts surroundings into pieces by where their strings start; equal strings have equal ``part``.

    Starts are counted from the first one that a string holding the anchor can have.  All strings that
    start in a range from ``low`` to ``high`` have a stretch in common, which names the part.  ``zero`` is where
    a string with start 0 would begin in ``bytes``.
    """
    names = [field.split()[0] for field in _PIECES.split(", ")]

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                data, low, high, zero = r["bytes"], r["low"], r["high"], r["zero"]
                step = -(-(high - low + 1) // _PARTS)
                for a in range(low, high + 1, step):
                    b = min(a + step - 1, high)
                    begin, end = max(a + zero, 0), min(b + zero, len(data) - length)
                    if begin <= end:
                        part = xxh3_64_intdigest(data[b + zero : a + zero + length], (r["anchor"] + a) % 2**64)
                        hull = data[begin : end + length]
                        rows.append((part, xxh3_64_intdigest(hull, begin - zero), r["anchor"], r["around"], r["n"], r["place"], r["first"] + begin, a, b, zero - begin, hull))
            columns = [pa.array([np.uint64(r[k]).view(np.int64) if k < 2 else r[k] for r in rows], pa.binary() if k == 10 else pa.int64()) for k in range(11)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def _divided_repeats(rows: DataFrame, length: int) -> list[DataFrame]:
    """Spans of repeats among anchors with very many surroundings, whose pieces meet in ever smaller parts.

    A piece that occurs twice repeats as a whole.  Parts with different pieces are sorted if they are small
    enough and divided again if not, in the end into single strings.
    """
    rows = rows.select("anchor", "around", "n", "place", "bytes", F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("low"),
                       F.lit(length - COVERED).cast("long").alias("high"), (F.col("before") - (length - COVERED)).alias("zero"))
    found = []
    while not rows.isEmpty():
        pieces = written(rows.repartition("anchor", "around").mapInArrow(_divide(length), _PIECES), "pieces")
        kinds = pieces.groupBy("part", "hull").agg(F.sum("n").alias("n"), F.min(F.struct("anchor", "around", "place", "first", "low", "high", "zero", "bytes")).alias("one"))
        kinds = written(kinds, "kinds")
        twice = pieces.join(kinds.where("n > 1"), ["part", "hull"], "left_semi")
        found.append(twice.select("anchor", "around", F.array("first", F.col("first") + F.octet_length("bytes")).alias("spans")))
        mixed = kinds.groupBy("part").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
        unclear = kinds.join(mixed.select("part", "kinds"), "part")
        few = unclear.where(F.col("kinds") <= SORTED_TOGETHER).select(
            F.col("part").alias("anchor"), F.col("hull").alias("around"), "n", (F.col("one.place") + F.col("one.first")).alias("place"), "one.bytes")
        edges = _sorted(few, length, _spans_anywhere).toDF("part", "hull", "spans").join(kinds, ["part", "hull"])
        found.append(edges.select("one.anchor", "one.around", F.transform("spans", lambda x: x + F.col("one.first")).alias("spans")))
        rows = unclear.where(F.col("kinds") > SORTED_TOGETHER).select("n", "one.*")
    return found


def _sorted(rows: DataFrame, length: int, spans: Callable[[pa.Table, int], list[list[int]]]) -> DataFrame:
    edges = rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_repeats(length, spans), "anchor long, around long, spans array<long>")
    return edges.where(F.size("spans") > 0)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``digest`` and ``spans`` (ascending, merged: start, end and so on) of the bytes that repeats cover.

    ``docs`` has the columns ``digest`` and ``text``; equal texts have equal digests.
    """
    found = docs.mapInArrow(_anchors(length), "digest binary, first long, size long, before long, anchor long, around long")
    found = written(found.groupBy("digest", "first", "size", "before", "anchor", "around").agg(F.count("*").alias("n")), "anchors")
    kinds = found.groupBy("anchor", "around").agg(F.sum("n").alias("n"), F.min(F.struct("digest", "first", "size", "before")).alias("at"))
    shared = found.groupBy("anchor").agg(F.sum("n").alias("places")).where("places > 1").select("anchor")
    kinds = written(kinds.join(shared, "anchor"), "surroundings")
    whole = kinds.where("n > 1").select("anchor", "around", F.array(F.lit(0).cast("long"), F.col("at")["size"]).alias("spans"))
    # Only anchors with different surroundings, of which some occur once, need a closer look.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    unclear = kinds.join(mixed.select("anchor", "kinds"), "anchor").select("anchor", "around", "n", "kinds", "at.*")
    texts = docs.where(F.octet_length("text") >= length).groupBy("digest").agg(F.any_value("text").alias("text"))
    surroundings = written(unclear.join(texts, "digest").select(
        "anchor", "around", "n", "kinds", "before", (F.xxhash64("digest").bitwiseAND(F.lit(2**61 - 1)) + F.col("first")).alias("place"),
        F.substr(F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), F.col("size").cast("int")).alias("bytes")), "bytes")
    few = surroundings.where(F.col("kinds") <= SORTED_TOGETHER).drop("kinds")
    spans = whole.union(_sorted(few, length, _aligned_spans))
    for more in _divided_repeats(surroundings.where(F.col("kinds") > SORTED_TOGETHER), length):
        spans = spans.union(more)
    # Divided surroundings have spans in many parts: brought together first, they meet each place in the texts once.
    spans = checkpointed(spans).groupBy("anchor", "around").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    moved = F.transform("spans", lambda x: x + F.col("first"))

    @F.arrow_udf("array<long>")
    @frees_memory
    def merged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            out = []
            for pieces in lists.to_pylist():
                joined: list[int] = []
                for a, b in sorted((a, b) for p in pieces for a, b in zip(p[::2], p[1::2], strict=True)):
                    if joined and a <= joined[-1]:
                        joined[-1] = max(joined[-1], b)
                    else:
                        joined += [a, b]
                out.append(joined)
            yield pa.array(out, pa.list_(pa.int64()))

    return found.join(spans, ["anchor", "around"]).groupBy("digest").agg(F.collect_set(moved).alias("pieces")).select("digest", merged("pieces").alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte is removed that lies in a string of ``length`` UTF-8 bytes which also begins anywhere
    else, in the same text or another one; overlapping occurrences count, and all occurrences go.
    Strings are judged on the texts as they come, never across two of them.  ``n_spans`` counts the
    runs of removed bytes, ``kept_sha256`` is the digest of the bytes left.  ``kept_text`` is those
    bytes as text, without characters that were cut through.  Null and empty texts keep nothing and lose nothing.
    Repeated rows repeat each other, so they lose everything from ``length`` bytes on.  Other columns
    are kept, except those with the name of a result.
    """
    key, own = free_name(docs, "digest"), free_name(docs, "spans")
    digest = text_digest(F.col(text))
    spans = checkpointed(repeated_spans(docs.select(digest.alias("digest"), F.coalesce(text, F.lit("")).alias("text")), length))
    joined = docs.withColumn(key, digest).join(spans.toDF(key, own), key, "left").drop(key)

    @F.arrow_udf("kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    @frees_memory
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in batches:
            rows = []
            for t, s in zip(byte_texts(texts), removed.to_pylist(), strict=True):
                edges = [0, *(s or []), len(t)]
                kept = b"".join([t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                rows.append((kept.decode(errors="ignore"), len(t), len(t) - len(kept), len(edges) // 2 - 1, hashlib.sha256(kept).hexdigest()))
            kinds = {"kept_text": pa.string(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    return with_fields(joined, cut(text, own), ["kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).drop(own)
