"""Best-fit packing: documents as token sequences of one length, with as little empty space as can be.

Documents longer than a sequence are cut.  How the pieces share sequences is found by a grouping genetic
algorithm on islands: each is a task that breeds packings of its own, and the best ones migrate between
them.  Pieces of one length are interchangeable, so packings are made of the numbers of pieces by length
and the pieces are placed afterwards, where they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.llm.bin_groups import Packing, evolve, fitness, least_bins
from shiplens.llm.columns import written
from shiplens.operators.joins import small_side

ISLANDS = 6
EPOCHS = 3
#: How byte-level tokenizers split texts into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TEXTS = 200  # texts cut before their pieces are passed on
_RANKS = 45  # bits for a piece's number among those of its length


def read_encoding(content: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer's ``.json`` file, by the faster library.

    Both give the same ids where tokens are numbered in the order of their merges, which is checked.
    """
    parsed = json.loads(content)
    model, added = parsed["model"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
    # Bytes that aren't printable stand as characters from 256 on, in their order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)).difference(printable)))}
    ranks = {bytes(map(letters.__getitem__, token)): n for token, n in model["vocab"].items() if token not in added}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or len(set(merged)) + 256 != len(ranks) or min(merged) < 256:
        raise ValueError("tokens aren't numbered in the order of their merges")
    return tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, ids: bool) -> DataFrame:
    """The pieces of all documents, each with its task and its number among the task's pieces of that length."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "task": pa.int32(), "nth": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int32())} if ids else {}
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, seen = read_encoding(sent.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                owner, rows = [], []
                for k, t in enumerate(some.column(1).fill_null("").to_pylist()):
                    coded = encoding.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() + last
                    n = len(coded) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        part = coded[4 * a : 4 * b]
                        owner.append(k)
                        rows.append((piece, a, b - a, crc32(part), task, seen[b - a], np.frombuffer(part, "<i4")))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(owner, pa.int64())), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values()))], ["doc_id", *kinds])

    schema = f"doc_id {docs.schema[0].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.mapInArrow(cut, schema + (", ids array<int>" if ids else ""))


def breed(spark: SparkSession, items: dict[int, int], capacity: int, islands: int = ISLANDS, epochs: int = EPOCHS) -> Packing:
    """The best packing found on all islands.

    After each epoch an island passes on its two best packings: it goes on with them and with the best of
    the island before it.  A packing has some thousand rows at most, whatever the number of documents.
    """
    goal = least_bins(items, capacity)
    elites: list[list[Packing]] = [[] for _ in range(islands)]
    for epoch in range(epochs):
        sent = spark.sparkContext.broadcast((items, elites))

        def live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, elites = sent.value
            for batch in batches:
                for island in batch.column(0).to_pylist():
                    best = evolve(elites[island] + elites[island - 1][:1], items, capacity, goal, seed=epoch * islands + island)[:2]
                    packed = [json.dumps(list(p.items())) for p in best]
                    yield pa.RecordBatch.from_arrays([pa.array([island] * len(best)), pa.array(packed)], ["island", "packing"])

        elites = [[] for _ in range(islands)]
        for row in spark.range(0, islands, 1, islands).mapInArrow(live, "island long, packing string").collect():
            elites[row["island"]].append({tuple(map(tuple, contents)): n for contents, n in json.loads(row["packing"])})
        sent.unpersist()
        best = max((p for found in elites for p in found), key=lambda p: fitness(p, capacity))
        if sum(best.values()) <= goal:
            break
    return best


class Places:
    """Where each piece goes: from its length and its number among all pieces of that length."""

    def __init__(self, packing: Packing):
        rows, used, sequences = [], {}, 0
        for contents, n in packing.items():
            offset = 0
            for length, each in contents:
                first = used.get(length, 0)
                rows.append((length << _RANKS | first, each, sequences, offset))
                used[length] = first + n * each
                offset += length * each
            sequences += n
        self.key, self.each, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy()

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence, and offset in it."""
        key = length << _RANKS | number
        row = np.searchsorted(self.key, key, "right") - 1
        bins, nth = np.divmod(key - self.key[row], self.each[row])
        return self.sequence[row] + bins, self.offset[row] + nth * length


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2, text: str = "text", doc_id: str = "doc_id",
                   ids: bool = False) -> DataFrame:
    """One row per piece of a document, packed into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a ``.json`` file with byte-level pieces.  A document is the ids of its
    whole text, then ``end``; null and empty texts are just that.  Only longer ones are cut, and all pieces
    but the first are full.  Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id``, ``offset``
    (its place there; sequences have no gaps) and, if asked for, ``ids``.  Repeated rows and ids are packed
    one by one; other columns of ``docs`` are left out.  An empty table needs no sequence.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), tokenizer, capacity, end, ids), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = small_side(counts.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    items = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    full = {((capacity, 1),): items.pop(capacity)} if capacity in items else {}
    places = spark.sparkContext.broadcast(Places(full | (breed(spark, items, capacity) if items else {})))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.value.of(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    placed = pieces.join(firsts.drop("n"), ["length", "task"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *(["ids"] if ids else []))
