"""Token counts of whole texts by a SentencePiece model, without encoding every word anew.

No piece of the model holds a space after another character, so a text splits before each run of
spaces and the parts' counts add up.  Counts of frequent parts are sent to every task in one small
table; the others are encoded once by each Python worker, which remembers them.  Parts are never
shuffled: only each task's few frequent ones are counted together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiplens.llm.columns import with_fields

#: The broadcast table has at most this many parts, none longer than LONGEST characters.
FREQUENT = 20_000
LONGEST = 64
#: A task names a part as frequent from this share of its parts on: at most 20,000 a task.
LEAST_SHARE = 5e-5
#: A worker remembers at most this many parts, and begins anew beyond it.
REMEMBERED = 400_000

_SPACED = re.compile(" +[^ ]*")


def parts(text: str) -> list[str]:
    """The parts of a text, each without the one space that begins it (also the first part)."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [p[1:] for p in _SPACED.findall(" " + text)]
    return text.split(" ")


class PartLengths(dict):
    """Tokens of each part; starts with the frequent ones and encodes others when first asked."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.processor = SentencePieceProcessor(model_proto=model)

    def __missing__(self, part: str) -> int:
        # The library puts a space before a text, but leaves an empty one empty.
        n = len(self.processor.encode(part)) if part else 1
        if len(part) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[part] = n
        return n


_lengths: dict[int, PartLengths] = {}


def worker_lengths(model: bytes, frequent: dict[str, int]) -> PartLengths:
    """This worker's table, kept from task to task as long as model and frequent parts stay."""
    key = hash((model, frozenset(frequent.items())))
    if key not in _lengths:
        _lengths.clear()
        _lengths[key] = PartLengths(model, frequent)
    return _lengths[key]


def frequent_parts(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> list[str]:
    """The most frequent parts of all texts, at most ``most``.

    Each task counts its own parts, dropping the rarest when they become many, and passes on those
    with a share of at least ``LEAST_SHARE``; a part that frequent overall is so in some task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for t in batch.column(0).to_pylist():
                p = parts(t)
                total += len(p)
                seen.update(p)
                if len(seen) > REMEMBERED:
                    floor = LEAST_SHARE * total / 10
                    seen = Counter({k: n for k, n in seen.items() if n >= max(2, floor)})
        top = [(k, n) for k, n in seen.items() if n >= LEAST_SHARE * total and len(k) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["part", "n"])

    counted = docs.where(F.length(text) > 0).select(text).mapInArrow(count, "part string, n long")
    top = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(most)
    return [r["part"] for r in top.collect()]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the content of a SentencePiece model file; counts are those of encoding the whole
    text, without begin or end tokens.  Null and empty texts have no tokens.  Repeated rows are
    counted one by one.  Other columns are kept, except those with the name of a result.
    """
    known = PartLengths(model, {})
    frequent = docs.sparkSession.sparkContext.broadcast((model, {p: known[p] for p in frequent_parts(docs, text)}))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = worker_lengths(*frequent.value)
        for texts in batches:
            yield pa.array([sum(map(lengths.__getitem__, parts(t))) for t in texts.to_pylist()], pa.int64())

    n = tokens(F.coalesce(text, F.lit("")))
    counted = with_fields(docs, F.struct(F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                                         n.alias("n_tokens")), ["n_bytes", "n_tokens"])
    return with_fields(counted, F.struct((F.col("n_tokens") > limit).alias("over_limit")), ["over_limit"])
