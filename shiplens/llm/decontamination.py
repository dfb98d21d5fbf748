"""Benchmark decontamination: documents that repeat passages of test items.

Passages are found with the multi-pattern search of Wu and Manber, with words as its letters.  A
table of word pairs tells how far the search may jump ahead; where it can't jump, the pair names a
bucket of test strings, and comparing the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import byte_texts, free_name, text_digest, with_fields
from shiplens.session import run_folder

#: Letters and digits of a word: 0-9, a-z and every byte of a non-ASCII character; A-Z become a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WINDOW_WORDS = 13
#: Test items are searched for in blocks of at most about this many bytes of text.
BLOCK_BYTES = 2_000_000
_HITS = "n_words long, spans array<long>, items array<string>"
_NONE = '{"n_words": 0, "spans": [], "items": []}'


def words(text: bytes) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z as a-z."""
    return text.translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds all occurrences of equally long word windows in a list of words."""

    def __init__(self, length: int):
        self.length = length
        #: last word of a pair -> first word of the pair -> words to jump ahead; 0: look in the bucket.
        self.shifts: dict[bytes, dict[bytes, int]] = {}
        #: last pair of a window -> the windows that end in it -> the items that hold them.
        self.buckets: dict[tuple[bytes, bytes], dict[bytes, set]] = {}

    def add(self, window: list[bytes], item) -> None:
        m = self.length
        before = [b"", *window]  # a window of one word pairs it with nothing
        for i in range(m):
            if i or m == 1:
                at = self.shifts.setdefault(window[i], {})
                at[before[i]] = min(at.get(before[i], m), m - 1 - i)
            else:  # the window's first word may end a pair that lies half outside
                self.shifts.setdefault(window[0], {})
        self.buckets.setdefault((before[m - 1], window[-1]), {}).setdefault(b" ".join(window), set()).add(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of each occurrence."""
        m, n, shifts, buckets = self.length, len(text), self.shifts, self.buckets
        i, default = m - 1, max(m - 1, 1)
        while i < n:
            pairs = shifts.get(text[i])
            if pairs is None:
                i += m
                continue
            before = text[i - 1] if m > 1 else b""
            jump = pairs.get(before, default)
            if jump:
                i += jump
                continue
            found = buckets[before, text[i]].get(b" ".join(text[i - m + 1 : i + 1]))
            if found:
                yield i - m + 1, found
            i += 1


def window_searches(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search for each length of window; an item shorter than ``window`` is one window."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        w = words((text or "").encode())
        m = min(window, len(w))
        for i in range(len(w) - m + 1 if m else 0):
            by_length.setdefault(m, WindowSearch(m)).add(w[i : i + m], item)
    return list(by_length.values())


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching spans joined, as start, end, start, end and so on."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _search(items: list[tuple[str | None, str | None]], window: int):
    """A UDF that adds the occurrences of ``items`` to what earlier blocks of items have found."""

    @F.arrow_udf(_HITS)
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = window_searches(items, window)
        for texts, before in columns:
            rows = []
            for text, seen in zip(byte_texts(texts), before.to_pylist(), strict=True):
                w = words(text)
                spans = list(zip(seen["spans"][::2], seen["spans"][1::2], strict=True))
                found = set(seen["items"])
                for s in searches:
                    for at, ids in s.find(w):
                        spans.append((at, at + s.length))
                        found |= ids
                rows.append({"n_words": len(w), "spans": _merged(spans), "items": sorted(found - {None})})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))

    return search


def _found_in_texts(docs: DataFrame, text: str, blocks: Iterator[list[tuple[str | None, str | None]]], window: int,
                    key: str, hits: str) -> DataFrame:
    """What the blocks of items have in common with each text: its digest as ``key``, occurrences as ``hits``.

    Each block reads the texts once and leaves a row per different text that it occurs in, so nothing else is stored.
    """
    path = run_folder(docs.sparkSession, "passages")
    texts = docs.select(text_digest(F.col(text)).alias("digest"), F.col(text).alias("text"))
    for block in blocks:
        search = _search(block, window).asNondeterministic()  # else the filter below would search a second time
        found = texts.select("digest", search("text", F.from_json(F.lit(_NONE), _HITS)).alias("found")).where(F.size("found.spans") > 0)
        found.select("digest", "found.spans", "found.items").distinct().write.mode("append").parquet(path)
    whole = docs.sparkSession.read.schema("digest binary, spans array<long>, items array<string>").parquet(path).groupBy("digest").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return whole.select(F.col("digest").alias(key), F.struct(F.lit(0).cast("long").alias("n_words"), "spans", "items").alias(hits))


def mark_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW_WORDS, least_share: float = 0.05,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the words that occur in windows of ``window`` consecutive words of test items.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence), ``spans`` (word positions of the hit
    runs: start, end, start, end and so on), ``items`` (ids of the items found, as sorted strings),
    ``n_items``, ``items_sha256`` (of the comma-joined ids) and ``contaminated`` (some word is hit, and
    at least ``least_share`` of them are).

    The items are sent to the tasks in blocks of bounded size, one after another, so a test suite of
    any size fits in memory.  One block needs no shuffle; with more, what the others find is joined to the documents.  An item with fewer words is one window, an
    item without words none.  Items with the same id count once; an item without an id marks words
    but isn't listed.  A null or empty document has no words and is clean.  Repeated documents are
    judged one by one.  Other columns are kept, except those with the name of a result.
    """
    items = items.select(F.col(item_id).cast("string"), F.col(item_text))
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))

    def block(b: int) -> list[tuple[str | None, str | None]]:
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == b) if blocks > 1 else items
        return [tuple(r) for r in rows.collect()]

    hits, key = free_name(docs, "hits"), free_name(docs, "digest")
    none = F.from_json(F.lit(_NONE), _HITS)
    found = docs.withColumn(hits, none)
    if blocks > 1:
        others = _found_in_texts(docs, text, map(block, range(1, blocks)), window, key, hits)
        found = docs.withColumn(key, text_digest(F.col(text))).join(others, key, "left").withColumn(hits, F.coalesce(hits, none)).drop(key)
    found = found.withColumn(hits, _search(block(0), window)(text, hits))
    h = F.col(hits)
    n_hit = F.aggregate(F.transform(h["spans"], lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"),
                        lambda a, x: a + x)
    result = F.struct(
        h["n_words"].alias("n_words"), n_hit.alias("n_hit"), h["spans"].alias("spans"), h["items"].alias("items"),
        F.size(h["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(h["items"], ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.lit(least_share) * h["n_words"])).alias("contaminated"),
    )
    return with_fields(found, result, ["n_words", "n_hit", "spans", "items", "n_items", "items_sha256", "contaminated"]).drop(hits)
