"""Spelling variants: words of a corpus that one edit turns into a much more frequent word.

Two words one edit apart share the first or the last half of their letters.  So the vocabulary's acceptor
is dealt out by the state that a shared half leads to, forwards and backwards, and each part is composed
with a one-edit transducer and itself on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.acceptor import Acceptor
from shiplens.llm.columns import frees_memory, written
from shiplens.operators.materialize import checkpointed

#: Runs of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_SMALL = {c: c + 32 for c in range(65, 91)}
_HELD = 150_000  # different words that a task counts before it passes them on
_TEXTS = 500  # texts read at a time


def small_letters(word: str) -> str:
    """A-Z as a-z, other letters as they are."""
    return word.lower() if word.isascii() else word.translate(_SMALL)


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6) -> DataFrame:
    """``word`` and ``n``: how often each word of ``least_letters`` or more occurs in all texts; A-Z count as a-z.

    Null and empty texts have no words; repeated rows count each time.
    """

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(small_letters(w), n) for w, n in seen.items() if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                for t in batch.column(0)[at : at + _TEXTS].to_pylist():
                    seen.update(WORD.findall(t))
                if len(seen) > _HELD:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.where(F.length(text) > 0).select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _near(words: list[str], counts: list[int], backwards: bool, shorter: int) -> Iterator[tuple[str, int, int, str]]:
    """For each word with near words in this part: how many, and the most frequent one."""
    shared = shorter - shorter // 2 if backwards else shorter // 2
    ordered = sorted(((w[::-1] if backwards else w)[shared:], w, n) for w, n in zip(words, counts, strict=True))
    found: dict[int, list] = {}
    for i, j in Acceptor([rest for rest, _, _ in ordered]).pairs_one_edit_apart():
        (_, a, n), (_, b, m) = ordered[i], ordered[j]
        if min(len(a), len(b)) != shorter or backwards and a[: shorter // 2] == b[: shorter // 2]:
            continue  # another part has this pair
        for own, other in ((i, (-m, b)), (j, (-n, a))):
            best = found.setdefault(own, [0, other])
            best[0] += 1
            best[1] = min(best[1], other)
    for i, (near, (n, form)) in found.items():
        yield ordered[i][1], near, -n, form


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``less``: its count below zero, and ``form``) of words with near words.

    ``words`` has different words and their counts ``n``.
    """
    size = F.char_length("word")
    parts = []
    for shorter in (size, size - 1):  # a word may be the shorter or the longer one of a pair
        half = F.floor(shorter / 2).cast("int")
        parts += [F.struct(F.lit(False).alias("backwards"), shorter.alias("shorter"), F.left("word", half).alias("shared")),
                  F.struct(F.lit(True).alias("backwards"), shorter.alias("shorter"), F.right("word", shorter - half).alias("shared"))]
    key = ["backwards", "shorter", "shared"]
    dealt = words.select("word", "n", F.inline(F.array(*parts))).repartition(*key).sortWithinPartitions(*key)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, counts = None, [], []

        def found() -> list[tuple]:
            return list(_near(words, counts, part[0], part[1])) if len(words) > 1 else []

        def rows(near: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in near], kind) for k, kind in enumerate(kinds)], ["word", "near", "form_n", "form"])

        for batch in batches:
            near = []
            for word, n, *own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != part:
                    near += found()
                    part, words, counts = own, [], []
                words.append(word)
                counts.append(n)
            yield rows(near)
        yield rows(found())

    pairs = dealt.select("word", "n", *key).mapInArrow(compose, "word string, near long, form_n long, form string")
    return pairs.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word of the chain of forms.  Steps double each round, and counts grow along a chain, so rounds are few."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that occurs ``least`` times.

    ``words`` has ``word`` and ``n``; rows of one word are added up, nulls and empty words are left out, and
    so are other columns.  Words are near if one inserted, deleted or replaced code point tells them apart;
    ``n_near`` counts them.  ``form`` is the most frequent near word (the first in code-point order among
    equals) if it is ``times`` as frequent, else null, and ``form_n`` its count.  ``root`` follows the forms
    to the last; it is the word itself without a form.  An empty table has no variants.
    """
    counted = words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= least)
    counted = written(counted, "words")
    joined = counted.join(near_words(counted), "word", "left")
    best_n = -F.col("best")["less"]
    common = best_n >= times * F.col("n")
    found = checkpointed(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(common, F.col("best")["form"]).alias("form"), F.when(common, best_n).alias("form_n")))
    roots = _with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
