"""Toxicity by two Kneser-Ney letter models, one of toxic and one of ordinary documents.

Each model gives the probability of a letter after those before it in the word, six at most.  Where a
model has seen little it backs off to one that both share, built from the contexts of all documents.
Every sequence of the labelled texts counts, however rare; a letter that neither class has after its
context is judged by how much each model leaves to letters it has not seen there.
Every passage of a text gets the difference of
its two log-likelihoods per letter.  A text is judged by its most toxic passage and by how far all its
passages together exceed a margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.code_table import CodeTable
from shiplens.llm.columns import byte_blocks, byte_texts, frees_memory, with_fields
from shiplens.llm.labels import sampled_labels
from shiplens.operators.materialize import checkpointed

ORDER = 7
DISCOUNT = 0.75
#: Weight of the shared model in each class model, as a number of letters seen.
SHARED = 100.0
#: Letters of a passage, counted in bytes.
PASSAGE = 12
#: The class models are fitted on a hashed sample of about this many documents of each label.
SAMPLE = 20_000
#: Difference per letter from which on a passage adds to the excess.
MARGIN = 0.25
_SPACE = 32
#: A-Z become a-z; letters and the bytes of non-ASCII characters stay; everything else is a space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256)], np.int64)
_PAD = b" " * (PASSAGE + ORDER + 1)  # no passage reaches from one text into the next
_BATCH = 1000


def sequences(data: np.ndarray) -> np.ndarray:
    """Each byte after up to ``ORDER`` - 1 before it in its word, as a number; the byte itself is lowest."""
    letters = _LETTERS[data]
    n = max(0, len(data) - ORDER + 1)
    codes = letters[ORDER - 1 :].copy()
    inside = np.ones(n, bool)
    for k in range(1, ORDER):
        before = letters[ORDER - 1 - k : len(letters) - k]
        inside &= before != _SPACE
        codes |= np.where(inside, before, _SPACE) << (8 * k)
    return codes


def _added(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, np.int64)
    return codes[first], np.add.reduceat(counts, first) if len(codes) else counts


def count_sequences(docs: DataFrame) -> DataFrame:
    """``code``, and how often it occurs in texts of label 1, of label 0 and of any other (``text``, ``label``)."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
        for batch in batches:
            kind = batch.column(1).fill_null(2).to_numpy(zero_copy_only=False)
            for k in range(3):
                own = batch.column(0).filter(pa.array(kind == k))
                for at in range(0, len(own), _BATCH):
                    for _, _, data in byte_blocks(byte_texts(own[at : at + _BATCH]), _PAD, overlap=ORDER - 1):
                        found = np.sort(sequences(data))
                        first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))) if len(found) else found
                        more = np.zeros((len(first), 3), np.int64)
                        more[:, k] = np.diff(np.append(first, len(found)))
                        codes, counts = _added(np.concatenate((codes, found[first])), np.concatenate((counts, more)))
        yield pa.RecordBatch.from_arrays([pa.array(codes), *(pa.array(np.ascontiguousarray(c)) for c in counts.T)], ["code", "n0", "n1", "n2"])

    counted = docs.select("text", "label").mapInArrow(count, "code long, n0 long, n1 long, n2 long")
    return counted.groupBy("code").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(3)))


class PassageModel:
    """Difference of the two models' log-probabilities for every letter after its context."""

    def __init__(self, codes: np.ndarray, gains: np.ndarray):
        """``codes``: sequences, and contexts followed by a zero byte for all letters not seen after them."""
        self.gain = CodeTable(codes, gains)
        self.middle, self.scale, self.weights = np.zeros(3), np.ones(3), np.array([1.0, 0, 0, 0])

    def gains(self, codes: np.ndarray) -> np.ndarray:
        """Difference for each sequence; 0 after a context of neither class, where both models are the shared one."""
        values, found = self.gain.get(codes)
        unseen = np.flatnonzero(~found)
        values[unseen] = self.gain.get(codes[unseen] & ~255)[0]
        return values

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Of each text: the highest difference of a passage, and the logarithms of excess and length."""
        found = np.zeros((len(texts), 3))
        for owner, at, data in byte_blocks(texts, _PAD, overlap=PASSAGE + ORDER):
            gain = np.zeros(len(data) + PASSAGE)
            gain[: len(data) - ORDER + 1] = self.gains(sequences(data))
            sums = np.cumsum(gain)
            passages = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
            found[owner, 0] = np.maximum(found[owner, 0], np.maximum.reduceat(passages, at))
            found[owner, 1] += np.add.reduceat(np.maximum(passages - MARGIN, 0), at)
        found[:, 2] = [len(t) for t in texts]
        found[:, 1:] = np.log1p(found[:, 1:])
        return found

    def calibrate(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Fit a logistic curve from the features to the probability, by Newton's method."""
        self.middle, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = np.column_stack(((x - self.middle) / self.scale, np.ones(len(x))))
        w = np.zeros(4)
        for _ in range(60):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            h = (z * (weight * p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(4)
            w += np.clip(np.linalg.solve(h, z.T @ (weight * (y - p)) - 0.1 * w), -2, 2)
        self.weights = w

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.middle) / self.scale @ self.weights[:3] + self.weights[3]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_passages(docs: DataFrame) -> PassageModel:
    """Fit the models to ``docs`` (``text``; ``label`` 1, 0 or null); all texts feed the shared one."""
    counts = checkpointed(count_sequences(docs))
    tail, context = F.col("code").bitwiseAND(F.lit(256 ** (ORDER - 1) - 1)), F.shiftright("tail", 8)
    # Kneser-Ney: a byte counts once for each different byte that precedes its context.
    tails = counts.groupBy(tail.alias("tail")).agg(F.count("*").alias("n")).withColumn("context", context)
    contexts = tails.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    continued = (F.col("n") - DISCOUNT) / F.col("total") + DISCOUNT * F.col("kinds") / F.col("total") / 256
    all_texts = F.col("n0") + F.col("n1") + F.col("n2")
    of_class = [c for k in (0, 1) for c in (F.sum(f"n{k}").alias(f"total{k}"), F.count_if(F.col(f"n{k}") > 0).alias(f"kinds{k}"))]
    seen = counts.groupBy(F.shiftright("code", 8).alias("before")).agg(F.sum(all_texts).alias("all"), F.count("*").alias("followers"), *of_class)
    shared = (all_texts - DISCOUNT + DISCOUNT * F.col("followers") * continued) / F.col("all")
    # What each class model leaves to the shared one after a context, as a number of letters.
    rest = [DISCOUNT * F.col(f"kinds{k}") + SHARED for k in (0, 1)]
    ordinary, toxic = ((F.greatest(F.col(f"n{k}") - DISCOUNT, F.lit(0.0)) + rest[k] * shared) / (F.col(f"total{k}") + SHARED) for k in (0, 1))
    known = counts.where("n0 + n1 > 0").withColumns({"tail": tail, "before": F.shiftright("code", 8)})
    rows = known.join(tails, "tail").join(contexts, "context").join(seen, "before").select("code", F.log(toxic / ordinary).cast("float").alias("gain"))
    unseen = F.log(rest[1] / (F.col("total1") + SHARED) / (rest[0] / (F.col("total0") + SHARED)))
    others = seen.where("total0 + total1 > 0").select(F.shiftleft("before", 8).alias("code"), unseen.cast("float").alias("gain"))
    found = rows.unionByName(others).toArrow()
    return PassageModel(found["code"].to_numpy(), found["gain"].to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                   sample: int = SAMPLE, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (probability of being toxic) and ``predicted`` (1 from ``threshold`` on, else 0).

    ``labels`` holds ``doc_id`` and a label of 0 or 1 for the documents to learn from; the shared
    model comes from all texts of ``docs``.  The two class models are fitted on three quarters of a
    hashed sample of about ``sample`` documents of each label, the probabilities on the last quarter.
    Nulls, and ids with both labels, teach nothing; if either part lacks one of the labels, every score is 0.
    Null and empty texts have no passage and a score near 0.  Repeated rows are scored alike.  Other
    columns are kept, except those with the name of a result.
    """
    known = checkpointed(sampled_labels(labels, label, doc_id, sample).withColumn("fit", F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(4)) > 0))
    kinds = {tuple(r) for r in known.select("label", "fit").distinct().collect()}
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    model = None
    if len(kinds) == 4:
        model = fit_passages(texts.join(F.broadcast(known.where("fit").select("id", "label")), "id", "left"))
    uncalibrated = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    @frees_memory
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for t in batches:
            yield pa.array([list(x) for at in range(0, len(t), _BATCH) for x in uncalibrated.value.features(byte_texts(t[at : at + _BATCH]))],
                           pa.list_(pa.float64()))

    if model is not None:
        rest = texts.join(F.broadcast(known.where("not fit")), "id").select("label", "weight", features("text").alias("x")).toArrow()
        if len(set(rest["label"].to_pylist())) == 2:
            model.calibrate(np.array(rest["x"].to_pylist()), rest["label"].to_numpy(), rest["weight"].to_numpy())
        else:
            model = None  # labels of documents that aren't there
    final = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    @frees_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = final.value
        for t in batches:
            parts = [np.zeros(len(t))] if model is None else [
                model.probability(model.features(byte_texts(t[at : at + _BATCH]))) for at in range(0, len(t), _BATCH)]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    scored = with_fields(docs, F.struct(score(text).alias("score")), ["score"])
    return with_fields(scored, F.struct((F.col("score") >= threshold).cast("int").alias("predicted")), ["predicted"])
