"""Quality classification of documents from random-indexing word vectors.

Every word has a fixed random vector.  A word's meaning vector is the sum of the random vectors of
its neighbours over the whole corpus, so words used alike get alike vectors.  Runs of punctuation are words
too, and so is the repetition of a word.  A document is the mean of its words' vectors; a network of two
layers turns it into a probability, whose temperature is set on labelled documents that the network has not
seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import byte_blocks, byte_texts, with_fields
from shiplens.llm.labels import sampled_labels

#: Words are numbered by a hash of their characters; the last number stands for a word that repeats the one before it.
WORDS = 1 << 18
REPEATED = WORDS
DIMENSIONS = 32
#: The network is fitted on a hashed sample of about this many documents of each label.
SAMPLE = 20_000
HIDDEN = 24
_FACTOR = 0x9E3779B97F4A7C15
#: 0: white space and control characters, 1: letters, digits and the bytes of non-ASCII characters, 2: punctuation.
_KINDS = np.array([0 if b <= 32 or b == 127 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_BYTES = np.arange(256, dtype=np.uint64) * (_KINDS > 0)
#: The first two bytes of characters in scripts without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF)):
    _UNSPACED[_first : _last + 1] = True


def word_numbers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins, and its number, which depends on all its characters.

    A word is a run of letters and digits or of punctuation, or one character of a script without spaces
    between words.
    """
    kinds = _KINDS[data]
    begins = kinds > 0
    begins[1:] &= kinds[1:] != kinds[:-1]
    wide = np.flatnonzero(data[:-1] >= 0xE0)
    wide = wide[_UNSPACED[data[wide].astype(np.int64) << 8 | data[wide + 1]]]
    begins[wide] = True
    after = wide[wide + 3 < len(data)] + 3
    begins[after] = kinds[after] > 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts
    # A polynomial of the bytes from the word's begin on: white space after it adds 0.
    h = np.add.reduceat(_BYTES[data] * np.cumprod(np.full(len(data), _FACTOR, np.uint64)), starts)
    h *= np.cumprod(np.full(len(data), pow(_FACTOR, -1, 1 << 64), np.uint64))[starts]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = ((h ^ (h >> np.uint64(32))) % np.uint64(WORDS)).astype(np.int64)
    numbers[1:][h[1:] == h[:-1]] = REPEATED
    return starts, numbers


@cache
def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each number's fixed vector, as the places and values (1 or -1) of its four components; the others are 0."""
    draw = np.random.RandomState(7)
    size = (4, WORDS + 1)
    return draw.randint(0, DIMENSIONS, size), draw.choice(np.array([-1, 1]), size)


def add_neighbours(sums: np.ndarray, texts: list[bytes]) -> None:
    """Add to each word's row of ``sums`` the random vectors of those right before and after it in ``texts``."""
    places, values = random_vectors()
    flat = sums.reshape(-1)
    for _, at, data in byte_blocks(texts, b"\n"):
        starts, n = word_numbers(data)
        text = np.searchsorted(at, starts, "right")
        near = text[1:] == text[:-1]
        left, right = n[:-1][near], n[1:][near]
        for own, other in ((left, right), (right, left)):
            for place, value in zip(places, values, strict=True):
                np.add.at(flat, own * DIMENSIONS + place[other], value[other])


def document_vectors(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean of the vectors of each text's words; zeros where there are none."""
    sums, counts = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros((len(texts), 1), np.float32)
    for owner, at, data in byte_blocks(texts, b"\n"):
        starts, n = word_numbers(data)
        ends = np.searchsorted(starts, np.append(at[1:], len(data)))
        for text, first, last in zip(owner, np.append(0, ends[:-1]), ends, strict=True):
            sums[text] += vectors[n[first:last]].sum(axis=0, dtype=np.float64)
            counts[text] += last - first
    return sums / np.maximum(counts, 1)


class Network:
    """Two layers fitted with Adam, then a temperature that makes its probabilities fit unseen documents."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 60):
        draw = np.random.RandomState(3)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.p = [draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                  draw.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        unseen = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
        seen = np.flatnonzero(~unseen)
        m, v, step = [np.zeros_like(p) for p in self.p], [np.zeros_like(p) for p in self.p], 0
        z = (x - self.mean) / self.scale
        for _ in range(rounds):
            draw.shuffle(seen)
            for at in range(0, len(seen), 128):
                i = seen[at : at + 128]
                h = np.tanh(z[i] @ self.p[0] + self.p[1])
                d = weight[i] * (1 / (1 + np.exp(-np.clip(h @ self.p[2] + self.p[3], -30, 30))) - y[i]) / len(i)
                back = np.outer(d, self.p[2]) * (1 - h * h)
                step += 1
                for k, g in enumerate((z[i].T @ back + 1e-4 * self.p[0], back.sum(0), h.T @ d, np.array([d.sum()]))):
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.999 * v[k] + 0.001 * g * g
                    self.p[k] -= 0.005 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        if unseen.any():
            def loss(t: float) -> float:
                self.temperature = t
                p = np.clip(self.probability(x[unseen]), 1e-9, 1 - 1e-9)
                return -(weight[unseen] * np.where(y[unseen] == 1, np.log(p), np.log(1 - p))).sum()

            self.temperature = float(min(np.geomspace(0.5, 8, 40), key=loss))

    def probability(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.mean) / self.scale @ self.p[0] + self.p[1])
        return 1 / (1 + np.exp(-np.clip((h @ self.p[2] + self.p[3]) / self.temperature, -30, 30)))


_BATCH = 500  # texts turned into vectors at a time
_ROWS = 10_000  # sums handed over at a time


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The vector of each word: the random vectors of its neighbours in all texts, scaled to length one."""
    names = [f"d{k}" for k in range(DIMENSIONS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((WORDS + 1, DIMENSIONS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                add_neighbours(sums, byte_texts(batch.column(0)[at : at + _BATCH]))
        found = np.flatnonzero(sums.any(axis=1))
        for at in range(0, len(found), _ROWS):
            rows = found[at : at + _ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, np.ascontiguousarray(sums[rows].T))], ["number", *names])

    parts = docs.select(text).mapInArrow(add, ", ".join(f"{c} long" for c in ("number", *names)))
    summed = parts.groupBy("number").agg(*(F.sum(c).cast("float").alias(c) for c in names)).toArrow()
    vectors = np.zeros((WORDS + 1, DIMENSIONS), np.float32)
    vectors[summed["number"].to_numpy()] = np.column_stack([summed[c].to_numpy() for c in names])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def classify_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
                     sample: int = SAMPLE, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on, else 0).

    ``labels`` holds ``doc_id`` and a label of 0 or 1 for the documents to learn from; the word vectors
    come from all texts of ``docs``.  The network is fitted on a hashed sample of about ``sample``
    documents of each label.  Nulls, and ids with both labels, teach nothing; if fewer than two labels
    remain, every score is the share of label 1 (0.5 without labels).  Null and blank texts have no
    words and are scored as such.  Repeated rows are scored alike.  Other columns are kept, except
    those with the name of a result.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs, text))

    @F.arrow_udf("array<float>")
    def vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([list(v) for at in range(0, len(texts), _BATCH)
                            for v in document_vectors(byte_texts(texts[at : at + _BATCH]), vectors.value)], pa.list_(pa.float32()))

    known = sampled_labels(labels, label, doc_id, sample)
    seen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").select(
        "id", "label", "weight", vector("text").alias("vector")).toArrow().sort_by("id")
    y = seen["label"].to_numpy()
    network, share = None, float(y.mean()) if len(y) else 0.5
    if len(y) and 0 < share < 1:
        network = Network(np.array(seen["vector"].to_pylist()), y, seen["weight"].to_numpy())
    fitted = spark.sparkContext.broadcast((network, share))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network, share = fitted.value
        for texts in batches:
            found = [np.full(len(texts), share)] if network is None else [
                network.probability(document_vectors(byte_texts(texts[at : at + _BATCH]), vectors.value))
                for at in range(0, len(texts), _BATCH)]
            yield pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

    scored = with_fields(docs, F.struct(score(text).alias("score")), ["score"])
    return with_fields(scored, F.struct((F.col("score") >= threshold).cast("int").alias("predicted")), ["predicted"])
