"""Language identification by the nearest centroid of letter n-grams.

A text is a vector of hashed three-byte sequences, weighted by TF-IDF and scaled to length one.  Each
language has a few centroids, clustered from its training texts; a text gets the language of the
centroid with the highest cosine, and is marked as rejected when even that one is farther away than
nearly all training texts of the language are from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import byte_texts, with_fields

UNKNOWN = "und"
BITS = 12
DIMENSIONS = 1 << BITS
CENTROIDS = 4
#: Centroids are fitted on a hashed sample of about this many different texts of each language.
SAMPLE = 1000
#: Share of a language's training texts that lie beyond its distance limit.
BEYOND = 0.005
_TEXTS = 128  # texts turned into vectors at a time
_BYTES = 4_000_000  # bytes of a text looked at at a time
#: A-Z become a-z; letters and the bytes of non-ASCII characters stay; everything else is a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _codes(text: bytes) -> np.ndarray:
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS)


def sequence_counts(texts: list[bytes]) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in each text, with a space at either end."""
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(counts, texts, strict=True):
        text = b" " + text.translate(_LETTERS) + b" "
        for at in range(0, len(text) - 2, _BYTES):
            row += np.bincount(_codes(text[at : at + _BYTES + 2]), minlength=DIMENSIONS)
    return counts


def _vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    v = np.log1p(sequence_counts(texts)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    for at in range(0, len(texts), _TEXTS):
        yield byte_texts(texts[at : at + _TEXTS])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts (first column) that hold each sequence, and last the number of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for part in _batches(batch.column(0)):
                total[:-1] += np.count_nonzero(sequence_counts(part), axis=0)
                total[-1] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["sequence", "n"])

    found = np.zeros(DIMENSIONS + 1)
    for r in texts.mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n")).collect():
        found[r["sequence"]] = r["n"]
    return found


def cluster(vectors: np.ndarray, copies: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centroids of length one: spherical k-means that starts from far-apart vectors.

    Each vector counts as often as it has ``copies``.
    """
    centroids = vectors[:1]
    while len(centroids) < k:
        near = (vectors @ centroids.T).max(axis=1)
        if near.min() > 0.999:
            break
        centroids = np.vstack([centroids, vectors[near.argmin()]])
    weighted = vectors * copies[:, None]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([weighted[own == c].sum(axis=0) for c in np.unique(own)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32)


def identify_language(docs: DataFrame, training: DataFrame, text: str = "text", lang: str = "lang",
                      sample: int = SAMPLE, centroids: int = CENTROIDS) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected``.

    ``training`` has the columns ``text`` and ``lang``; rows where either is null are left out.  The weights of
    sequences are counted over all its rows; the centroids are fitted on a sample of about ``sample``
    different texts of each language, chosen by a hash of the text and weighted by their copies.
    A text that is null or has no letter gets ``und`` and the score 0, as does every text when there is nothing to learn from.  Of equally near
    languages the first in alphabetical order wins.  Other columns are kept, except those with the
    name of a result.
    """
    training = training.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    seen = document_frequencies(training.select("text"))
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(1)

    @F.arrow_udf("binary")
    def vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([v.tobytes() for part in _batches(texts) for v in _vectors(part, idf)], pa.binary())

    def fit(rows: pa.Table) -> pa.Table:
        v = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        copies = rows["copies"].to_numpy()
        found = cluster(v, copies, centroids)
        limit = float(np.quantile((v @ found.T).max(axis=1), BEYOND, weights=copies, method="inverted_cdf"))
        return pa.table({"lang": rows["lang"][:1], "centroids": pa.array([found.tobytes()], pa.binary()), "least": [limit]})

    digest = F.xxhash64("text")
    sizes = {r["lang"]: r["n"] for r in training.groupBy("lang").agg(F.count_distinct(digest).alias("n")).collect()}
    size = F.create_map(*(F.lit(x) for pair in (sizes or {"": 0}).items() for x in pair))[F.col("lang")]
    sampled = training.where(F.pmod(digest, F.lit(1_000_000)) * size < F.lit(1_000_000 * sample))
    sampled = sampled.groupBy("lang", "text").agg(F.count("*").alias("copies"))
    fitted = sampled.select("lang", "copies", vector("text").alias("vector")).groupBy("lang").applyInArrow(fit, "lang string, centroids binary, least double")
    model = sorted(fitted.collect(), key=lambda r: r["lang"])
    own = [np.frombuffer(r["centroids"], np.float32).reshape(-1, DIMENSIONS) for r in model]
    names = np.repeat(np.arange(len(model)), [len(c) for c in own])
    known = docs.sparkSession.sparkContext.broadcast(
        (np.vstack([*own, np.zeros((0, DIMENSIONS), np.float32)]), names, [r["lang"] for r in model], [r["least"] for r in model]))
    result = "lang_pred string, score double, rejected boolean"

    @F.arrow_udf(result)
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix, of, languages, least = known.value
        for texts in batches:
            rows = []
            for at in range(0, len(texts), _TEXTS):
                part = texts[at : at + _TEXTS]
                cosines = _vectors(byte_texts(part), idf) @ matrix.T
                for t, c in zip(part.to_pylist(), cosines, strict=True):
                    if not len(c) or not t or not any(map(str.isalpha, t)):
                        rows.append((UNKNOWN, 0.0, True))
                    else:
                        best = int(c.argmax())
                        rows.append((languages[of[best]], min(1.0, max(0.0, float(c[best]))), bool(c[best] < least[of[best]])))
            yield pa.StructArray.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                ["lang_pred", "score", "rejected"])

    return with_fields(docs, nearest(text), ["lang_pred", "score", "rejected"])

