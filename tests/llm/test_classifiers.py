"""Accuracy on held-out documents of the test tables, and tables with little or nothing to learn from."""

import os
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shiplens.llm import language, queries, quality, toxicity


def held_out_accuracy(scored, labels, label):
    known = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return known.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def found_share(scored, labels, label, value):
    """The share of held-out documents with this label that are predicted to have it."""
    known = scored.where("held_out").join(labels, "doc_id").where(F.col(label) == value)
    return known.agg(F.avg((F.col("predicted") == value).cast("double"))).first()[0]


def test_quality(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    assert held_out_accuracy(queries.document_quality(spark, sf001), labels, "quality") >= 0.97


def test_bad_documents_are_found_by_word_vectors(spark, sf01):
    """Most documents are good, so accuracy alone would hide missing the bad ones."""
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    scored = queries.document_quality(spark, sf01).cache()
    assert held_out_accuracy(scored, labels, "quality") >= 0.99
    assert found_share(scored, labels, "quality", 0) >= 0.9


def test_toxicity(spark, sf001):
    """The share of ordinary documents is 0.91; most toxic ones must be found."""
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = queries.document_toxicity(spark, sf001).cache()
    assert held_out_accuracy(scored, labels, "toxic") >= 0.94
    assert found_share(scored, labels, "toxic", 1) >= 0.5  # about eight documents


def test_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] >= 0.97


def test_little_to_learn_from(spark, texts):
    docs = texts(["some words", None, "", "12 %", "some words"], clash="score")
    none = spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 0, 0), (2, 1, 1)], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in quality.classify_quality(docs, none).collect()} == {0.5}
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, none).collect()} == {0}
    training = spark.createDataFrame([("some words", "en"), (None, "de"), ("x", None)], "text string, lang string")
    found = language.identify_language(docs, training).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "und", "und", "und", "en"]
    assert {r["lang_pred"] for r in language.identify_language(docs, training.limit(0)).collect()} == {"und"}
    for empty in (quality.classify_quality(texts([]), none), toxicity.score_toxicity(texts([]), none), language.identify_language(texts([]), training)):
        assert empty.count() == 0


def test_quality_is_learned_from_words_of_one_shape(spark):
    """Made-up texts: good and bad ones differ only in the letters of words of equal length."""
    draw = random.Random(1)
    words = {1: ["harbour", "morning", "teacher", "weather", "кораблю", "учителя"], 0: ["jackpot", "voucher", "winning", "cheaper", "скидкам", "выигрыш"]}
    rows = [(i, " ".join(draw.sample(words[i % 2], 6) + draw.sample(words[i % 2], 5)), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.classify_quality(docs.select("doc_id", "text"), docs.where("doc_id < 120"), threshold=0.5)
    assert scored.where("doc_id >= 120").join(docs.select("doc_id", "quality"), "doc_id").where("predicted != quality").count() == 0


def test_words_are_told_by_all_their_characters():
    texts = ["Harbour harbous, Harbour,harbouS", "я" * 80 + "аб " + "я" * 80 + "ба", "港口 港", "", "% %", "a  a a!! !!"]
    numbers = [quality.word_numbers(np.frombuffer(t.encode(), np.uint8))[1].tolist() for t in texts]
    assert [len(n) for n in numbers] == [6, 2, 3, 0, 2, 5]
    assert numbers[0][0] == numbers[0][3] and numbers[0][2] == numbers[0][4] and len(set(numbers[0])) == 4
    assert numbers[1][0] != numbers[1][1]
    assert numbers[2][0] == numbers[2][2] != numbers[2][1]
    assert numbers[4][1] == numbers[5][1] == numbers[5][2] == numbers[5][4] == quality.REPEATED


def test_word_vectors_are_sums_of_neighbours(spark, texts):
    """Against adding up the neighbours' random vectors one by one, also across the blocks of a long text."""
    values = ["a b c a", "c, b", None, "", "a", "b c " * 700_000 + "a"]
    places, signs = quality.random_vectors()
    sums = defaultdict(lambda: np.zeros(quality.DIMENSIONS))
    number = lambda w: int(quality.word_numbers(np.frombuffer(w.encode(), np.uint8))[1][0])
    for v in values[:5]:
        words = [number(w) for w in re.findall(r"\w+|,", v or "")]
        for own, other in [*zip(words, words[1:]), *zip(words[1:], words)]:
            np.add.at(sums[own], places[:, other], signs[:, other])
    found = quality.word_vectors(texts(values[:5]))
    assert sorted(sums) == np.flatnonzero(found.any(axis=1)).tolist()
    for n, v in sums.items():
        assert np.allclose(found[n], v / np.linalg.norm(v), atol=1e-6)
    long = quality.document_vectors([v.encode() for v in values if v], found)
    mean = (found[number("b")] + found[number("c")]) * 700_000 + found[number("a")]
    assert np.allclose(long[-1], mean / 1_400_001, atol=1e-4)


def test_rare_toxic_expressions_count_in_a_large_corpus(spark):
    """Made-up texts: one expression stands once among four million letters of its class."""
    common = "some words of no interest " * 160_000
    docs = spark.createDataFrame([(common + "zorgblat", 1), (common, 0), ("zorgblip", None)], "text string, label int")
    model = toxicity.fit_passages(docs)
    gains = model.gains(toxicity.sequences(np.frombuffer(b"       zorgblat", np.uint8)))
    assert (gains[1:] > 0).all()
    # Never seen in either class, but after a context that only toxic texts have: the ordinary model leaves more to it.
    unseen = model.gains(toxicity.sequences(np.frombuffer(b"zorgblip", np.uint8)))
    assert unseen[-1] == 0 and unseen[-2] < 0


def test_copies_are_sampled_as_one_text(spark, texts):
    """However many copies a text has, it is one of the different texts that the sample is drawn from."""
    rows = [("good morning dear people", "en"), ("guten morgen liebe leute", "de")] * 500
    training = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify_language(texts(["good people", "liebe leute"]), training, sample=2).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de"]
