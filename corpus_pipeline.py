"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a text corpus.

``run(spark, data_dir)`` applies all stages to the documents of a data folder.  Each stage takes the
documents that the one before has left, and its result is written as Parquet before the next begins,
so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.byte_bpe import encode_texts
from shiplens.llm.decontamination import mark_contamination
from shiplens.llm.queries import find_package, table, tokenizer_file, training_labels
from shiplens.llm.simhash import near_duplicates
from shiplens.llm.suffix_dedup import remove_repeats
from shiplens.llm.toxicity import score_toxicity
from shiplens.session import run_folder


#: Bytes of a passage that is removed when it occurs again: about 50 words of prose, where shorter ones may be stock phrases.
PASSAGE = 250
_USED = ("doc_id", "text")


def _kept_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns in one, except id and text, so that no result of an operator takes a column's place."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c not in _USED]
    return docs.select(*_USED, F.struct(F.lit(True).alias("row"), *others).alias("others"))


def _restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, in their order, with those in ``changed`` replaced."""
    old = {c: F.col(c) if c in _USED else F.col("others")[f"c{k}"] for k, c in enumerate(docs.columns)}
    return rows.select(*[changed.get(c, column).alias(c) for c, column in old.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic, judged by the labels of ``data_dir``.

    Null and empty texts are ordinary.  Equal texts are judged alike, and repeated rows all stay or all go.
    Without labels of both kinds everything stays; an empty table stays empty.
    """
    scored = score_toxicity(_kept_apart(docs), training_labels(spark, data_dir))
    return _restored(scored.where("predicted = 0"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; null counts as larger than all others.

    Texts without words, null ones included, are duplicates of each other.  Of rows with equal ids, repeated
    ones among them, one stays.  An empty table stays empty.
    """
    find_package(spark)
    first = near_duplicates(_kept_apart(docs)).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _restored(first.dropDuplicates(["group_print"]), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of ``PASSAGE`` bytes or more that occur more than once; all occurrences go.

    ``n_chars`` follows the text where something was removed.  Null texts stay null, and repeated rows lose what
    they have in common.  An empty table stays empty.
    """
    find_package(spark)
    kept = F.col("kept_text")
    left = remove_repeats(_kept_apart(docs), length=PASSAGE)
    n_chars = F.when(F.col("n_removed") > 0, F.char_length(kept)).otherwise(F.col("others")[f"c{docs.columns.index('n_chars')}"])
    return _restored(left, docs, text=F.when(F.col("text").isNotNull(), kept), n_chars=n_chars.cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark of ``data_dir``.

    Null and empty texts repeat nothing.  Equal texts are judged alike, and repeated rows all stay or all go.
    With an empty benchmark everything stays; an empty table stays empty.
    """
    marked = mark_contamination(_kept_apart(docs), table(spark, data_dir, "benchmark"))
    return _restored(marked.where("not contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, in place of its text; null and empty texts have none, repeated rows stay."""
    find_package(spark)
    return encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text", "n_chars")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
