import os

import corpus_pipeline


def test_every_stage_works_on_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, odd_dir).cache()
        assert 0 < left.count() <= rows
        if name != corpus_pipeline.STAGES[-1][0]:
            assert left.dtypes == docs.dtypes
        docs, rows = left, left.count()


def test_near_duplicates_leave_one_document(spark):
    text = "one two three four five six seven"
    rows = [(2, text, "en", "s", 1), (1, text, "en", "s", 1), (1, text, "en", "s", 1), (None, "", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] or -1 for r in left.collect()) == [-1, 1]


CLASHING = ["score", "predicted", "items", "spans", "fingerprint", "component_id", "group_print", "kept_text", "n_removed", "found", "digest", "others"]
SCHEMA = "score string, doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING[1:])


def rows_of(texts):
    """Ids are beyond those of the test tables, so that no label is about these texts."""
    return [("score", 10**9 + i, t, "en", "s", 7, *CLASHING[1:]) for i, t in enumerate(texts)]


def test_other_columns_come_through_every_filter(spark, odd_dir):
    texts = ["The harbour was quiet this morning, and nobody spoke.", None, "", "A short walk along the river bank took them home.", "é"]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns
        kept = left.collect()
        assert kept and {tuple(r) for r in kept} <= set(rows_of(texts))


def test_stages_take_empty_tables(spark, odd_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), odd_dir).count() == 0


def test_repeated_and_contaminated_texts_go(spark, odd_dir):
    """Rows with equal ids or texts are treated alike by every filter but the one for near-duplicates."""
    passage = " ".join(f"word{k}" for k in range(90))
    docs = spark.createDataFrame(rows_of([f"One begins.{passage}", f"{passage} Two ends.", "three"]), SCHEMA)
    left = corpus_pipeline.remove_repeated_passages(spark, docs, odd_dir).orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in left] == [("One begins.", 11), (" Two ends.", 10), ("three", 7)]
    item = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).where("length(text) > 200").first()["text"]
    docs = spark.createDataFrame(rows_of([item, item, "three"]), SCHEMA)
    assert [r["text"] for r in corpus_pipeline.drop_contaminated(spark, docs, odd_dir).collect()] == ["three"]


def test_passages_of_fifty_words_go(spark, odd_dir):
    passage = " ".join(f"no{k:03}" for k in range(52))
    docs = spark.createDataFrame(rows_of([f"One begins.{passage}", f"{passage} Two ends.", "three"]), SCHEMA)
    left = corpus_pipeline.remove_repeated_passages(spark, docs, odd_dir).orderBy("doc_id").collect()
    assert [r["text"] for r in left] == ["One begins.", " Two ends.", "three"]
