import random

from shiplens.llm.decontamination import mark_contamination, window_searches, words


def brute(text, items, window):
    w = words((text or "").encode())
    hit, found = set(), set()
    for item, t in items:
        v = words((t or "").encode())
        m = min(window, len(v))
        for j in range(len(v) - m + 1 if m else 0):
            for i in range(len(w) - m + 1):
                if w[i : i + m] == v[j : j + m]:
                    hit |= set(range(i, i + m))
                    found.add(item)
    return len(w), len(hit), sorted(str(f) for f in found if f is not None)


def test_agrees_with_comparing_every_window(spark, texts):
    draw = random.Random(1)
    prose = lambda n: " ".join(draw.choice("a b c Dé 4") for _ in range(n))
    items = [(i % 7 or None, prose(draw.randint(0, 9))) for i in range(12)] + [(50, None), (51, "..."), (1, "zz")]
    values = [prose(draw.randint(0, 60)) for _ in range(60)] + [None, "", "!!", "ZZ", "zz zz"]
    values += values[:3] * 2  # repeated documents
    docs = texts(values, clash="n_hit")
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 60):  # at once, and in several blocks of items
        rows = mark_contamination(docs, table, window=4, block_bytes=block).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [brute(v, items, 4) for v in values]
        assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in rows)


def test_search_skips_but_misses_nothing():
    search = window_searches([(1, "the a the a the b")], 4)[0]
    text = words(b"the a the a the a the b the a the a")
    assert [at for at, _ in search.find(text)] == [i for i in range(9) if b" ".join(text[i : i + 4]) in b"the a the a the b"]


def test_no_items(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_contamination(texts(["a b"]), none).first()["contaminated"] is False
    assert mark_contamination(texts([]), none).count() == 0
