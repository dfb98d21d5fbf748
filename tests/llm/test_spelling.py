"""Spelling variants against comparing all words; the words are made up."""

import random

from shiplens.llm.acceptor import Acceptor
from shiplens.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_composition_finds_each_pair_once():
    draw = random.Random(1)
    for _ in range(300):
        words = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(0, 40))})
        found = sorted(tuple(sorted(p)) for p in Acceptor(words).pairs_one_edit_apart())
        assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


def test_equal_rests_share_states():
    assert len(Acceptor(["bake", "cake", "lake", "make"]).steps) == 5


def test_variants_agree_with_comparing_all_words(spark):
    draw = random.Random(2)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 8))): draw.choice((5, 6, 25, 30, 130, 700)) for _ in range(700)}
    counts |= {"a" * 3000: 5, "a" * 3001: 50}
    rows = [(w, n - 2, "x") for w, n in counts.items()] + [(w, 2, "x") for w in counts] + [("rare", 4, "x"), (None, 9, "x"), ("", 9, "x")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == brute(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark, texts):
    docs = texts(["Harbour, harboUR 'Élan élan harbour2harbour", None, "", "short", "Straße"], clash="word")
    assert {r["word"]: r["n"] for r in count_words(docs).collect()} == {"harbour": 4, "straße": 1}
    assert {r["word"]: r["n"] for r in count_words(docs, least_letters=4).collect()} == {"harbour": 4, "straße": 1, "Élan": 1, "élan": 1, "short": 1}
