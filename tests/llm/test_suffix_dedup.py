import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shiplens.llm import queries, suffix_dedup
from shiplens.llm.suffix_array import suffix_array

LENGTH = 120


def brute(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = True
        yield int(covered.sum()), bytes(np.frombuffer(t, np.uint8)[~covered])


def test_suffixes_are_sorted():
    draw = random.Random(5)
    for _ in range(200):
        text = bytes(draw.choice([0, 97, 98, 255][: draw.randint(1, 4)]) for _ in range(draw.randint(0, 40)))
        assert suffix_array(np.frombuffer(text, np.uint8), 50).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("together", [2000, 3, 1])
def test_removes_exactly_what_repeats(texts, monkeypatch, together):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", together)  # few: surroundings are divided, 1: down to single strings
    draw = random.Random(6)
    prose = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    shared = [prose(n) for n in (100, 130, 300, 700)]
    values = [prose(draw.randint(0, 200)) + "".join(draw.choice(shared)[draw.randint(0, 30) :] + prose(draw.randint(0, 40)) for _ in range(draw.randint(0, 3)))
              for _ in range(40)]
    values += [values[0], None, "", "a" * 500, "ab" * 200, prose(900)]
    rows = suffix_dedup.remove_repeats(texts(values, clash="kept_text"), length=LENGTH).orderBy("doc_id").collect()
    want = list(brute([(v or "").encode() for v in values], LENGTH))
    assert [r["n_removed"] for r in rows] == [n for n, _ in want]
    assert [r["kept_text"] for r in rows] == [kept.decode(errors="ignore") for _, kept in want]


def test_no_documents(texts):
    assert suffix_dedup.remove_repeats(texts([])).count() == 0


def test_the_text_left_is_returned_beside_its_digest(spark, texts, tmp_path):
    passage = " ".join(f"word{i:03}" for i in range(60))
    values = [f"One begins. {passage} One ends.", f"Another begins; {passage}, another ends.", f"{passage[:300]} is too short to go.", None]
    texts(values).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["kept_text"] for r in rows] == ["One begins. One ends.", "Another begins;, another ends.", values[2], ""]
    assert [r["kept_sha256"] for r in rows] == [hashlib.sha256(r["kept_text"].encode()).hexdigest() for r in rows]
