"""SimHash and embedding near-duplicates against comparisons of all pairs."""

import math
import random

import numpy as np
from xxhash import xxh64_intdigest

from shiplens.llm import embedding_dedup, simhash


def groups(n, linked):
    first = list(range(n))
    for _ in range(n):
        for i, j in linked:
            first[i] = first[j] = min(first[i], first[j])
    return first


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The the a b\tc  d the the a b É"
    w = text.replace("T", "t").split()
    hashes = [xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(len(w) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2**64 == bits
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") % 2**64 == xxh64_intdigest("one two", 42)


def test_bit_planes_find_all_near_pairs():
    draw = np.random.RandomState(1)
    base = draw.randint(0, 2**63, 40, dtype=np.int64).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, draw.randint(0, 7), replace=False)) for _ in range(700)], np.uint64)
    prints = base[draw.randint(0, 40, 700)] ^ flips
    for radius in (0, 3, 4):
        found = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, radius) for a, b in zip(i, j, strict=True)}
        far = np.bitwise_count(prints[:, None] ^ prints[None, :])
        assert found == {(i, j) for i, j in zip(*np.nonzero(far <= radius), strict=True) if i < j}


def test_links_join_all_near_fingerprints(spark, monkeypatch):
    draw = random.Random(2)
    monkeypatch.setattr(simhash, "_BLOCK", 16)  # so that large buckets are dealt out in blocks
    base = [draw.getrandbits(64) for _ in range(30)]
    prints = list({draw.choice(base[:3] if draw.random() < 0.7 else base) ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 5))}) for _ in range(400)})
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    at = {p: i for i, p in enumerate(signed)}
    near = [(i, j) for i, a in enumerate(signed) for j, b in enumerate(signed[:i]) if ((a ^ b) % 2**64).bit_count() <= 4]
    assert groups(len(signed), [(at[r["a"]], at[r["b"]]) for r in links]) == groups(len(signed), near)


def test_documents_without_words_and_without_ids(spark):
    rows = [(5, None), (3, ""), (None, " "), (9, "one two three"), (9, "one two three"), (None, "other words"), (7, "ONE two three")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in found.collect()) == [(-1, -1), (-1, 3), (3, 3), (5, 3), (7, 7), (9, 7), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_agree_with_all_pairs(spark):
    draw = np.random.RandomState(4)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[draw.randint(12)] + draw.normal(size=16) * draw.choice([0.05, 0.2, 0.3])).astype(np.float32).tolist() for _ in range(150)]
    vectors += [vectors[0]] * 4 + [[2 * x for x in vectors[1]], [0.0] * 16, None, [], [math.nan] * 16, [math.inf] + [0.0] * 15, [1.0, None] + [0.0] * 14, [1.0, 2.0]]
    ids = [1000 - i for i in range(len(vectors))]
    unit = np.array([np.array(v, float) / np.linalg.norm(v) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) else [np.nan] * 16 for v in vectors])
    near = np.nan_to_num(unit @ unit.T, nan=-1) >= 0.95
    np.fill_diagonal(near, False)
    order = np.argsort(ids)  # so that a group's first position has its smallest id
    first = groups(len(ids), [(i, j) for i, j in zip(*np.nonzero(near[np.ix_(order, order)]), strict=True) if i < j])
    want = sorted((ids[k], int(near[k].sum()), ids[order[first[i]]]) for i, k in enumerate(order))
    table = spark.createDataFrame(list(zip(ids, vectors, strict=True)), "vec_id long, embedding array<float>")
    for block in (8192, 20):
        rows = embedding_dedup.near_vectors(table, 0.95, block=block).collect()
        assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in rows) == want
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0
