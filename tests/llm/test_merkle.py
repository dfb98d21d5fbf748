"""The manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from shiplens.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot0 string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes, siblings):
    """The root of ``nodes`` (digest, documents below); adds each document's siblings."""
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            parents.append((digest("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0]


def brute(rows):
    siblings, by_source, roots = defaultdict(str), defaultdict(list), []
    for i, row in enumerate(rows):
        by_source[row[3]].append(i)
    for source in sorted(by_source, key=lambda s: (s is not None, (s or "").encode())):
        ids = sorted(by_source[source], key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
        roots.append(tree([(leaf(rows[i]), [i]) for i in ids], siblings))
    of = {i: d for d, below in roots for i in below}
    root = tree(roots, siblings)[0]
    return sorted((rows[i][0] or 0, leaf(rows[i]), of[i], root, digest(siblings[i])) for i in range(len(rows)))


def test_agrees_with_a_plain_tree(spark):
    rows = [(i, f"Text {i}", "en", "large", i, "a", "b") for i in range(300)]
    rows += [(i, "é" * i, None, f"s{i % 19}", None, "a", "b") for i in range(1000, 1040)]
    rows += [(None, None, None, None, None, None, None), (None, "", "", "", 0, "", ""), (7, "Text 7", "en", "large", 7, "a", "b"), (5000, "x", "de", "ö", 1, "", "")]
    checked = merkle.check_manifest(merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    found = checked.collect()
    assert sorted((r["doc_id"] or 0, r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == brute(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_a_changed_text_is_found(spark):
    rows = [(i, f"Text {i}", "en", "s", i, "a", "b") for i in range(40)]
    fields = [F.when(F.col("doc_id") == 17, F.lit("other")).otherwise(F.col(f)) if f == "text" else F.col(f) for f in merkle.FIELDS]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), merkle.leaf_digest(fields))
    assert [r["doc_id"] for r in merkle.check_manifest(manifest).where("not verified").collect()] == [17]


def test_one_document_is_its_own_root_and_none_has_no_root(spark):
    one = merkle.build_manifest(spark.createDataFrame([(1, "a", "en", "s", 1, "", "")], SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
