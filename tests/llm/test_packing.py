"""Packed pieces against the tokenizer's own ids, and packings against their bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from shiplens.llm.bin_groups import best_fit, evolve, free_space, least_bins
from shiplens.llm.packing import pack_documents, read_encoding


def test_pieces_hold_the_documents_ids_without_gaps(spark, texts, tokenizers):
    content = tokenizers("byte_bpe_50k.json").decode()
    draw = random.Random(1)
    words = "the of and harbour é 日本 12 !! \n \t <|endoftext|>".split(" ")
    values = [None, "", *(" ".join(draw.choice(words) for _ in range(draw.randint(0, 150))) for _ in range(60))] + ["word " * 40] * 9
    rows = pack_documents(texts(values, clash="length"), content, capacity=50, end=2, ids=True).collect()
    whole, docs, sequences = Tokenizer.from_str(content), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(docs[r["doc_id"]]) and r["length"] == len(r["ids"]) <= 50
        assert r["piece"] == 0 or r["length"] == 50
        docs[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [docs[i] for i in range(1, len(values) + 1)] == [[*whole.encode(v or "", add_special_tokens=False).ids, 2] for v in values]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 50
    assert len(sequences) <= 1.02 * least_bins(Counter(r["length"] for r in rows), 50) + 1
    assert pack_documents(texts([]), content).count() == 0


def test_ids_are_those_of_the_tokenizers_own_library(tokenizers):
    content = tokenizers("byte_bpe_50k.json").decode()
    draw = random.Random(2)
    values = ["".join(draw.choice(" \n\t\x1c\xa0ab'sé1.!") for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    values += ["a  <|endoftext|>  b", " <|endoftext|> ", "x" * 5000 + " y", "  a", "a  b"]
    whole = Tokenizer.from_str(content)
    values += ["".join(chr(draw.randint(0, 0x2FFF)) for _ in range(30)) for _ in range(2000)]
    encoding = read_encoding(content)
    for text in values:
        assert encoding.encode(text, allowed_special="all") == whole.encode(text, add_special_tokens=False).ids, text


def test_every_item_is_packed_once():
    draw = random.Random(3)
    for _ in range(30):
        items = Counter(draw.randint(1, 60) for _ in range(draw.randint(1, 200)))
        packings = [best_fit({}, items, 60), *evolve([], items, 60, 0, seed=1)]
        for packing in packings:
            held = Counter()
            for contents, n in packing.items():
                assert free_space(contents, 60) >= 0
                held.update({size: each * n for size, each in contents})
            assert held == items
            assert sum(packing.values()) >= least_bins(items, 60)


def test_evolution_packs_better_than_best_fit_alone():
    draw = random.Random(4)
    items = Counter(draw.randint(250, 400) for _ in range(20_000))
    alone = sum(best_fit({}, items, 1024).values())
    assert sum(evolve([], items, 1024, 0, seed=1)[0].values()) < alone
