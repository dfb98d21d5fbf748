"""Token counts, and byte-level BPE, against the libraries that define them."""

import base64
import hashlib
import random

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

from shiplens.llm import byte_bpe
from shiplens.llm.byte_bpe import PATTERN, Encoder, encode_texts, read_ranks
from shiplens.llm.token_counts import count_tokens

ODD = ["", " ", "  ", "a b", "a  b", " a ", "a \n b", "x\n", "</s> <s>", "it's 's", "a" * 900, "é ñ 日本 ٣", "\x1c a\x1c  b\x85", "w " * 3000, "▁ a▁b"]


def random_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choice(" \n\t\x1c\xa0ab'sé1.!") for _ in range(draw.randint(0, 25))) for _ in range(n)]


def test_counts_are_those_of_whole_texts(texts, tokenizers):
    model = tokenizers("piece_bpe_32k.model")
    values = [*ODD, None, *random_texts(300)]
    rows = count_tokens(texts(values, clash="N_Tokens"), model).orderBy("doc_id").collect()
    whole = SentencePieceProcessor(model_proto=model)
    assert [r["n_tokens"] for r in rows] == [len(whole.encode(v or "")) for v in values]
    assert [r["n_bytes"] for r in rows] == [len((v or "").encode()) for v in values]
    assert [r["over_limit"] for r in rows] == [r["n_tokens"] > 4096 for r in rows]
    assert count_tokens(texts([]), model).count() == 0


def test_ids_are_those_of_the_library(tokenizers):
    content = tokenizers("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})
    values = [*ODD, *random_texts(3000)]
    for text, (ids, decoded) in zip(values, Encoder(content).encode(values), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert decoded == text.encode()


def test_encoding_a_table(texts, tokenizers):
    content = tokenizers("byte_bpe_multi_50k.tiktoken")
    rows = encode_texts(texts(["ab ab", None], clash="token_ids"), content).orderBy("doc_id").collect()
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"ab ab").hexdigest()
    assert rows[0]["n_tokens"] == len(rows[0]["token_ids"])
    assert rows[1]["token_ids"] == []
    assert encode_texts(texts([]), content).count() == 0


def test_large_vocabularies(tokenizers):
    """Tokens beyond 65,536 are joined from pairs of others, so that texts of such pairs need them."""
    ranks = read_ranks(tokenizers("byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(5)
    words = [t for t in ranks if t.isalpha() and len(t) > 2]
    while len(ranks) < 80_000:
        ranks.setdefault(draw.choice(words) + draw.choice(words), len(ranks))
    content = b"\n".join(base64.b64encode(t) + b" %d" % n for t, n in ranks.items())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    made = list(ranks)[-20_000:]
    values = [" ".join((draw.choice(made) + draw.choice(made)[:3]).decode() for _ in range(20)) for _ in range(200)]
    coded = [np.frombuffer(ids, "<u4").tolist() for ids, _ in Encoder(content).encode(values)]
    assert max(map(max, coded)) > 65_536
    assert coded == [library.encode_ordinary(t) for t in values]


def test_common_words_stay_remembered(tokenizers, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 40)
    encoder, encoded = Encoder(tokenizers("byte_bpe_multi_50k.tiktoken")), []
    encode_pieces = encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: encoded.extend(pieces) or encode_pieces(pieces))
    for k in range(30):
        list(encoder.encode(["x common " + " ".join(chr(97 + k % 26) * (k + 2) + chr(97 + j) for j in range(9))]))
    assert encoded.count(" common") == 1
    assert len(encoder.known) + len(encoder.known.older) < 80
