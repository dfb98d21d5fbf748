"""Byte-level BPE: texts become token ids by the ranks of a vocabulary, and ids become bytes again.

Each task collects the pieces of its texts that it has not met yet and encodes them together in
DuckDB: every byte of a piece is a row, a recursive query joins neighbouring tokens with the merge
table and contracts each piece's leftmost pair of the lowest rank, until no piece has a pair left.
Sorted by their places, the tokens give the ids of every piece and, joined, its bytes again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import frees_memory, with_fields

#: How texts are split into pieces, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece takes a round of the query for each merge.  The encoding's own library handles longer ones.
LONGEST = 256
#: A task remembers about this many parts of texts, and as many pieces: those that it met last.
REMEMBERED = 250_000
#: More than the tokens of any vocabulary; a pair of tokens is one number.
_WIDE = 1 << 31
_TEXTS = 400  # texts whose new pieces are encoded together
_LETTERS = 2_000_000  # a longer text is encoded on its own

# ``spot`` holds a token's place in its piece below LONGEST and the piece's number above; so one sort serves all.
ENCODE = f"""
WITH RECURSIVE state AS (
  SELECT spot, token, true AS open FROM letters
  UNION ALL
  (WITH near AS MATERIALIZED (
    SELECT spot, token, spot // {LONGEST} AS piece, lag(spot) OVER places AS before,
      CASE WHEN lead(spot) OVER places // {LONGEST} = spot // {LONGEST} THEN lead(token) OVER places END AS next
    FROM state WHERE open WINDOW places AS (ORDER BY spot)
  ), least AS (
    SELECT piece, min(rank::BIGINT * {LONGEST} + spot % {LONGEST}) AS best
    FROM near JOIN merges ON pair = token::BIGINT * {_WIDE} + next GROUP BY piece
  )
  SELECT spot, CASE WHEN spot % {LONGEST} = best % {LONGEST} THEN (best // {LONGEST})::INT ELSE token END, best IS NOT NULL
  FROM near LEFT JOIN least USING (piece)
  WHERE best IS NULL OR before IS DISTINCT FROM piece * {LONGEST} + best % {LONGEST})
)
SELECT spot, token FROM state WHERE NOT open ORDER BY spot
"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a token in base 64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class Memory(dict):
    """Values that were used last: half of ``REMEMBERED`` and those before them, which are dropped when it is full again."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def missing(self, keys: set) -> set:
        """The keys without a value.  Those with one are kept until the next call at least."""
        if len(self) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        keys = keys.difference(self)
        found = keys.intersection(self.older)
        self.update((k, self.older[k]) for k in found)
        return keys - found


class Encoder:
    """Encodes and decodes the parts of texts, remembering them."""

    def __init__(self, vocabulary: bytes):
        self.ranks = read_ranks(vocabulary)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # Rust's white space, which the pattern means, lacks a few control characters that Python counts in.
        white = PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(white)
        self.risky = regex.compile(r"\s (?:\s|\Z)")
        self.whole = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = [(self.ranks[token[:k]] * _WIDE + self.ranks[token[k:]], rank) for token, rank in self.ranks.items()
                  for k in range(1, len(token)) if token[:k] in self.ranks and token[k:] in self.ranks]
        self._table("merges", pair=pa.array([m[0] for m in merges], pa.int64()), rank=pa.array([m[1] for m in merges], pa.int32()))
        #: the bytes of all tokens, and where each token's begin and how many they are
        self.spelled = np.frombuffer(b"".join(self.tokens.values()), np.uint8)
        self.starts, self.sizes = np.zeros((2, max(self.tokens) + 1), np.int64)
        self.sizes[list(self.tokens)] = sizes = np.array([len(t) for t in self.tokens.values()])
        self.starts[list(self.tokens)] = np.cumsum(sizes) - sizes
        #: part of a text -> its ids (little-endian, 32 bits each) and the bytes that they decode to
        self.first: dict[str, tuple[bytes, bytes]] = {}
        self.known = Memory()
        #: the same for pieces, of which parts have many in common
        self.encoded = Memory()

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("arrow", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM arrow")
        self.db.unregister("arrow")

    def parts(self, text: str) -> list[str]:
        """The text cut before spaces where a piece surely begins; the first part has lost no space."""
        if self.risky.search(text):
            return [text]
        return text.split(" ")

    def encode_pieces(self, pieces: list[str]) -> dict[str, tuple[bytes, bytes]]:
        """Ids and decoded bytes of each piece."""
        found, left = {}, []
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                ids = [self.ranks[data]]
            elif len(data) >= LONGEST:
                ids = self.whole.encode_ordinary(piece)
            else:
                left.append((piece, data))
                continue
            found[piece] = np.array(ids, "<u4").tobytes(), b"".join(map(self.tokens.__getitem__, ids))
        if left:
            sizes = np.array([len(data) for _, data in left])
            data = np.frombuffer(b"".join(data for _, data in left), np.uint8)
            spot = np.arange(len(data)) + np.repeat(np.arange(len(left)) * LONGEST - (np.cumsum(sizes) - sizes), sizes)
            self.db.register("letters", pa.table({"spot": spot, "token": self.letters[data]}))
            rows = self.db.sql(ENCODE).to_arrow_table()
            self.db.unregister("letters")
            ids = rows["token"].to_numpy()
            ends = np.searchsorted(rows["spot"].to_numpy(), np.arange(len(left) + 1) * LONGEST)
            sizes = self.sizes[ids]
            before = np.append(0, np.cumsum(sizes))
            decoded = self.spelled[np.arange(before[-1]) + np.repeat(self.starts[ids] - before[:-1], sizes)].tobytes()
            coded, spelled, ends = ids.astype("<u4").tobytes(), before[ends].tolist(), (4 * ends).tolist()
            for k, (text, _) in enumerate(left):
                found[text] = coded[ends[k] : ends[k + 1]], decoded[spelled[k] : spelled[k + 1]]
        return found

    def learn(self, split: list[list[str]]) -> None:
        """Encode all parts that are not remembered, pieces in common once."""
        self.first = {}
        new = {part: self.pieces.findall(" " + part) for part in self.known.missing({p for parts in split for p in parts[1:]})}
        first = {part: self.pieces.findall(part) for part in {parts[0] for parts in split}}
        pieces = self.encoded
        pieces |= self.encode_pieces(list(pieces.missing({p for found in (new, first) for ps in found.values() for p in ps})))
        for target, found in ((self.known, new), (self.first, first)):
            for part, ps in found.items():
                if len(ps) == 1:
                    target[part] = pieces[ps[0]]
                else:
                    both = [pieces[p] for p in ps]
                    target[part] = b"".join([b[0] for b in both]), b"".join([b[1] for b in both])

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids (as bytes, four each) and the bytes decoded from them, for each text."""
        at = 0
        while at < len(texts):
            end, letters = at, 0
            while end < len(texts) and end - at < _TEXTS and (end == at or letters + len(texts[end]) <= _LETTERS):
                letters += len(texts[end])
                end += 1
            split = [self.parts(t) for t in texts[at:end]]
            self.learn(split)
            for parts in split:
                coded = [self.first[parts[0]], *map(self.known.__getitem__, parts[1:])]
                yield b"".join([c[0] for c in coded]), b"".join([c[1] for c in coded])
            at = end


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` (if ``ids``), ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``vocabulary`` is the content of a ``.tiktoken`` file.  Whole texts are encoded, without special
    tokens; ``ids_sha256`` is the digest of the ids as little-endian 32-bit integers, ``decoded_sha256``
    that of the bytes decoded from them, equal to the digest of the text.  Null and empty texts have no
    tokens.  Repeated rows are encoded alike.  Other columns are kept, except those with the name of a
    result.  Nothing is shuffled.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    columns |= {"token_ids": pa.list_(pa.int32())} if ids else {}

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + (", token_ids array<int>" if ids else ""))
    @frees_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(content.value)  # kept no longer than the task, whose worker may go on with other work
        for texts in batches:
            rows = []
            for coded, decoded in encoder.encode(texts.to_pylist()):
                row = (len(coded) // 4, hashlib.sha256(coded).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append((*row, np.frombuffer(coded, "<i4")) if ids else row)
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(columns.values())], list(columns))

    return with_fields(docs, encode(F.coalesce(text, F.lit(""))), list(columns))
