"""Small helpers shared by the text operators: result columns, hashing, and reading Arrow text."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.session import run_folder


def with_fields(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``df`` plus the named fields of the struct column ``result``.

    An input column whose name equals a field (ignoring case) is replaced by the field.
    """
    taken = {c.lower() for c in df.columns}
    whole = "result"
    while whole in taken:
        whole += "_"
    new = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.withColumn(whole, result).select(*kept, *(F.col(whole)[f].alias(f) for f in fields))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets where each begins; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def byte_texts(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; nulls are empty."""
    return texts.fill_null("").cast(pa.string() if pa.types.is_string(texts.type) else pa.large_string()).cast(
        pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()
    ).to_pylist()


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept from training: CRC-32 of its id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def text_digest(text: Column) -> Column:
    """A 16-byte name of a text's content; null and empty texts share one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def byte_blocks(texts: list[bytes], pad: bytes, size: int = 2_000_000,
                overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All texts in blocks of about ``size`` bytes: numbers of the texts, where each begins, and the bytes.

    ``pad`` stands before each text.  A text longer than ``size`` is cut into several parts, each with
    the first ``overlap`` bytes of the next.
    """
    owners: list[int] = []
    parts: list[bytes] = []
    total = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), size):
            owners.append(i)
            parts.append(pad + text[at : at + size + overlap])
            total += len(parts[-1])
            if total >= size:
                yield np.array(owners), np.cumsum([0, *map(len, parts[:-1])]), np.frombuffer(b"".join(parts), np.uint8)
                owners, parts, total = [], [], 0
    if parts:
        yield np.array(owners), np.cumsum([0, *map(len, parts[:-1])]), np.frombuffer(b"".join(parts), np.uint8)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table below the cluster's checkpoint folder, a quarter of a checkpoint's size."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, which then gives the memory that it no longer needs back to the system.

    Python workers live on and take up the tasks of other operators; allocators would keep it for them.
    """

    @wraps(task)
    def run(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)

    return run
