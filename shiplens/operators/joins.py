"""Join helpers for attaching per-key aggregates to fact rows without skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.operators.materialize import checkpointed

# Largest side, in bytes, that is broadcast to every executor after its size is checked.
BROADCAST_MAX_BYTES = 64_000_000


def _fits(df: DataFrame, max_bytes: int) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes``, with 16 bytes for each beside its text."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    size = df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns))))).first()[0]
    return (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for ``df`` when it takes at most ``max_bytes``, which is checked first.

    Beyond the limit the plain DataFrame is returned and Spark plans a shuffle join, where adaptive
    execution splits skewed partitions.  The check runs ``df``'s plan once; for an expensive side
    use :func:`small_side`.
    """
    return F.broadcast(df) if _fits(df, max_bytes) else df


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Materialise a per-key aggregate in the checkpoint folder, then broadcast it if it is small.

    Used where a table of one row per customer or per mode is joined back to fact rows: as a
    broadcast the join needs no shuffle of the fact rows, so a key holding a large share of the
    rows never lands in one task.  The aggregate is computed once (the checkpoint is reused by the
    size check and the join) and survives the loss of an executor.
    """
    saved = checkpointed(df)
    return F.broadcast(saved) if _fits(saved, max_bytes) else saved
