"""Cutting lineage in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiplens.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder to cut the lineage of a loop."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
