"""Streaming jobs replayed chunk by chunk, with a restart after every chunk, equal the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiplens.operators import volume as V
from shiplens.plans import feed as feed_jobs
from shiplens.sources import tables
from shiplens.sources.tables import FEED_SCHEMA, SHIPMENTS_SCHEMA
from shiplens.streaming import feed_ingest as FI
from shiplens.streaming import lifespan as LS
from tests.helpers import ship


def replay(df, order_col, source, chunks, run_once):
    bounds = df.select(F.percentile_approx(order_col, [i / chunks for i in range(1, chunks)], 10000)).first()[0]
    edges = sorted(set(bounds))
    for i in range(len(edges) + 1):
        cond = F.col(order_col).isNotNull()
        if i:
            cond &= F.col(order_col) > F.lit(edges[i - 1])
        if i < len(edges):
            cond &= F.col(order_col) <= F.lit(edges[i])
        df.where(cond).coalesce(1).write.mode("append").parquet(source)
        run_once()


def _wait(q):
    q.awaitTermination()
    assert q.exception() is None


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _close(got, want):
    g = {(r.company, r.day): (r.shipment_count, r.total_charge) for r in got.collect()}
    w = {(r.company, r.day): (r.shipment_count, r.total_charge) for r in want.collect()}
    return g.keys() == w.keys() and all(g[k][0] == w[k][0] and abs(g[k][1] - w[k][1]) < 1e-6 for k in g)


def test_lifespan_stream_equals_batch(spark, sf001, tmp_path):
    src, out, ckpt = (str(tmp_path / x) for x in ("src", "out", "ckpt"))
    ship = tables.shipments(spark, sf001)

    def run_once():
        stream = spark.readStream.schema(SHIPMENTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        _wait(LS.start(stream, out, ckpt))

    replay(ship, "loaded_at", src, 3, run_once)
    want = _rows(V.company_lifespan(ship))
    assert _rows(LS.read_lifespan(spark, out)) == want
    LS.compact(spark, out, 1)
    assert _rows(LS.read_lifespan(spark, out)) == want


def test_feed_stream_equals_batch_ingest(spark, sf001, tmp_path):
    src, out, ckpt = (str(tmp_path / x) for x in ("src", "out", "ckpt"))
    feed = tables.shipment_feed(spark, sf001)

    def run_once():
        stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        _wait(FI.start(stream, out, ckpt))

    replay(feed, "received_at", src, 3, run_once)
    want = feed_jobs.shipment_feed_ingest(spark, sf001, output_path=str(tmp_path / "batch"))
    assert _rows(FI.read_rows(spark, out)) == _rows(want)
    assert _rows(FI.read_rejects(spark, out)) == _rows(feed_jobs.shipment_feed_rejects(spark, sf001, output_path=str(tmp_path / "rej")))
