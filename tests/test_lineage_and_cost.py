"""Lineage closure on built graphs and the credit attribution law."""

from __future__ import annotations

import glob
from collections import deque
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from keepsake.plans import lineage as L
from keepsake.sources.archive import Archive

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


def write_table(spark, folder, name, schema, dicts):
    names = [f.name for f in schema.fields]
    spark.createDataFrame([tuple(d.get(n) for n in names) for d in dicts], schema).coalesce(1).write.parquet(
        f"{folder}/{name}.parquet"
    )


def bfs_closure(edges):
    out = {}
    nodes = {a for a, _ in edges}
    for s in nodes:
        seen = {}
        q = deque([(s, 0)])
        while q:
            u, d = q.popleft()
            for a, b in edges:
                if a == u and b not in seen:
                    seen[b] = d + 1
                    q.append((b, d + 1))
        for b, d in seen.items():
            out[(s, b)] = d
    return out


def test_empty_batches_count_zero_and_timestamps_are_micros(spark, workdir):
    arch = Archive(spark, workdir)
    df = spark.createDataFrame([(1, T0)], "id bigint, ts timestamp")
    assert arch.append("t", df, 10) == 1
    assert arch.append("t", df.where(F.lit(False)), 20) == 0
    assert arch.latest_stamp("t") == 20
    part = glob.glob(f"{arch.batches('t')[0].path}/*.parquet")[0]
    ts_type = pq.read_schema(part).field("ts").type
    assert str(ts_type).startswith("timestamp[us")


def test_closure_of_a_long_chain_keeps_exact_depths(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(0, 5)], "object_id bigint, ancestor_id bigint")
    got = {(r.object_id, r.ancestor_id): r.depth for r in L.closure(spark, chain).collect()}
    assert len(got) == 40 * 41 // 2
    assert got[(0, 40)] == 36 and got[(1, 40)] == 39 and got[(0, 4)] == 4
