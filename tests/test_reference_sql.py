"""Library reports and loads against their DuckDB reference SQL, on whole tables."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from keepsake.plans import access_review as R
from keepsake.plans import archive_jobs as A
from keepsake.plans import governance as G
from keepsake.plans import lineage as L
from keepsake.plans import usage as U

SQL_DIR = Path(__file__).resolve().parent.parent / "keepsake" / "plans" / "sql"

CASES = {
    "not_null_report": A.not_null_report,
    "initial_load": A.initial_load,
    "high_water_marks": A.high_water_marks,
    "login_cursor_delta": A.login_cursor_delta,
    "tag_anti_join_strict": A.tag_anti_join_strict,
    "tag_anti_join_null_safe": A.tag_anti_join_null_safe,
    "stamp_login_batch": A.stamp_login_batch,
    "scan_sessions": A.scan_sessions,
    "source_freshness": A.source_freshness,
    "schema_drift": A.schema_drift,
    "lookback_login_delta": A.lookback_login_delta,
    "dedup_login_archive": A.dedup_login_archive,
    "current_tag_assignments": A.current_tag_assignments,
    "late_logins_lost": A.late_logins_lost,
    "stage_login_history": A.stage_login_history,
    "stage_tag_references": A.stage_tag_references,
    "role_membership_as_of": G.role_membership_as_of,
    "current_grants": G.current_grants,
    "grant_validity_intervals": G.grant_validity_intervals,
    "privilege_change_log": G.privilege_change_log,
    "privileged_role_activity": G.privileged_role_activity,
    "tag_coverage": G.tag_coverage,
    "tag_value_variants": G.tag_value_variants,
    "tag_change_history": G.tag_change_history,
    "object_access_counts": G.object_access_counts,
    "column_access_counts": G.column_access_counts,
    "sensitive_column_access": G.sensitive_column_access,
    "unused_objects": G.unused_objects,
    "heavy_hitter_objects": G.heavy_hitter_objects,
    "access_without_grant": R.access_without_grant,
    "object_access_origins": R.object_access_origins,
    "object_data_flows": R.object_data_flows,
    "role_access_review": R.role_access_review,
    "dependency_closure": L.dependency_closure,
    "downstream_impact": L.downstream_impact,
    "dangling_dependencies": L.dangling_dependencies,
    "warehouse_peak_concurrency": U.warehouse_peak_concurrency,
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round((v - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1e6))
    if isinstance(v, date):
        return ("d", v.toordinal())
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{sf_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


def test_schema_drift_found_by_both(spark, sf_small, workdir):
    from keepsake.sources.feeds import FEEDS

    # copies keep the sources' microsecond UTC timestamps, as DuckDB reads INT96 as zone-less
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    for name in FEEDS:
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if name == "sessions":
            # a made-up drifted view: one column gone, one new, one retyped
            df = df.drop("closed_reason").withColumn("region", F.lit("eu")).withColumn("is_open", F.col("is_open").cast("string"))
        df.write.parquet(f"{workdir}/{name}.parquet")
    got = sorted(tuple(r) for r in A.schema_drift(spark, workdir).collect())
    expected = [("sessions", "closed_reason", "missing"), ("sessions", "is_open", "retyped"), ("sessions", "region", "added")]
    assert got == expected
    con = duck(workdir)
    assert sorted(con.execute((SQL_DIR / "schema_drift.sql").read_text()).fetchall()) == expected
