"""The command-line archive run."""

from __future__ import annotations

import os

from keepsake.__main__ import main
from keepsake.sources.archive import Archive


def test_cli_archives_feeds_and_reports_checks(spark, sf_small, workdir, capsys):
    archive = os.path.join(workdir, "archive")
    code = main(["--views", sf_small, "--archive", archive, "--feeds", "login_history,sessions", "--check"])
    out = capsys.readouterr().out
    assert code == 0
    assert "login_history" in out and "stg_sessions" in out
    arch = Archive(spark, archive)
    assert arch.tables() == ["login_history_archive", "sessions_archive", "stg_login_history", "stg_sessions"]
    assert arch.read("stg_sessions").count() == spark.read.parquet(f"{sf_small}/sessions.parquet").count()
    # the same sources as views of a catalog schema, staged only
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_sources")
    spark.sql(f"CREATE OR REPLACE VIEW cli_sources.SESSIONS AS SELECT * FROM parquet.`{sf_small}/sessions.parquet`")
    other = os.path.join(workdir, "other")
    assert main(["--schema", "cli_sources", "--archive", other, "--feeds", "sessions", "--layers", "staging"]) == 0
    assert Archive(spark, other).tables() == ["stg_sessions"]
    assert Archive(spark, other).read("stg_sessions").count() == arch.read("stg_sessions").count()
    capsys.readouterr()
    # a second run on the same views appends nothing new
    assert main(["--views", sf_small, "--archive", archive, "--feeds", "login_history,sessions"]) == 0
    assert "0" in capsys.readouterr().out
