"""Reading source feeds and tables by name, from a folder of Parquet files or a catalog schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepsake.sources.feeds import FEEDS, Feed


class MissingColumnsError(ValueError):
    """A declared column is absent from the source."""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def catalog_sources(spark: SparkSession, schema: str, feeds: list[str] | None = None) -> dict[str, DataFrame]:
    """The feeds' sources (default: all), read from the tables or views of their names in a catalog schema.

    The case of the names does not matter.
    """
    feeds = feeds or list(FEEDS)
    present = {t.name.lower(): t.name for t in spark.catalog.listTables(schema)}
    missing = [name for name in feeds if name not in present]
    if missing:
        raise ValueError(f"schema {schema} lacks the sources {', '.join(missing)}")
    return {name: spark.table(f"{schema}.`{present[name]}`") for name in feeds}


def project(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep the declared columns in order, ignore the rest, fail on missing ones.

    Names match case-insensitively, as Spark resolves them; the check runs on
    the schema only, before any row is read.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"source lacks declared columns: {', '.join(missing)}")
    return df.select(*[df[present[c.lower()]].alias(c) for c in columns])


def read_source(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Scan one source feed with its declared ordered column list."""
    return project(read_table(spark, source_dir, feed.name), feed.columns)
