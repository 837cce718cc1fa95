"""Additive schema evolution and drift detection.

Archive tables only ever grow columns: a batch may add columns (NULL in older
rows) and may omit columns the table already has (NULL in the new rows). A
column whose type changes is an error, since old files could no longer be
read under one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class SchemaChangeError(ValueError):
    """A stored column would change type."""


def widen(target: StructType, batch: StructType) -> StructType:
    """The table schema after appending ``batch``: target's columns, then new ones.

    Names compare case-insensitively and keep the stored spelling.
    """
    stored = {f.name.lower(): f for f in target.fields}
    fields = list(target.fields)
    for f in batch.fields:
        old = stored.get(f.name.lower())
        if old is None:
            fields.append(StructField(f.name, f.dataType, True))
        elif old.dataType != f.dataType:
            raise SchemaChangeError(
                f"column {old.name} would change type from {old.dataType.simpleString()} "
                f"to {f.dataType.simpleString()}"
            )
    return StructType(fields)


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``df`` in ``schema``'s column order, NULL-filling absent columns."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(df[src].alias(f.name))
    return df.select(*cols)


def drift(declared: list[tuple[str, str]], actual: StructType) -> list[tuple[str, str]]:
    """(column_name, change) pairs between a declared list and a source schema.

    ``change`` is 'added' (only in the source), 'missing' (only declared) or
    'retyped' (in both with different types). Names are lower-cased.
    """
    decl = {n.lower(): t.lower() for n, t in declared}
    act = {f.name.lower(): f.dataType.simpleString().lower() for f in actual.fields}
    out = []
    for n, t in act.items():
        if n not in decl:
            out.append((n, "added"))
        elif _norm_type(decl[n]) != _norm_type(t):
            out.append((n, "retyped"))
    for n in decl:
        if n not in act:
            out.append((n, "missing"))
    return out


_ALIASES = {"long": "bigint", "integer": "int", "short": "smallint", "byte": "tinyint"}


def _norm_type(t: str) -> str:
    t = t.replace(" ", "").lower()
    return _ALIASES.get(t, t)
