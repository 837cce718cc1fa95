"""Statement text normalisation, all as JVM regular-expression functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '--' comments run to the end of the line.
LINE_COMMENT = r"--[^\n\r]*"
# A single-quoted string literal.
STRING_LITERAL = r"'[^']*'"
# A number that is not part of a word (letters, digits or '_' on either side).
NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_])"
WHITESPACE = r"\s+"

# SQL keywords, common function names and the literal placeholder: words that
# nearly every statement shares, left out when comparing statements by the
# tables, columns and other names they use.
SQL_STOP_WORDS = (
    "?", "select", "from", "where", "and", "or", "not", "in", "is", "null", "as", "on", "join",
    "inner", "left", "right", "outer", "full", "cross", "group", "by", "order", "having", "limit",
    "offset", "union", "all", "distinct", "case", "when", "then", "else", "end", "insert", "into",
    "values", "update", "set", "delete", "merge", "using", "matched", "create", "table", "view",
    "replace", "drop", "alter", "with", "copy", "file_format", "type", "count", "sum", "min", "max",
    "avg", "asc", "desc", "between", "like", "exists", "true", "false", "show", "describe", "use",
)


def fingerprint(text: Column | str) -> Column:
    """Normalised statement text: comments removed, literals replaced by '?',
    lower-cased, white space collapsed and trimmed."""
    c = F.col(text) if isinstance(text, str) else text
    c = F.regexp_replace(c, LINE_COMMENT, "")
    c = F.regexp_replace(c, STRING_LITERAL, "?")
    c = F.regexp_replace(c, NUMBER, "?")
    c = F.lower(c)
    c = F.regexp_replace(c, WHITESPACE, " ")
    return F.trim(c)


def all_words(text: Column | str) -> Column:
    """Distinct words of a fingerprint."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.array_remove(F.split(c, r"[^\p{L}\p{N}_?]+"), ""))


def word_tokens(text: Column | str) -> Column:
    """Distinct words of a fingerprint other than SQL keywords, for set similarity."""
    return F.array_except(all_words(text), F.array(*[F.lit(w) for w in SQL_STOP_WORDS]))
