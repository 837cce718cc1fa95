"""Line-first cleaning: drop bad lines, then documents that lose too much text."""

from __future__ import annotations

import re

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read
from keepsake.llm.textstats import SYMBOLS, count_of, repeated_words, word_chars

#: How a finished line may end: what closes a sentence, a bracket or a quotation in any script.
LINE_ENDS = frozenset(
    regex.findall(r"[\p{Sentence_Terminal}\p{Pe}\p{Pf}\p{Pi},;:،؛、…\"']", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x20000)))))
)
#: How an entry of a list may begin: a number, or a mark with a space after it.
LIST_ENTRY = regex.compile(r"\s*(?:\p{N}|[-*+•‣◦–—]\s)")
#: Signs between the entries of a menu.
SEPARATORS = re.compile(b"|".join(re.escape(sign.encode()) for sign in "|»›•·→"))
#: Phrases of page furniture, in lower case, as whole words.
BOILERPLATE = re.compile(
    rb"(?<![\w\x80-\xff])(?:"
    rb"(?:(?:copyright|\(c\)|\xc2\xa9)[^.]*[.,]? )?all rights reserved|accept (?:all )?cookies|cookie policy"
    rb"|privacy policy|terms of (?:use|service)|(?:please )?enable javascript(?: to continue)?"
    rb"|(?:subscribe to|sign up for) our|log in to|share (?:this|on)|click here|read more"
    rb"|skip to (?:main )?content|back to top"
    rb")(?![\w\x80-\xff])"
)
#: Lines longer than this many words are prose that may mention such a phrase.
BOILERPLATE_WORDS = 30
#: A line without an end mark may be this long before it counts as prose.
FRAGMENT_WORDS = 8
#: Least words of a document, and the largest percentage of them in repeated passages.
LEAST_WORDS = 10
REPEATED_PERCENT = 20
#: Least share of its words that a document must keep.
LEAST_KEPT = 0.5

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RESULT = f"struct<{FIELDS.replace(' long', ':long')},base_failed:boolean,kept:boolean,text:string>".replace(", ", ",")


def is_fragment(line: bytes) -> bool:
    """Whether a short line is neither a finished one nor an entry of a list."""
    text = line.decode("utf-8", "replace")
    return text.rstrip()[-1:] not in LINE_ENDS and not LIST_ENTRY.match(text)


def failed_rule(line: bytes, words: int) -> str | None:
    """The rule that a line of ``words`` words breaks, if any."""
    if 10 * count_of(line, SYMBOLS) > len(line) or 3 * count_of(line, b"!?") > 2 * words + 4:
        return "punctuation"
    signs = len(SEPARATORS.findall(line))
    if signs >= 2 and 5 * signs >= words:
        return "navigation"
    if words < FRAGMENT_WORDS and is_fragment(line):
        return "punctuation"
    if words <= BOILERPLATE_WORDS:
        phrases = BOILERPLATE.findall(line.lower())
        if phrases and 2 * sum(len(p.split()) for p in phrases) > words:
            return "boilerplate"
    return None


def clean(text: bytes | None) -> tuple:
    """Counts of the whole text, both verdicts, and the text without its bad lines."""
    data = text or b""
    words = data.split()
    n, left, seen, repeated, good = len(words), 0, set(), 0, []
    for line in data.split(b"\n"):
        in_line = len(line.split())
        if in_line:
            repeated += line in seen
            seen.add(line)
            if failed_rule(line, in_line):
                continue
            left += in_line
        good.append(line)
    again = repeated_words(words)
    failed = n < LEAST_WORDS or 100 * again > REPEATED_PERCENT * n
    kept = not failed and left >= LEAST_KEPT * n
    return n, word_chars(data), count_of(data, SYMBOLS), repeated, again, failed, kept, b"\n".join(good)


def cleaned(text: Column) -> Column:
    """A struct of the counts, ``base_failed``, ``kept`` and the cleaned ``text``."""

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(clean(t.as_py()) for t in texts))) or [[]] * 8
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        parts = [pa.array(c, k) for c, k in zip(columns, kinds)]
        parts.append(pa.array(columns[7], pa.binary()).cast(pa.string()))
        names = [*(f.split()[0] for f in FIELDS.split(", ")), "base_failed", "kept", "text"]
        return pa.StructArray.from_arrays(parts, names)

    # Declared non-deterministic so that a filter on the verdict does not run it a second time.
    return run.asNondeterministic()(text.cast("binary"))


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, counts, verdicts and cleaned text.

    A NULL text counts as empty: it has no word, so it is rejected and its
    cleaned text is empty. Repeated rows and NULL ids are judged row by row.
    Other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), cleaned(F.col(text_col)).alias("found"))
    return slim.select("doc_id", "found.*")


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their bad lines removed; all columns stay.

    A column ``n_chars``, if there is one, follows the cleaned text.
    """
    found = docs.withColumn("__found", cleaned(F.col(text_col))).where("__found.kept")
    new = {text_col: F.col("__found.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("__found.text").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(new).select(*docs.columns)


def document_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdicts of every document's whole text."""
    return judge_lines(read(spark, source_dir, "documents")).drop("text")
