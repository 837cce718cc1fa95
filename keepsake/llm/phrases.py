"""Phrases that occur together far more often than their parts suggest.

Every frequent unit (first a word of one language, later a phrase) gets a
number by frequency, the most frequent first. Neighbouring units form pairs,
which are counted by tiles of the grid (number, number): crowded tiles have one
counter per cell, the rest is sorted and run-length counted. Frequent pairs are
then numbered by frequency themselves and become the units of the next round,
so two overlapping phrases of ``k`` words make one of ``k + 1``.

Tasks know the numbers of a bounded number of the most frequent units. Phrases
made of other units are counted by their text, unless no other unit is frequent.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.llm.tables import numbered, read, stored

#: Characters that end a piece; phrases never reach across them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Words that a task counts at once. A longer text stays whole.
CHUNK_WORDS = 1 << 19
#: Units of each length whose numbers every task knows, and the longest word among them in bytes.
#: They take about 300 MB of a Python worker if there are as many.
KNOWN = 1 << 21
KNOWN_BYTES = 64
#: Units on each side of a tile.
TILE = 512
#: Share of a tile's cells that its pairs must reach to be counted by direct address.
CROWDED = 1 / 8

UNITE = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))


def words_of(text: bytes) -> list[bytes]:
    """A text's words, A-Z lower-cased, with a full stop after every piece."""
    return [*text.lower().translate(UNITE).replace(b".", b" . ").split(), b"."]


def count_pairs(x: np.ndarray, y: np.ndarray, size: int):
    """Count the pairs ``(x[i], y[i])`` of numbers below ``size``: left numbers, right numbers, counts."""
    across = size // TILE + 1
    tile = x // TILE * across + y // TILE
    order = np.argsort(tile, kind="stable")
    edges = np.flatnonzero(np.diff(tile[order], prepend=-1, append=-1))
    found, sparse = [], [order[:0]]
    for start, end in zip(edges, edges[1:]):
        here = order[start:end]
        if len(here) < CROWDED * TILE * TILE:
            sparse.append(here)
            continue
        counts = np.bincount(x[here] % TILE * TILE + y[here] % TILE)
        used = np.flatnonzero(counts)
        row, column = divmod(int(tile[here[0]]), across)
        found.append((row * TILE + used // TILE, column * TILE + used % TILE, counts[used]))
    here = np.concatenate(sparse)
    pairs, counts = np.unique(x[here] * size + y[here], return_counts=True)
    found.append((pairs // size, pairs % size, counts))
    return tuple(np.concatenate(part) for part in zip(*found))


class Units:
    """What tasks know of the units found so far: numbers of words, then of pairs of numbers, length by length.

    At most ``limit`` units of each length are known; ``all_known`` is True while no frequent one is missing.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.words: dict[str, dict[bytes, int]] = {}
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.length, self.all_known = 0, False

    def add(self, level: DataFrame) -> None:
        """Learn the most frequent units of the next length from their table."""
        known = F.col("number") < self.limit
        if self.length:
            known &= (F.col("left") < self.limit) & (F.col("right") < self.limit)
        else:
            known &= F.octet_length("phrase") <= KNOWN_BYTES
        self.all_known = (self.all_known or not self.length) and level.where(~known).isEmpty()
        rows = level.where(known)
        if self.length:
            left, right, number = (c.to_numpy() for c in rows.select("left", "right", "number").toArrow().columns)
            keys = left * self.limit + right
            order = np.argsort(keys)
            self.pairs.append((keys[order], number[order]))
        else:
            for lang, word, number in zip(*(c.to_pylist() for c in rows.select("lang", "phrase", "number").toArrow().columns)):
                self.words.setdefault(lang, {})[word] = number
        self.length += 1

    def numbers(self, words: list[bytes], lang: str) -> np.ndarray:
        """At every place the number of the unit that starts there, -1 if there is none or it is not known."""
        known = self.words.get(lang, {})
        found = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        for keys, number in self.pairs:
            longer = np.full(len(found), -1)
            at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
            if len(at) and len(keys):
                key = found[at] * self.limit + found[at + 1]
                place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                longer[at] = np.where(keys[place] == key, number[place], -1)
            found = longer
        return found


def _other_phrases(words: list[bytes], numbers: np.ndarray, length: int):
    """All phrases of ``length`` words that are not a pair of two known units."""
    inside = np.array([w != b"." for w in words])
    whole = np.lib.stride_tricks.sliding_window_view(inside, length).all(axis=1) if len(words) >= length else inside[:0]
    known = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    for i in np.flatnonzero(whole & ~known[: len(whole)]).tolist():
        yield b" ".join(words[i : i + length])


COUNTED = "lang string, phrase binary, left long, right long, n long"


def phrase_counts(texts: DataFrame, units: Units) -> DataFrame:
    """How often each phrase occurs that is one word longer than ``units``.

    A phrase is named by the numbers ``left`` and ``right`` of its two known
    units, else by ``lang`` and its text. Infrequent ones may be missing.
    """
    shared = texts.sparkSession.sparkContext.broadcast(units)
    limit, chunk_words = units.limit, CHUNK_WORDS
    names = [c.split()[0] for c in COUNTED.split(", ")]

    def by_text(lang: str, counts: Counter):
        empty = pa.nulls(len(counts), pa.int64())
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), empty, empty]
        return pa.record_batch([*columns, pa.array(list(counts.values()), pa.int64())], names)

    def by_number(parts: list[np.ndarray]):
        found = np.concatenate(parts)
        at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
        left, right, count = count_pairs(found[at], found[at + 1], limit)
        empty = [pa.nulls(len(count), pa.string()), pa.nulls(len(count), pa.binary())]
        return pa.record_batch([*empty, *(pa.array(c, pa.int64()) for c in (left, right, count))], names)

    def run(batches):
        units = shared.value
        parts, others, size = [], {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                size += len(words)
                counts = others.setdefault(lang, Counter())
                if not units.length:
                    counts.update(words)
                else:
                    parts.append(units.numbers(words, lang))
                    if not units.all_known:
                        counts.update(_other_phrases(words, parts[-1], units.length + 1))
                if size >= chunk_words:
                    yield from flush(parts, others)
                    parts, others, size = [], {}, 0
        yield from flush(parts, others)

    def flush(parts, others):
        for lang, counts in others.items():
            counts.pop(b".", None)
            if counts:
                yield by_text(lang, counts)
        if parts:
            yield by_number(parts)

    counted = texts.mapInArrow(run, COUNTED)
    return counted.groupBy("lang", "phrase", "left", "right").agg(F.sum("n").alias("n"))


def phrase_levels(docs: DataFrame, max_words: int, least: int, text_col: str, lang_col: str) -> list[DataFrame]:
    """One stored table per length up to ``max_words``: all phrases that occur ``least`` times or more.

    Columns: ``number`` (by frequency), ``lang``, ``phrase`` and ``last`` (its last word) as bytes,
    ``n``, ``left`` and ``right`` (numbers of the phrases one word shorter), ``heads`` and ``tails``
    (occurrences of its first and of its last 1, 2, ... words), ``total`` (all words of the language).
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    units, levels = Units(KNOWN), []
    words = stored(phrase_counts(texts, units), "words")
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = numbered(words.where(F.col("n") >= least), "number", F.desc("n"), F.col("lang"), F.col("phrase"))
    none = F.array().cast("array<bigint>")
    words = words.join(total, "lang").withColumns({"last": F.col("phrase"), "heads": none, "tails": none})
    levels.append(stored(words, "frequent-words"))
    for length in range(2, max_words + 1):
        shorter = levels[-1]
        units.add(shorter)
        found = stored(phrase_counts(texts, units).where(F.col("n") >= least), "frequent-pairs")
        pairs = found.where("phrase IS NULL").select("left", "right", "n")
        if not units.all_known:
            part = lambda n: F.substring_index(F.col("phrase").cast("string"), " ", n).cast("binary")
            named = found.where("phrase IS NOT NULL").select("lang", part(length - 1).alias("l"), part(1 - length).alias("r"), "n")
            numbers = shorter.select("lang", "phrase", "number")
            named = named.join(numbers.toDF("lang", "l", "left"), ["lang", "l"]).join(numbers.toDF("lang", "r", "right"), ["lang", "r"])
            pairs = pairs.union(named.select("left", "right", "n"))
        pairs = numbered(pairs, "number", F.desc("n"), F.col("left"), F.col("right")).alias("pair")
        one, two = shorter.alias("one"), shorter.alias("two")
        both = pairs.join(one, F.col("pair.left") == F.col("one.number")).join(two, F.col("pair.right") == F.col("two.number"))
        table = both.select(
            "pair.*", "one.lang", F.concat("one.phrase", F.lit(b" "), "two.last").alias("phrase"), "two.last", "one.total",
            F.concat("one.heads", F.array("one.n")).alias("heads"), F.concat("two.tails", F.array("two.n")).alias("tails"),
        )
        levels.append(stored(table, "phrases"))
    return levels


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    least: int = 10,
    absorbed_percent: int = 50,
    best: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score`` of the phrases of each language.

    A phrase has 2 to ``max_words`` words and occurs ``a`` times, at least
    ``least``. Of all cuts into a first and a second part, which occur ``l``
    and ``r`` times, the one with the lowest ``a * a / (l * r)`` counts (on a
    tie the earliest); ``score`` is a million times that, rounded down. A
    phrase is left out if one phrase that contains it reaches
    ``absorbed_percent`` of its occurrences. ``rank`` counts from 1 by score,
    occurrences and phrase; ``best`` limits it. ``n`` counts all words of the
    language.

    NULL texts are empty, a NULL language is ``und``, repeated rows count as
    often as they occur, other columns are ignored. Without a frequent phrase
    the result is empty. Exact up to 10^15 occurrences.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    levels = phrase_levels(docs, max_words, least, text_col, lang_col)
    scored = []
    for length, phrases in enumerate(levels[1:], start=2):
        cuts = []
        for k in range(1, length):
            score = f"(1000000 * CAST(n AS DECIMAL(15)) * CAST(n AS DECIMAL(15))) div (CAST(l{k} AS DECIMAL(15)) * CAST(r{k} AS DECIMAL(15)))"
            phrases = phrases.withColumns({f"l{k}": F.col("heads")[k - 1], f"r{k}": F.col("tails")[length - k - 1]})
            cuts.append(F.struct(F.expr(score).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        if length < max_words:
            longer = levels[length]
            inside = longer.select(F.col("left").alias("number"), "n").union(longer.select("right", "n"))
            inside = inside.groupBy("number").agg(F.max("n").alias("longer"))
            phrases = phrases.join(inside, "number", "left")
            phrases = phrases.where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("n"), F.lit(True)))
        cut = F.array_min(F.array(*cuts)).alias("cut")
        scored.append(phrases.select("lang", F.col("phrase").cast("string").alias("phrase"), "n", "total", cut))
    found = scored[0]
    for more in scored[1:]:
        found = found.union(more)
    found = found.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(order).cast("long"))
    if best is not None:
        found = found.where(F.col("rank") <= best)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language of all documents."""
    return collocations(read(spark, source_dir, "documents"), best=2000)
