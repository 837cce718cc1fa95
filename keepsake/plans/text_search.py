"""Ranked search over archived statement texts, answered from a stored index.

The index has two tables. ``texts`` holds one small row per batch and distinct
text: its key, how many statements had it and how many words it has.
``postings`` lists the words of each text once, sorted by word, so a search
opens only the parts of the files that hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepsake.sources.archive import Archive

TEXTS, POSTINGS = "texts", "postings"
#: How fast repeated words stop counting, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, combining marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"))


def text_key(text: Column) -> Column:
    """What a text is known by: half of its SHA-256, as 16 bytes, since every word of the text stores it again."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``times`` for each distinct word in ``words``, beside the other columns.

    Equal words are counted in the sorted words of their own text, so no task
    has to keep the words of many texts at once.
    """
    words, starts = F.col("words"), F.col("starts")
    begins = lambda at: (at == 0) | (F.get(words, at) != F.get(words, at - 1))
    texts = texts.where(F.size("words") > 0).withColumn("words", F.array_sort("words"))
    texts = texts.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("words") - 1), begins))
    times = lambda at, i: (F.coalesce(F.get(starts, i + 1), F.size(words)) - at).cast("long")
    runs = F.transform(starts, lambda at, i: F.struct(F.get(words, at).alias("word"), times(at, i).alias("times")))
    return texts.withColumn("run", F.explode(runs)).select("*", "run.*").drop("words", "starts", "run")


def index_statements(index: Archive, statements: DataFrame, stamp: int) -> bool:
    """Add a batch of statements (``query_id``, ``query_text``), unless its stamp was indexed before.

    Texts that the index knows are only counted; of the stored ones no more
    than their keys are read. ``texts`` is written last, so a batch that died
    half-way can be indexed again.
    """
    known = lambda table: any(b.stamp == stamp for b in index.batches(table))
    if known(TEXTS):
        return False
    texts = statements.where("query_text IS NOT NULL").groupBy(text_key(F.col("query_text")).alias("text_key"))
    texts = texts.agg(F.min("query_id").alias("query_id"), F.count(F.lit(1)).alias("statements"), F.first("query_text").alias("text"))
    texts = texts.withColumn("words", words(F.col("text")))
    if not known(POSTINGS):
        new = texts.join(index.read(TEXTS).select("text_key"), "text_key", "left_anti") if index.exists(TEXTS) else texts
        postings = word_counts(new.select("text_key", F.size("words").alias("text_words"), "words"))
        postings = postings.select("word", "text_key", "text_words", "times")
        postings = postings.repartitionByRange("word", "text_key").sortWithinPartitions("word", "text_key")
        index.append(POSTINGS, postings, stamp, check_stamp=False, rebalance=False)
    counted = texts.select("text_key", "query_id", "statements", F.size("words").alias("text_words"))
    index.append(TEXTS, counted, stamp, check_stamp=False, rebalance=False)
    return True


def search_statements(index: Archive, searches: list[str], best: int = 20) -> DataFrame:
    """``search``, ``position``, ``query_id``, ``statements``, ``score``: the ``best`` texts for each search.

    A text scores for every word of the search that it has: more for rare
    words, for repeated ones and in short texts. Scores are rounded to six
    decimals; on a tie the smaller ``query_id`` comes first. A search without a
    known word has no result.
    """
    spark = index.spark
    texts = index.read(TEXTS).groupBy("text_key").agg(
        F.min("query_id").alias("query_id"), F.sum("statements").alias("statements"), F.first("text_words").alias("text_words")
    )
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.avg("text_words").alias("mean")).first()
    asked = spark.createDataFrame([(s,) for s in searches], "search string").distinct()
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    found = index.read(POSTINGS).where(F.col("word").isin(wanted))
    having = found.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (size.n - F.col("having") + 0.5) / (F.col("having") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("text_words") / F.lit(size.mean or 1.0)
    score = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scores = found.join(having, "word").join(F.broadcast(asked), "word").groupBy("search", "text_key")
    scores = scores.agg(F.round(F.sum(score), 6).alias("score")).where("score > 0")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "query_id")
    ranked = scores.join(texts.drop("text_words"), "text_key").withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= best).select("search", "position", "query_id", "statements", "score")
