"""Mix sources to target weights by a low-discrepancy schedule.

Slots of equal length follow the van der Corput sequence: each point falls
into one source's stretch of the cumulative targets, so every part of the mix
holds the sources close to their shares. A source's slots take, in turn, the
equal-length blocks of its shuffled documents, starting again at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import numbered, read, running_total, shuffled, stored

#: Words in a slot of the schedule and in a block of documents.
BLOCK_WORDS = 256
#: How often at most a source may be repeated.
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame) -> DataFrame:
    """Per source: ``source``, ``rank``, ``source_size``, ``target``.

    ``rows`` has ``source`` and ``size``. Sources in code-point order, NULL
    last, weigh 1, 2, 3 and so on repeating. They share the total size, none
    above ``MOST_PASSES`` times its own: what is cut off is shared again by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(numbered(sizes, "rank", F.col("source").asc_nulls_last()), "sources")
    weight, most = F.col("rank") % 3 + 1, F.col("source_size") * MOST_PASSES
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level, capped = (total or 0) / (weights or 1), -1
    while True:
        full = most <= weight * level
        n, taken, left = sources.agg(
            F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, weight))
        ).first()
        if n == capped or not left:
            break
        capped, level = n, (total - (taken or 0)) / left
    return sources.withColumn("target", F.least(most.cast("double"), weight * F.lit(float(level))))


def schedule(sources: DataFrame) -> DataFrame:
    """``rank``, ``block``, ``slot``: when the mix takes each source's next block.

    ``sources`` has ``rank`` and ``quota``, the words to take. A source's
    slots are ranked; surplus ones fall away and missing ones, a handful at
    most, close the mix together in one last slot number.
    """
    n_sources, total = sources.agg(F.count("*"), F.coalesce(F.sum("quota"), F.lit(0))).first()
    n_slots = -(-total // BLOCK_WORDS)
    width = max(1, total // max(1, n_sources, math.isqrt(n_slots)))
    placed = running_total(shuffled(sources, F.col("rank")), [], ["__bucket"], ["__order"], F.col("quota"), "start")
    cells = placed.where("quota > 0").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("quota") - 1) / width)))
    )
    spark = sources.sparkSession
    bits = F.reverse(F.bin("id"))
    point = F.conv(bits, 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(bits))
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), F.floor(point * total).alias("at"))
    slots = slots.withColumn("cell", F.floor(F.col("at") / width)).join(cells.select("cell", "rank", "start", "quota"), "cell")
    slots = slots.where("at >= start AND at < start + quota").select(
        "rank", "slot", F.floor(F.col("slot") / max(1, math.isqrt(n_slots))).alias("stretch")
    )
    slots = running_total(stored(slots, "slots"), ["rank"], ["stretch"], ["slot"], F.lit(1), "block")
    slots = stored(slots.select("rank", "block", "slot"), "schedule")
    needed = F.ceil(F.col("quota") / BLOCK_WORDS)
    found = slots.groupBy(F.col("rank").alias("r")).agg(F.count("*").alias("found"))
    late = sources.join(found, F.col("rank") == F.col("r"), "left").withColumn("found", F.coalesce("found", F.lit(0)))
    late = late.where(F.col("found") < needed).select(
        "rank", F.explode(F.sequence(F.col("found"), needed - 1)).alias("block"), F.lit(n_slots).alias("slot")
    )
    return slots.union(late)


def mix(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix and its sources, for a stored table ``row`` (unique), ``key``, ``source``, ``size``.

    Documents are shuffled by ``key``; rows with equal keys stand together, by ``row``.
    The mix has a row per stretch of a document in a slot: ``slot``, ``row``,
    ``size``, ``pass`` (0 for a document's first use), ``first_word``, ``n_words``.
    """
    sources = stored(source_targets(rows).withColumn("quota", F.round("target").cast("long")), "targets")
    order = shuffled(rows.where("size > 0"), F.col("key"))
    streams = running_total(order, ["source"], ["__bucket"], ["__order", "row"], F.col("size"), "start")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    uses = streams.alias("s").join(sources.alias("t"), same).select(
        "row", "size", "rank", "quota", "start", "source_size", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))).alias("pass")
    )
    uses = uses.withColumn("from", F.col("start") + F.col("pass") * F.col("source_size")).where("from < quota")
    uses = uses.withColumn("to", F.least(F.col("from") + F.col("size"), "quota"))
    first, last = F.floor(F.col("from") / BLOCK_WORDS), F.floor((F.col("to") - 1) / BLOCK_WORDS)
    parts = uses.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest("from", F.col("block") * BLOCK_WORDS)
    end = F.least("to", (F.col("block") + 1) * BLOCK_WORDS)
    parts = parts.select(
        "rank", "block", "row", "size", "pass", (begin - F.col("from")).alias("first_word"), (end - begin).alias("n_words")
    )
    mixed = parts.join(schedule(sources), ["rank", "block"])
    return mixed.select("slot", "row", "size", "pass", "first_word", "n_words"), sources


def words_taken(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many of its words the mix takes, repeats counted.

    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, and
    ``first_slot``: the block of the mix that first takes from it, NULL if none
    does. NULL and empty texts have size 0 and are never taken; a NULL source
    is a source; repeated rows count one by one. Other columns are ignored.
    """
    slim = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Stored first: numbering reads its input twice, and the texts should be read once.
    slim = stored(slim, "word-counts")
    # Rows are told apart by what they hold and only then by their place, so that reruns agree.
    rows = stored(numbered(slim, "row", F.col("doc_id"), F.col("source"), F.col("size")), "sizes")
    mixed, sources = mix(rows.withColumn("key", F.col("row")))
    taken = mixed.groupBy("row").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    own = rows.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    return own.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, in its order; all columns stay.

    A document is repeated, once or left out as its source's target asks. Uses
    of which the mix takes less than half, at most one per source, fall away.
    The same documents give the same mix, however they are spread over files.
    """
    key = F.xxhash64("doc_id", "source", "text")
    every = {"__row": F.monotonically_increasing_id(), "__key": key, "__size": word_count(F.col("text"))}
    every = stored(docs.withColumns(every), "documents")
    mixed, _ = mix(every.select(*[F.col(f"__{c}").alias(c) for c in ("row", "key", "size")], "source"))
    uses = mixed.groupBy("row", "size", "pass").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("__slot"))
    uses = uses.where(F.col("taken") * 2 >= F.col("size")).select(F.col("row").alias("__row"), "__slot")
    return every.join(uses, "__row").orderBy("__slot", "__key", "__row").select(*docs.columns)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents by source and report the words taken from each."""
    return words_taken(read(spark, source_dir, "documents"))
