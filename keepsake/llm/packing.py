"""Packs token sequences of fixed length with documents, wasting little room.

Tasks pack their documents as they read them: each piece goes into the open
sequence that it fills best. Only a fixed number of sequences is open at a
time, found through a bitset of their free spaces; when another one is needed,
the fullest closes. What is still open when a task ends is packed again with
what other tasks left, so the number of half-empty sequences does not grow
with the number of tasks.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read, stored

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

#: Sequences that a task keeps open.
OPEN = 1024
#: Tasks whose open sequences are packed again together.
TOGETHER = 16


@lru_cache(1)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(
    docs: DataFrame, path: str, longest: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids``: every text as pieces of at most ``longest`` ids.

    ``end_id`` follows each text; NULL counts as empty. Only longer texts are
    cut: the first piece takes what is left over, all others are full.
    ``start`` counts the ids before a piece. ``ids`` is a buffer of
    little-endian unsigned 32-bit numbers, as ``numpy.frombuffer(ids, "<u4")``
    reads it. ``path`` names the vocabulary's file on every executor.
    """

    def run(batches):
        codec = encoding(path)
        for batch in batches:
            found = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*codec.encode(text or "", allowed_special="all"), end_id], "<u4")
                ends = range(len(ids) % longest or longest, len(ids) + 1, longest) if len(ids) > longest else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    found.append((name, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    slim = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return slim.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class OpenBins:
    """At most ``limit`` open bins; bit ``s`` of ``spaces`` is set if one has free space ``s``."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, least: int) -> tuple[int, int]:
        """Remove the bin with the smallest free space of ``least`` or more: its number and space, or -1."""
        fits = self.spaces >> least
        if not fits:
            return -1, 0
        space = least + (fits & -fits).bit_length() - 1
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number, space

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the fullest bin that has room: the bin's number and the item's offset in it."""
        number, space = self._take(size)
        if number < 0:
            if self.open == self.limit:
                self._take(0)
            number, space = self.made, self.capacity
            self.made += 1
        if space > size:
            self.bins[space - size].append(number)
            self.spaces |= 1 << space - size
            self.open += 1
        return number, self.capacity - space

    def still_open(self) -> np.ndarray:
        return np.array([number for some in self.bins for number in some], np.int64)


def _fill(batches, size_col: str, capacity: int, limit: int, first_id: int, group: int | None):
    """Pack rows as they come and return them once their bin is closed.

    Each run of ``limit`` rows goes in largest first, which leaves less room than any other order.
    ``group`` marks the rows whose bins are open at the end; None leaves them where they are.
    """
    bins, waiting = OpenBins(capacity, limit), None
    added = ["sequence_id", "offset", "group"]
    for batch in batches:
        sizes = batch.column(size_col).to_numpy()
        if len(sizes) and not 0 < sizes.min() <= sizes.max() <= capacity:
            raise ValueError(f"sizes must be from 1 to {capacity}")
        places = np.zeros((len(sizes), 2), np.int64)
        for i in np.lexsort((-sizes, np.arange(len(sizes)) // limit)).tolist():
            places[i] = bins.place(int(sizes[i]))
        columns = [pa.array(places[:, 0] + first_id), pa.array(places[:, 1]), pa.nulls(len(sizes), pa.int64())]
        table = pa.table([*batch.columns, *columns], [*batch.schema.names, *added])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        is_open = np.isin(table["sequence_id"].to_numpy() - first_id, bins.still_open())
        yield from table.filter(pa.array(~is_open)).to_batches()
        waiting = table.filter(pa.array(is_open)).combine_chunks()
    if waiting is not None:
        marks = pa.array([group] * len(waiting), pa.int64())
        yield from waiting.set_column(waiting.num_columns - 1, "group", marks).to_batches()


def packed(rows: DataFrame, capacity: int, size_col: str = "length", limit: int = OPEN) -> DataFrame:
    """All rows with ``sequence_id`` and ``offset``: their place in sequences of ``capacity``.

    ``size_col`` (a long from 1 to ``capacity``) is a row's length. The rows of
    a sequence follow one another from offset 0 without a gap. Columns that
    have the name of an added one (also ``group``) are replaced. Ids of
    sequences are unique, not gapless. An empty table gives an empty result.
    """
    rows = rows.drop("sequence_id", "offset", "group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    schema += ", sequence_id long, offset long, `group` long"

    def by_task(batches):
        task = TaskContext.get().partitionId()
        yield from _fill(batches, size_col, capacity, limit, task << 32, task)

    done = stored(rows.mapInArrow(by_task, schema), "packed")
    result, turn = done.where("`group` IS NULL"), 0
    while (most := done.agg(F.max("group")).first()[0]) is not None:
        turn, last = turn + 1, most < TOGETHER

        def again(key, table):
            group = key[0].as_py()
            batches = table.drop_columns(["sequence_id", "offset", "group"]).combine_chunks().to_batches()
            first_id = (turn << 56) + (group << 32)
            return pa.Table.from_batches(_fill(batches, size_col, capacity, limit, first_id, None if last else group))

        left = done.where("`group` IS NOT NULL")
        done = stored(left.groupBy(F.expr(f"`group` div {TOGETHER}")).applyInArrow(again, schema), "packed-again")
        result = result.union(done.where("`group` IS NULL"))
    return result.drop("group")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens, each piece with the checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(read(spark, source_dir, "documents"), path, longest=2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces, capacity=2048)
