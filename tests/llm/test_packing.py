"""Packing against the rules of a packed sequence, the vocabulary's own encoder and the smallest possible number."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keepsake.llm import packing
from keepsake.llm.packing import VOCABULARY, OpenBins, packed, token_pieces


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def sequences(rows, capacity):
    """The rows of each sequence, checked for gaps and size."""
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    for some in found.values():
        end = 0
        for r in sorted(some, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    return found


def test_pieces_equal_the_vocabularys_own_encoder(spark, documents, folder):
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["It's  one\n\n line é中\u0001 <|endoftext|> 12'll", "", None, "word " * 3000, "a" * 30_000, "x", "x"]
    docs = documents(*texts, (None, "no id", "a"))
    rows = token_pieces(docs, os.path.join(folder, VOCABULARY), longest=500, end_id=0).collect()
    by_doc = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        before = sum(len(x) for x in by_doc[r.doc_id])
        assert (r.piece, r.start) == (len(by_doc[r.doc_id]), before)
        by_doc[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
        assert r.length == len(by_doc[r.doc_id][-1])
    assert len(by_doc) == len(texts) + 1
    for i, text in enumerate(texts):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert sum(by_doc[i], []) == want
        if len(want) > 500:
            assert {len(p) for p in by_doc[i][1:]} == {500}
        else:
            assert len(by_doc[i]) == 1


@pytest.mark.parametrize("tasks, together", [(1, 16), (6, 2)])
def test_sequences_are_full_whatever_the_layout(spark, monkeypatch, tasks, together):
    monkeypatch.setattr(packing, "TOGETHER", together)
    draw = random.Random(tasks)
    sizes = [draw.choice([draw.randint(1, 40), draw.randint(1, 100), 100]) for _ in range(4000)]
    rows = spark.createDataFrame([(i % 3000, n, "x") for i, n in enumerate(sizes)], "id long, length long, `group` string")
    found = packed(rows.repartition(tasks), capacity=100, limit=64)
    assert found.columns == ["id", "length", "sequence_id", "offset"]
    found = found.collect()
    assert sorted((r.id, r.length) for r in found) == sorted((i % 3000, n) for i, n in enumerate(sizes))
    least = -(-sum(sizes) // 100)
    assert least <= len(sequences(found, 100)) <= 1.01 * least + 1


def test_the_fullest_bin_with_room_is_chosen_and_the_fullest_closes_first():
    bins = OpenBins(10, limit=2)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)  # fills the second one exactly, which closes it
    assert bins.place(5) == (2, 0)
    assert bins.place(8) == (3, 0)  # no room: the first one, with 6 of 10, closes
    assert sorted(bins.still_open()) == [2, 3]
    assert bins.place(4) == (2, 5)


def test_empty_tables_and_wrong_sizes(spark):
    rows = spark.createDataFrame([], "id long, length long")
    assert packed(rows, 10).collect() == []
    with pytest.raises(Exception, match="sizes must be from 1 to 10"):
        packed(spark.createDataFrame([(1, 11)], "id long, length long"), 10)
