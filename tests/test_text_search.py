"""Statement search against the scores worked out by hand in Python, on texts made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

from keepsake.plans.text_search import POSTINGS, TEXTS, index_statements, search_statements, word_counts
from keepsake.sources.archive import Archive

TEXTS_OF = [
    "SELECT email, birth_date FROM people",
    "select EMAIL from people where email like 'a%'",
    "SELECT résumé FROM people",
    "SELECT resume FROM people",
    "SELECT 1",
    "",
    "SELECT email, birth_date FROM people",
    "-- email\n" + "SELECT amount FROM payments " * 30,
]
WORDS = {
    0: "select email birth date from people",
    1: "select email from people where email like a",
    2: "select résumé from people",
    3: "select resume from people",
    4: "select 1",
    5: "",
    7: "email " + "select amount from payments " * 30,
}


def plain(search, best):
    counts = {i: Counter(w.split()) for i, w in WORDS.items()}
    size = {i: sum(c.values()) for i, c in counts.items()}
    mean = sum(size.values()) / len(size)
    scores = {}
    for w in search.lower().split():
        having = [i for i, c in counts.items() if c[w]]
        for i in having:
            rarity = math.log(1 + (len(counts) - len(having) + 0.5) / (len(having) + 0.5))
            f = counts[i][w]
            scores[i] = scores.get(i, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * size[i] / mean)
    ranked = sorted((-round(s, 6), f"q{i}", 2 if i == 0 else 1) for i, s in scores.items())[:best]
    return [(search, k, q, n, -s) for k, (s, q, n) in enumerate(ranked, start=1)]


def test_searches_find_the_best_texts_however_they_were_indexed(spark, workdir):
    rows = [(f"q{i}", t) for i, t in enumerate(TEXTS_OF)] + [("q9", None)]
    table = spark.createDataFrame(rows, "query_id string, query_text string")
    whole, cut = Archive(spark, f"{workdir}/whole"), Archive(spark, f"{workdir}/cut")
    assert index_statements(whole, table, 1) and not index_statements(whole, table, 1)
    for stamp, part in enumerate(("query_id < 'q3'", "query_id >= 'q3' AND query_id < 'q7'", "query_id >= 'q7'"), start=1):
        assert index_statements(cut, table.where(part), stamp)
    assert cut.read(POSTINGS).count() == whole.read(POSTINGS).count()
    searches = ["email birth date", "EMAIL", "Résumé people", "nothing_at_all", "select"]
    want = [r for s in searches[:3] + searches[4:] for r in plain(s, 3)]
    for index in (whole, cut):
        found = search_statements(index, searches, best=3).collect()
        assert sorted(map(tuple, found)) == sorted(want)


def test_a_batch_that_died_half_way_is_indexed_once(spark, workdir):
    table = spark.createDataFrame([("q1", "drop table t")], "query_id string, query_text string")
    index, other = Archive(spark, f"{workdir}/i"), Archive(spark, f"{workdir}/o")
    index_statements(other, table, 1)
    index.append(POSTINGS, other.read(POSTINGS), 1)  # all that the first attempt left
    assert index_statements(index, table, 1)
    assert index.read(POSTINGS).count() == 3 and index.read(TEXTS).count() == 1


def test_words_are_counted_within_their_own_text(spark):
    texts = {1: "b a b c a b", 2: "", 3: "x", 4: "x " * 5000 + "y"}
    table = spark.createDataFrame([(i, t.split()) for i, t in texts.items()], "id int, words array<string>")
    counted = word_counts(table)
    want = {(i, w, n) for i, t in texts.items() for w, n in Counter(t.split()).items()}
    assert sorted(map(tuple, counted.collect())) == sorted(want)
    # no task collects the words of all its texts to count them
    assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()


def test_a_stored_word_costs_few_bytes(spark, workdir):
    rows = [(f"q{i}", f"select column_{i} from people") for i in range(2000)]
    index = Archive(spark, workdir)
    index_statements(index, spark.createDataFrame(rows, "query_id string, query_text string"), 1)
    stored = index.read(POSTINGS)
    assert stored.count() == 5 * 2000  # select, column, the number, from, people
    assert {r[0] for r in stored.selectExpr("octet_length(text_key)").distinct().collect()} == {16}
