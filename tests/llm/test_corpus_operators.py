"""Operators that compare or place rows, against brute force on small tables made up for the tests."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from keepsake.llm import mixing, sharding, simhash
from keepsake.llm.components import connected_components
from keepsake.llm.tables import stored
from keepsake.llm.url_templates import RULES, judge
from keepsake.llm.vector_links import linked_vectors
from keepsake.llm.warc_bundles import read_bundles, read_record, seek_table, write_bundles


def groups(n, links):
    """The smallest number that each of ``n`` numbers reaches."""
    least = list(range(n))
    for _ in range(n):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(95, 95)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in found if r.node != r.component} == {
        (i, 0) for i in range(1, 41)
    } | {(i, 50) for i in range(51, 90)}


def test_fingerprint_follows_its_definition():
    text = "One two  THREE four\tfive \u00c9 six"
    words = "one two three four five \u00c9 six".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(text.encode(), 4) == want
    assert simhash.fingerprint(b"One", 4) == xxhash.xxh64_intdigest("one", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("shard_members", [16, 100_000])
def test_near_links_lose_no_pair(spark, shard_members):
    draw = random.Random(3)
    codes = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        near = draw.choice(codes)
        for bit in draw.sample(range(64), draw.randrange(1, 7)):
            near ^= 1 << bit
        codes.append(near)
    codes = list(dict.fromkeys(codes))
    pairs = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 4]
    table = [(c - (c >> 63 << 64), i) for i, c in enumerate(codes)]
    links = simhash.near_links(stored(spark.createDataFrame(table, "fp long, rep long"), "t"), 4, shard_members)
    assert groups(len(codes), [tuple(r) for r in links.collect()]) == groups(len(codes), pairs)


def test_near_duplicates_of_odd_rows(documents):
    rows = simhash.near_duplicates(documents("a b c d e", "A b c d E", None, "", "other words"), 4, 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + draw.normal(size=8) * 0.08).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [float("nan")] * 8, 0), (204, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:201]}
    pairs = [(i, j) for i in unit for j in unit if i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    links, least = Counter(i for i, _ in pairs), groups(205, pairs)
    for r in linked_vectors(table, 0.98).collect():
        assert (r.n_links, r.component_id, r.kept) == (links[r.vec_id], least[r.vec_id], least[r.vec_id] == r.vec_id)


def test_vectors_with_null_and_repeated_ids(spark):
    near, far = [1.0, 0.01], [0.0, 1.0]
    rows = [(None, [1.0, 0.0], 0), (7, near, 0), (7, near, 0), (None, far, 0), (None, None, 0)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(key, found)) == [
        (-1, 0, -1, 0, 1), (-1, 0, -1, 0, 1), (-1, 2, 7, 0, 0), (7, 2, 7, 1, 0), (7, 2, 7, 1, 1),
    ]


def test_one_document_of_each_group_survives(spark, documents):
    docs = documents((None, "a clean text of its own", "a"), (5, "one two three four", "a"), (5, "one two three four", "a"),
                     (None, "one two three four", "a"), (8, None, "a"))
    kept = corpus_pipeline.simhash_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "a clean text of its own"), (5, "one two three four"), (8, None)}
    assert kept.count() == 3


def test_mix_meets_its_targets(spark, documents):
    draw = random.Random(4)
    texts = [(i, "w " * draw.randrange(400), draw.choice(["a", "b", "c", None])) for i in range(300)]
    texts += [(300, None, "a"), (301, "one word", "tiny")]
    rows = mixing.words_taken(documents(*texts)).collect()
    assert sum(r.source_size * r.size for r in rows) > 0 and len(rows) == 302
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert target[2] == 6
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    kept = mixing.mixed_documents(documents(*texts))
    assert kept.columns == documents("x").columns and kept.where("doc_id = 301").count() == 3


def test_the_mix_takes_every_source_at_an_even_pace(spark, documents):
    docs = documents(*[(i, "w " * 500, "ab"[i % 2]) for i in range(2400)])
    rows = mixing.words_taken(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert all((r.first_slot is None) == (r.taken == 0) for r in rows)
    for source, target in (("a", 400_000), ("b", 800_000)):
        first = sorted(r.first_slot for r in rows if r.source == source and r.taken)
        # low-discrepancy points are at most a few of the source's blocks early or late
        assert all(abs(slot * target / 1_200_000 - 500 * k / mixing.BLOCK_WORDS) <= 8 for k, slot in enumerate(first))


def test_mix_does_not_depend_on_the_files(documents):
    docs = documents(*[(i, f"{i} " * (i * 37 % 500), "abc"[i % 3]) for i in range(200)])
    one, other = (mixing.mixed_documents(d).collect() for d in (docs.coalesce(1), docs.orderBy("text").repartition(5)))
    assert [r.doc_id for r in one] == [r.doc_id for r in other] and len(one) > 100


def test_mix_of_nothing(documents):
    assert mixing.words_taken(documents(None, "")).select("taken").distinct().collect()[0].taken == 0
    assert mixing.words_taken(documents("x").limit(0)).count() == 0


def test_shards_are_even_and_keep_links(spark):
    nodes = [(i, [i // 3]) for i in range(300)] + [(i, [-1]) for i in range(300, 500)] + [(i, None) for i in range(500, 601)]
    table = stored(spark.createDataFrame(nodes, "node long, keys array<long>"), "nodes")
    shard = {r.node: (r.shard, r.slot) for r in sharding.balanced_shards(table, 4).collect()}
    held = defaultdict(list)
    for s, slot in shard.values():
        held[s].append(slot)
    assert sorted(map(len, held.values())) == [150, 150, 150, 151]
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())
    cut = sum(len({shard[i + k][0] for k in range(3)}) > 1 for i in range(0, 300, 3))
    assert cut <= 10


PAGE = "page_id long, url string, html string"


def test_archives_restore_records(spark, workdir):
    rows = [(3, "http://a/x y", "<p>\u00e9"), (1, None, "<p>\u00e9"), (2, "u%20", None), (4, "", ""), (5, "u", "z" * 3_000_000)]
    write_bundles(spark.createDataFrame(rows, PAGE), f"{workdir}/w")
    found = {r.page_id: r for r in read_bundles(spark, f"{workdir}/w").collect()}
    assert {i: (r.url, r.payload_bytes, r.record_type, r.refers_to) for i, r in found.items()} == {
        3: ("http://a/x y", 5, "revisit", 1),
        1: (None, 5, "response", None),
        2: ("u%20", 0, "response", None),
        4: ("", 0, "revisit", 2),
        5: ("u", 3_000_000, "response", None),
    }
    (path,) = glob.glob(os.path.join(workdir, "w", found[1].bundle))
    with open(path, "rb") as bundle:
        assert found[1].frame_offset in [offset for offset, _, _ in seek_table(bundle)]
        head, block = read_record(bundle, found[1].frame_offset, found[1].record_offset)
    assert head["WARC-Record-ID"] == "<urn:page:1>" and block.endswith("<p>\u00e9".encode())


def test_address_rules_and_templates(spark):
    urls = ["http://A.ORG/x", "http://b.example.org/es/1", "http://example.org/en/12", "s://x.com/de/1#a", "s://org?q", "no", None]
    urls += [f"http://shop.com/de/{i}" for i in range(60)] + [f"http://shop.com/en/{i}?a=1" for i in range(20)]
    rows = judge(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGE), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:7]] == [
        ("a.org", "/x", "org/"),
        ("b.example.org", "/es/1", "example.org/es/"),
        ("example.org", "/en/12", "example.org/en/1"),
        ("x.com", "/de/1", "com/de/"),
        ("org", "", None),
        ("", "", None),
        ("", "", None),
    ]
    assert {r.verdict for r in rows[7:67]} == {"block"} and len({r.template for r in rows[67:]}) == 1
    assert {r.verdict for r in rows[67:]} == {"block"}


def test_sections_deep_in_a_path_are_told_apart(spark):
    rules = {"a.com/x/y/z/good/1": True, "a.com/x/y/z/bad/1": False}
    urls = [f"http://a.com/x/y/z/{part}/{i}" for part in ("good", "bad") for i in range(1, 200)]
    rows = judge(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGE), rules).collect()
    free = {(r.path.split("/")[4], r.template, r.verdict) for r in rows if r.rule is None}
    assert len(rows) == len(urls)
    assert free == {("good", "/x/y/z/good/*", "allow"), ("bad", "/x/y/z/bad/*", "block")}


def test_no_address_gives_no_verdict(spark):
    assert judge(spark.createDataFrame([], PAGE), RULES).count() == 0
