"""Whole-text operators against plain rules, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest
from sentencepiece import SentencePieceProcessor

from keepsake.llm.line_cleaning import clean_documents, judge_lines
from keepsake.llm.main_text import extract, main_text
from keepsake.llm.piece_lattice import MODEL_FILE, PieceLattice, encode_documents, segmentation
from keepsake.llm.quality_model import good_documents, score_documents

PROSE = "The river rose again this morning, and nobody in the village was surprised by it."
MENU = "Home | News | Sport | Weather"


def test_line_counts_and_verdicts(documents):
    many = " ".join(f"w{i}" for i in range(30))
    rows = judge_lines(
        documents(PROSE, f"{PROSE}\n{MENU}", "\n".join([MENU] * 2 + ["one two."]), "a b c d e " * 4, None, many)
    ).collect()
    assert [r.kept for r in rows] == [True, True, False, False, False, True]
    assert [r.base_failed for r in rows] == [False, False, True, True, True, False]
    assert rows[1].text == PROSE
    assert (rows[2].n_dup_lines, rows[2].n_symbols) == (1, 6)
    assert (rows[3].n_words, rows[3].n_repeat_words, rows[3].word_chars) == (20, 20, 20)
    assert tuple(rows[4])[1:6] == (0, 0, 0, 0, 0)


def test_documents_that_lose_most_text_are_rejected(documents):
    menus = "Home | News | Sport | Weather\nCars | Trade | Jobs | Homes"
    (row,) = judge_lines(documents(f"{menus}\none two three four five.")).collect()
    assert (row.base_failed, row.kept, row.text) == (False, False, "one two three four five.")


def test_prose_that_mentions_furniture_stays(documents):
    prose = ["The brothers share one room.", "They share on occasion.", "He kept a blog in Tokyo.", "She hoped to read more.",
             "After dinner they would share on Sundays whatever the garden had given."]
    furniture = ["Read more.", "Click here to read more.", "Subscribe to our weekly newsletter.",
                 "\u00a9 2020 Example Ltd. All rights reserved.", "Log in to comment.", "Share this article."]
    (row,) = judge_lines(documents("\n".join(prose + furniture))).collect()
    assert row.text.split("\n") == prose
    assert judge_lines(documents(prose[-1])).first().kept


def test_repeated_words_match_a_plain_count(documents):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(40)]
    for text, row in zip(texts, judge_lines(documents(*texts)).orderBy("doc_id").collect()):
        words = text.split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert row.n_repeat_words == len(again)


def test_cleaned_documents_keep_their_columns(documents):
    docs = documents(f"{PROSE}\n{MENU}", "", None)
    (row,) = clean_documents(docs).collect()
    assert row.text == PROSE and row.n_chars == len(PROSE) and row.row == 7
    assert clean_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text",
    [
        "नदी आज सुबह फिर बढ़ गई।\nगाँव में कोई हैरान नहीं था।\nबारिश तीन दिन से हो रही है।\nस्कूल बंद हैं।",
        "هل ارتفع النهر هذا الصباح؟\nمن رأى الجسر القديم اليوم؟\nمتى تفتح المدرسة أبوابها؟",
        "200 g flour\n2 large eggs\n1 pinch of salt\n- butter for the tin\n\u2022 a little sugar",
    ],
)
def test_clean_texts_of_other_scripts_and_lists_stay(documents, text):
    (row,) = judge_lines(documents(text)).collect()
    assert row.kept and row.text == text


def test_a_very_long_text_is_judged_as_a_whole(documents):
    good = "\n".join(f"Line {i} ends {7 * i} words after {13 * i} began." for i in range(40_000))
    (row,) = clean_documents(documents(good + "\nHome")).collect()
    assert row.text == good


def test_main_text_leaves_page_furniture_out():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='site-sidebar'><p>Most read today</p></div>"
        f"<article><h1>Flood &amp; rain</h1><p>{PROSE}<br>It&#39;s  wet.<p>{PROSE}</p><form>Sign up</form></article>"
        "<section id=comments><p>First!</p></section><footer>Imprint</footer></body></html>"
    )
    assert main_text(page) == f"Flood & rain\n{PROSE} It's wet.\n{PROSE}"
    plain = page.replace("article>", "div>")
    assert main_text(plain).endswith(f"{PROSE} It's wet.\n{PROSE}") and "Most read" not in main_text(plain)
    assert main_text("just <b>te</b>xt") == "just text"
    assert main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("start", ["<body>", "<p>", "<div><p>", ""])
def test_main_text_of_pages_that_leave_the_head_open(start):
    assert main_text(f"<html><head><meta charset=utf-8><title>T</title>{start}{PROSE}") == PROSE


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "no-sidebar"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_inside_wrappers_named_like_furniture(name, tag):
    text = f"<{tag}><p>{PROSE}</p><p>{PROSE}</p></{tag}>"
    page = f"<body><div class='{name}'>{text}<div class=sidebar><p>Most read</p></div></div><footer>Imprint</footer>"
    assert main_text(page) == f"{PROSE}\n{PROSE}"
    assert main_text(f"<body><form id=page>{text}</form>") == f"{PROSE}\n{PROSE}"


@pytest.mark.parametrize("body", ["<article><h1>Flood</h1><p>{}</p></article>", "<div><h1>Flood</h1><p>{}</p></div>"])
@pytest.mark.parametrize(
    "extra",
    [
        "<article class='comment-body'><p>{}</p><p>{}</p></article>",
        "<section id=comments><article class=comment><p>{}</p></article><p>{}</p></section>",
        "<div class='related posts'><article><h3>Storm</h3><p>{}</p></article></div>",
        "<div class=cookie-notice><p>{}</p><p>{}</p><p>{}</p><p>{}</p><p>{}</p></div>",
    ],
)
def test_main_text_leaves_extras_out_whatever_they_hold(body, extra):
    extra = extra.replace("{}", PROSE)
    for page in (body.format(PROSE) + extra, extra + body.format(PROSE)):
        assert main_text(f"<html class=comments-open><body class=has-cookie-notice>{page}") == f"Flood\n{PROSE}"


def test_main_text_leaves_a_long_sidebar_out():
    page = f"<body><article><p>{PROSE}</p></article><div class=sidebar>{f'<p>{PROSE}</p>' * 9}</div>"
    assert main_text(page) == PROSE
    assert main_text(f"<body><div class=sidebar><p>{PROSE}</p></div>") == PROSE


def test_main_text_of_deeply_nested_pages_takes_little_time():
    start = time.process_time()
    assert main_text("<div>" * 20_000 + "deep" + "</section>" * 20_000) == "deep"
    assert time.process_time() - start < 1


def test_main_text_covers_all_parts_of_an_article():
    one, two = f"<article><h2>One</h2>{f'<p>{PROSE}' * 4}</article>", f"<article><h2>Two</h2>{f'<p>{PROSE}' * 2}</article>"
    more = "<ul>" + "<li><a href=/>More news</a>" * 9 + "</ul>"
    want = ["One", *[PROSE] * 4, "Two", *[PROSE] * 2]
    assert main_text(f"<body><p>Sale!<main><h1>Flood</h1>Day two.{one}{more}{two}</main>").split("\n") == ["Flood", "Day two.", *want]
    mixed = f"<section>{more * 3}<p>{PROSE}</section>"
    assert main_text(f"<body><main>{one}{mixed}</main>").split("\n") == ["One", *[PROSE] * 5]
    assert main_text(f"<body><p>Sale!<div>{one}</div><div>{two}</div>").split("\n") == want


def test_main_text_keeps_an_introduction_without_an_element():
    menu = "<a href=/>Home</a> <a href=/news>News</a> <a href=/cars>Cars</a>"
    page = f"<body>{menu}<h1>Flood</h1>{PROSE} <i>Read on.</i><div>{f'<p>{PROSE}' * 5}</div><div>{menu}</div>"
    assert main_text(page).split("\n") == ["Flood", f"{PROSE} Read on.", *[PROSE] * 5]


def test_pages_without_html_have_an_empty_text(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", ""), (None, "u", "<p>a b")], "page_id long, url string, html string")
    assert [tuple(r) for r in extract(pages).collect()] == [(1, None, "", 0), (1, "u", "", 0), (None, "u", "a b", 3)]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_segmentations_match_trying_all(model_file):
    lattice = PieceLattice(model_file)
    pieces = lattice.vocabulary[0]

    def every(text):
        if not text:
            return [0.0]
        heads = [(text[:i], text[i:]) for i in range(1, len(text) + 1) if text[:i] in pieces]
        return [pieces[head][1] + rest for head, tail in heads for rest in every(tail)]

    for word in (" the", " thinking", " of it", " stable."):
        best = sorted(every(word.replace(" ", "\u2581")), reverse=True)[:4]
        assert [s for s, _ in lattice.search(word)] == pytest.approx(best, rel=1e-13)
        assert lattice.encode(word[1:])[1] == pytest.approx(best, rel=1e-13)


def test_best_segmentation_is_nearly_always_the_vocabularys_own(spark, model_file):
    own = SentencePieceProcessor(model_file=model_file)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    lattice = PieceLattice(model_file)
    words = [w for r in docs.where("text IS NOT NULL").collect() for w in r.text.split()]
    same = sum(lattice.encode(w)[0].tolist() == own.encode(w) for w in words)
    assert same >= 0.998 * len(words) > 0


def test_no_text_gives_no_segmentation_and_equal_scores_keep_one_order(documents, model_file):
    assert encode_documents(documents("a").limit(0), model_file).count() == 0
    first, second = encode_documents(documents("llll \u6f22\u5b57", "llll \u6f22\u5b57"), model_file).drop("doc_id").collect()
    assert first == second


def test_encoding_restores_every_text(documents, model_file):
    texts = [PROSE, "", None, " two  spaces \n\n", "a\u2581b", "\u6f22\u5b57 \U0001f600 \x00\t", "x" * 3000]
    rows = encode_documents(documents(*texts), model_file).collect()
    assert all(r.restored for r in rows)
    assert [r.n_pieces for r in rows][1:3] == [0, 0] and all(r.scores == sorted(r.scores, reverse=True) for r in rows)


def test_every_segmentation_can_be_rebuilt(documents, model_file):
    lattice = PieceLattice(model_file)
    value = {i: score for i, score in lattice.vocabulary[0].values()}
    for row in encode_documents(documents(PROSE, "thinking", "", f"{PROSE} {PROSE}"), model_file).collect():
        ways = [segmentation(row.ids, changes) for changes in row.changes]
        assert ways[0] == row.ids and len(ways) == len(row.scores) == len(set(map(tuple, ways)))
        assert len({lattice.decode(way) for way in ways}) == 1
        assert [sum(value[i] for i in way) for way in ways] == pytest.approx(row.scores)


def test_quality_model_tells_held_out_documents_apart(spark, documents):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9)))
    text = lambda good: " ".join(word() if good else word().upper() + "!!" for _ in range(draw.randrange(20, 80))) + "."
    labels = [(i, i % 2, 0) for i in range(400)]
    docs = documents(*[text(good) for _, good, _ in labels], (None, None, "a"))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = score_documents(docs, known).collect()
    assert len(rows) == 401 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 40 and all(r.predicted == r.doc_id % 2 for r in tested)
    none = score_documents(docs, known.limit(0)).select("score").distinct().collect()
    assert [r.score for r in none] == [0.5]
    for most in (100, 1000):
        good = good_documents(docs.where("doc_id IS NOT NULL"), docs, known, most)
        assert good.columns == docs.columns
        assert {r.doc_id for r in good.collect()} == set(range(1, 400, 2))
