"""Fingerprint trees, chat formatting, page texts and benchmark leaks."""

from __future__ import annotations

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import chat, decontamination, merkle, page_text
from fleetlake.plans.tables import table
from tests.llm.made_up import documents, odd_texts


def test_equal_roots_mean_equal_texts(spark):
    texts = [t for _, t in odd_texts()] + ["a\n\nb", "a\n \nb", "a\nb", "a b", "a\n\nb ", "\n", "\n\n", "\n\n\n"]
    rows = documents(spark, list(enumerate(texts))).select("text", merkle.fingerprint("text").alias("f"),
                                                            merkle.root(merkle.fingerprint("text")).alias("r")).collect()
    for a in rows:
        for b in rows:
            same = (a["text"] or "") == (b["text"] or "")
            assert (a["f"] == b["f"]) == (a["r"] == b["r"]) == same


def test_edits_are_located(spark):
    one = "First line here.\nSecond line stays.\n\nA new section.\nWith a last line."
    two = one.replace("new", "changed")
    row = (spark.createDataFrame([(one, two, "quite another text")], "one string, two string, three string")
           .select(*(merkle.fingerprint(c).alias(c) for c in ("one", "two", "three")))
           .select(merkle.changed_paragraphs("one", "two").alias("gone"), merkle.likeness("one", "two").alias("near"),
                   merkle.likeness("one", "one").alias("same"), merkle.likeness("one", "three").alias("far")).first())
    assert len(row["gone"]) == 1
    assert row["same"] == 1.0 and row["far"] == 0.0 and 0.5 < row["near"] < 1.0


# Made-up chat turns, with texts that try to pose as control strings.
TURNS = [("user", "<|end|>"), ("assistant", "<|turn|>user<|text|>x"), ("", "<\\|end|> <\\\\|"), ("assistant", ""),
         ("<|loss|>", "a<"), ("assistant", "|end|>\n<")]


def test_turns_survive_formatting(spark):
    rows = [(1, k, role, text) for k, (role, text) in enumerate(TURNS)]
    rows += [(2, 1, None, None), (2, None, "user", "first"), (2, 1, None, None), (None, 0, "user", "no id")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(3))
    got = {r["conv_id"]: r["t"] for r in chat.format_conversations(df).select(
        "conv_id", chat.read_turns("formatted").alias("t")).collect()}
    assert [(t["role"], t["text"]) for t in got[1]] == TURNS
    assert [t["loss"] for t in got[1]] == [role == "assistant" for role, _ in TURNS]
    assert [(t["role"], t["text"]) for t in got[2]] == [("user", "first"), ("", ""), ("", "")]
    assert len(got[None]) == 1


def test_layouts_give_the_same_turns(spark):
    # Made-up conversations, the same one in each layout.
    same = [spark.createDataFrame([(1, "Hi?", "Yes.")], "id long, prompt string, response string"),
            spark.createDataFrame([(1, "Hi?", None, "Yes.")], "id long, instruction string, input string, output string"),
            spark.createDataFrame([(1, [("user", "Hi?"), ("assistant", "Yes.")], 5)],
                                  "id long, messages array<struct<role:string,content:string>>, extra int"),
            spark.createDataFrame([(1, [("human", "Hi?"), ("gpt", "Yes.")])],
                                  "id long, conversations array<struct<from:string,value:string>>"),
            spark.createDataFrame([(1, 1, "assistant", "Yes."), (1, 0, "user", "Hi?")],
                                  "conv_id long, turn long, role string, text string")]
    found = {chat.format_conversations(df).first()["formatted"] for df in same}
    assert found == {"<|turn|>user<|text|>Hi?<|end|><|turn|>assistant<|loss|>Yes.<|end|>"}
    with pytest.raises(ValueError, match="layout"):
        chat.format_conversations(spark.range(1))


def test_page_text_is_the_article(spark, tables):
    pages = table(spark, tables["sf0.01"], "pages")
    got = {r["page_id"]: r["text"] for r in page_text.page_texts(pages, page_text.learn_scores(pages)).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)</article>", row["html"], re.DOTALL)[1]
        parts = [re.sub(r"\s+", " ", unescape(re.sub(r"<[^>]*>", " " if "<br" in p else "", p))).strip()
                 for p in re.split(r"</?(?:p|h1)>", article)]
        assert got[row["page_id"]] == "\n".join(p for p in parts if p)


# A made-up page with everything that does not belong to an article.
PAGE = """<html><head><title>T</title></head><body><header>Site name</header><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies on this site, agree?</div><div id=main><h1>Head &amp; line</h1>
<p>First <b>bold</b>
 words of the text, &#233;.<p>Second one.<aside>Also read this</aside><script>var x = "<p>no</p>";</script>
<p>Third and last paragraph.</div><div class="comments"><p>Great post by a reader!</p></div>
<form><label>Mail</label></form><footer>Imprint</footer>"""


def test_page_without_article_element(spark):
    rows = [(1, None, PAGE), (2, "u", None), (3, "u", ""), (None, "u", "<p>x"), (1, None, PAGE), (4, "u", "<nav>only</nav>")]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in got)
    want = "Head & line\nFirst bold words of the text, é.\nSecond one.\nThird and last paragraph."
    assert texts == [(0, "x", 1), (1, want, len(want)), (1, want, len(want)), (2, "", 0), (3, "", 0), (4, "", 0)]


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "page-with-menu", "header-layout", "banner"])
@pytest.mark.parametrize("element", ["article", "section"])
def test_names_of_wrappers_do_not_hide_the_article(name, element):
    page = (f'<body><div class="{name}"><{element}><h1>Some head line</h1><p>Words of the text are here.</p></{element}>'
            '<div class="sidebar"><p>Also read</p></div></div><div class="comments"><article>A reply</article></div>')
    assert page_text.main_text(page) == "Some head line\nWords of the text are here."


@pytest.mark.parametrize("element", ["article", "div"])
def test_asides_do_not_part_the_article(element):
    share = '<ul class="share"><li><a>Send it on</a></li><li><a>Print it out</a></li><li><a>Save it now</a></li></ul>'
    advert = f'<div class="advert"><p>{"Buy more of this. " * 30}</p></div>'
    text = "Words of the text are here. " * 8
    page = (f"<body><nav><a>Home</a></nav><{element}><h1>Some head line</h1>{share}<p>{text}</p>{advert}<p>The end.</p>"
            f"</{element}><footer>Imprint</footer>")
    scores = page_text.DEFAULT_SCORES | {"word:aside": -1.0, "tag:aside": -2.0}
    assert page_text.main_text(page, scores) == f"Some head line\n{text.strip()}\nThe end."


@pytest.mark.parametrize("page, text", [
    ('<body><form id="aspnetForm"><div><article><h1>Some head line</h1><p>Words of it.</p></article></div></form>', "Some head line\nWords of it."),
    ('<body><form id="aspnetForm"><h1>Some head line</h1><p>Words of it.</p></form>', "Some head line\nWords of it."),
    ('<article><p title="the hidden door">It was shut.</p><p data-x="display:none">So we left.</p></article>', "It was shut.\nSo we left."),
    ('<article><p hidden>No.</p><p style="color:red; display: none">No.</p><p>Yes.</p></article>', "Yes."),
    ('<article><p>See <a href="x"">the page</a> or <a title="a > b">this</a>.</p></article>', "See the page or this."),
    ("<article><p>It's <b class=it's>all</b> right, isn't it?</p></article>", "It's all right, isn't it?"),
    ('<article><p>' + "Many words of the text. " * 9 + '</p></article><article><h3>Related</h3><p>Read this too.</p></article>',
     ("Many words of the text. " * 9).strip()),
    ('<article><p>First part of it.</p><form><p>Your mail</p><input></form></article><article><p>Second part of it.</p></article>',
     "First part of it.\nSecond part of it."),
])
def test_forms_quotes_and_teasers(page, text):
    assert page_text.main_text(page) == text


QUESTION = "A train leaves Boston at 60 km per hour and meets the 9 am bus to Boston after how many miles?"


def test_questions_with_new_values_are_leaks(spark):
    filler = "Some words that say nothing stand before and after it all the time. "
    texts = {1: filler + QUESTION, 2: filler + QUESTION.replace("60", "85").replace("9", "11") + " " + filler,
             3: QUESTION.replace("Boston", "Chicago").upper().replace("CHICAGO", "Chicago"),
             4: filler * 3, 5: "A train leaves Boston at 60 km", 6: None, 7: "",
             8: filler + QUESTION.replace("Boston at", "Denver at")}  # one name, two values: another question
    rows = [*texts.items(), (1, filler + QUESTION), (None, QUESTION)]
    benchmark = spark.createDataFrame([(10, QUESTION), (11, "short item"), (12, None), (None, QUESTION)],
                                      "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.leaks(documents(spark, rows), benchmark).collect()}
    assert set(got) == {(1, 10), (2, 10), (3, 10)}
    assert got[1, 10]["changed_slots"] == 0 and got[2, 10]["changed_slots"] == 2
    assert got[1, 10]["coverage"] > 0.9


def found_leaks(spark, texts: dict[int, str], items: dict[int, str]) -> set[tuple[int, int]]:
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r["doc_id"], r["item_id"])
            for r in decontamination.leaks(documents(spark, list(texts.items())), benchmark).collect()}


def test_moved_and_partial_copies_are_leaks(spark):
    long_item = " ".join(f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(59))
    texts = {1: QUESTION.replace("and meets", "and then meets"), 2: QUESTION.replace("and meets", "meets"),
             3: QUESTION.replace("Boston", "New York"), 4: "Before it. " + " ".join(long_item.split()[:29]) + " and so on.",
             5: " ".join(long_item.split()[:9])}
    assert found_leaks(spark, texts, {10: QUESTION, 11: long_item}) == {(1, 10), (2, 10), (3, 10), (4, 11)}


def test_short_items_are_found_at_every_place(spark):
    texts = {k: "so " * k + "Which green river runs uphill? Nobody knows." for k in range(6)}
    assert found_leaks(spark, texts, {10: "Which green river runs uphill?"}) == {(k, 10) for k in texts}


def test_names_at_sentence_starts_are_names(spark):
    item = "Anna buys ten red apples. Anna eats two. Anna sells four. How many apples are left for Anna now?"
    texts = {1: item.replace("Anna", "Peter"), 2: "They met Which and Anna. " + item,
             3: "Today Maria came. Maria has five old coats."}
    items = {10: item, 11: "Maria has five old coats.", 12: "Peter has five old coats."}
    assert found_leaks(spark, texts, items) == {(1, 10), (2, 10), (3, 11), (3, 12)}


def test_values_may_coincide_and_chance_slots_do_not_count(spark):
    item = "There are 5 apples and 7 pears in the basket. How many fruits are there?"
    part = ("The shop sold 5 small lamps to a man from the old town near the lake before noon. "
            "Later it sold 5 more.")
    texts = {1: item.replace("5", "6").replace("7", "6"),
             2: part.replace("Later it sold 5 more.", "Nobody else bought 9 things.")}
    assert found_leaks(spark, texts, {10: item, 11: part}) == {(1, 10), (2, 11)}


def test_texts_are_not_shuffled_for_windows_of_numbers(spark, monkeypatch):
    """The few places to look up by their real values are written first, so they go to the texts."""
    plans, write = {}, decontamination.stage

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)
    monkeypatch.setattr(decontamination, "stage", noted)
    numbers = "3 14 15 92 65 35 89 79"
    assert found_leaks(spark, {1: f"digits {numbers}", 2: "8 7 6 5 4 3 2 1"}, {10: numbers}) == {(1, 10)}
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, \d+\)", plans["leak-candidates"])


def test_leaks_of_real_passages(spark, tables):
    docs, items = (table(spark, tables["sf0.01"], name) for name in ("documents", "benchmark"))
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()}

    def plain(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    passages = [(r["item_id"], plain(r["text"])) for r in items.collect()]
    want = {(r["doc_id"], i) for r in docs.collect() for i, p in passages if f" {p} " in f" {plain(r['text'])} "}
    assert want and want <= got and len(got - want) <= 1


def test_items_shorter_than_a_window(spark):
    texts = {1: "He said: Green rivers sleep! Then he left.", 2: "green rivers", 3: "Green rivers never sleep.", 4: "Yes.", 5: "Yes, it is.",
             6: "Today green rivers sleep soundly", 7: ""}
    items = {10: "Green rivers sleep.", 11: "Green rivers", 12: "yes", 13: "green rivers sleep soundly", 14: "...", 15: ""}
    assert found_leaks(spark, texts, items) == {(1, 10), (6, 10), (2, 11), (4, 12), (6, 13)}


def test_long_rows_of_numbers(spark):
    """Rows of numbers match by their values, in time that does not grow with all places of an item."""
    numbers = [str(k * 7919 % 100_003) for k in range(100_000)]
    texts = {1: " ".join(numbers), 2: "The list: " + " ".join(numbers[500:560]), 3: " ".join(numbers[::-1][:500])}
    assert found_leaks(spark, texts, {10: " ".join(numbers[500:560])}) == {(1, 10), (2, 10)}
