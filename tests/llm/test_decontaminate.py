import random

import pytest

from regresskit.llm import decontaminate
from regresskit.llm.decontaminate import drop_leaks, find_leaks, short_items

VOCABULARY = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("n", "r", "st", "ve", "x", "zo", "th", "ing")]


@pytest.fixture()
def items(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(VOCABULARY, k=k)) for k in (40, 12, 25, 5, 33, 18, 60, 20, 30)] + ["95", None, "", "ban"]
    return texts, spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_finds_every_leak_and_nothing_else(items, make_docs, monkeypatch):
    texts, benchmark = items
    rng = random.Random(5)
    noise = lambda k: " ".join(rng.choices(VOCABULARY, k=k))
    docs = [noise(300) for _ in range(30)] + [None, "", "95 ban", texts[1], texts[1]]
    for item in range(9):
        docs.append(f"{noise(rng.randrange(200))} {texts[item].upper().replace(' ', ', ')}! {noise(rng.randrange(200))}")
    docs.append(" ".join(texts[0].split()[:20]))  # half an item is no leak
    docs.append(noise(3000) + " " + texts[4] + " " + noise(500))
    expected = {(33, 1), (34, 1), (45, 4)} | {(35 + i, i) for i in range(9)}
    for held, index_items in ((decontaminate.HELD, decontaminate.INDEX_ITEMS), (100, 4)):
        monkeypatch.setattr(decontaminate, "HELD", held)
        monkeypatch.setattr(decontaminate, "INDEX_ITEMS", index_items)
        got = find_leaks(make_docs(docs), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in got} == expected
        assert len(got) == len(expected)
    clean = drop_leaks(make_docs(docs), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in expected}


def test_question_and_answer_columns(spark, make_docs):
    qa = spark.createDataFrame([(1, "why did the red fox cross this road", "because it wanted some more food")], "item_id long, q string, a string")
    docs = make_docs(["Why did the red fox cross this road? Because it wanted some more food.", "why did the red fox cross this road"])
    assert [r.doc_id for r in find_leaks(docs, qa, "q", "a").collect()] == [0]


def test_empty_tables(items, make_docs):
    _, benchmark = items
    assert find_leaks(make_docs([]), benchmark).count() == 0
    assert find_leaks(make_docs(["a"]), benchmark.limit(0)).count() == 0
    assert drop_leaks(make_docs(["a", None]), benchmark.limit(0)).count() == 2


def test_short_items_and_scripts_without_spaces(spark, make_docs):
    texts = ["天空为什么是蓝色的因为散射", "Vienna, 1805: Fidelio", "blue whale", "whale", "", None]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = make_docs([
        "老师问：天空为什么是蓝色的？因为散射。很好", "天空今天是蓝色的", "in vienna 1805 fidelio was heard", "1805 in vienna, fidelio",
        "A blue whale!", "blue as a whale", "天空 blue whale",
    ])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(0, 0), (2, 1), (4, 2), (6, 2)}
    assert sorted(tuple(r) for r in short_items(benchmark).collect()) == [(3, 1), (4, 0), (5, 0)]
