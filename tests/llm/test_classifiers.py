"""Held-out accuracy of the trained scores, on corpora made up for the test."""

import random
import zlib

import pytest

from regresskit.llm import quality, toxicity

PLAIN = "the river ran past old stone houses and people walked home slowly while it rained".split()
RUDE = ["blockheaded", "nincompoop", "dunderhead"]


def held_out(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


def corpus(n, spoil):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words, label = rng.choices(PLAIN, k=rng.randrange(8, 60)), rng.random() < 0.4
        rows.append((i, " ".join(spoil(words, rng) if label else words), int(label)))
    return rows


@pytest.fixture()
def score(spark, make_docs):
    def run(kind, rows, extra=()):
        docs = make_docs([(i, t, "s") for i, t, _ in rows] + list(extra))
        labels = spark.createDataFrame([(i, y, y) for i, _, y in rows] + [(None, 1, 0), (-5, None, None)],
                                       "doc_id long, quality int, toxic int")
        if kind == "quality":
            return quality.score_quality(docs, labels).collect()
        return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()

    return run


ODD = [(None, "a b", "s"), (7001, None, None), (7002, "", "s"), (7003, "x" * 400_000, "s"), (7003, "x y " * 300_000, "s")]


def check(got, rows, threshold):
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in got)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].held_out == held_out(i) for i, _, _ in rows)
    unseen = [(by_id[i].predicted, y) for i, _, y in rows if held_out(i)]
    assert sum(p == y for p, y in unseen) / len(unseen) > 0.95


def test_quality(score):
    rows = corpus(600, lambda words, rng: [w.upper() + "!!" for w in words])
    check(score("quality", rows, ODD), rows, 0.5)


def test_quality_keeps_class_shares_when_both_classes_are_sampled(score, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 200)
    rng = random.Random(5)
    rows = [(i, t, int(rng.random() < 0.85)) for i, t, _ in corpus(2700, lambda words, rng: words)]
    got = score("quality", rows)
    assert abs(sum(r.score for r in got) / len(got) - 0.85) < 0.1


def test_toxicity_finds_unseen_misspellings(score):
    def insult(words, rng):
        return [*words, rng.choice(RUDE)]

    rows = corpus(900, insult)
    unseen = [(9000 + i, "people walked home slowly " + w, "s") for i, w in enumerate(["nincompoops", "dunderheadd", "blockheadedd"])]
    got = score("toxic", rows, ODD + unseen)
    assert [r.predicted for r in got if (r.doc_id or 0) >= 9000] == [1, 1, 1]
    check([r for r in got if (r.doc_id or 0) < 9000], rows, 0.7)


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_without_labels_or_rows(score, kind):
    assert score(kind, []) == []
    assert {r.score > 0.4 for r in score(kind, [], ODD)} == {True}


def test_scores_do_not_depend_on_storage(spark, make_docs, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 60)
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 60)
    rows = corpus(300, lambda words, rng: [*words, rng.choice(RUDE).upper() + "!"])
    twice = [(i, t + " again", "s") for i, t, _ in rows[:100]]
    docs = make_docs([(i, t, "s") for i, t, _ in rows] + twice).withColumnRenamed("_id", "_LABELLED")
    labels = spark.createDataFrame([(i, y, y) for i, _, y in rows] + [(3, 0, 0), (3, 1, 1)], "doc_id long, quality int, toxic int")
    scores, kept = [], []
    for stored in (docs.coalesce(1), docs.repartition(5, "text")):
        model = toxicity.fit_toxicity(stored, labels.repartition(3))
        scores.append(sorted((r.doc_id, r.score) for r in toxicity.score_toxicity(docs, model).collect()))
        kept.append(sorted((r.doc_id, r.text) for r in quality.drop_poor(stored, labels).collect()))
    assert scores[0] == scores[1]
    assert kept[0] == kept[1] and 0 < len(kept[0]) < docs.count()
