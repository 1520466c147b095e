import hashlib
import re

import pytest

from regresskit.llm import exact_dedup

TEXTS = ["a b", "a \n b", None, "", " ", "a b ", "ä b", "x " * 30_000, "x\t" * 30_000, "a b", "q"]


def expected(rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    return {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


@pytest.mark.parametrize("spread", [False, True])
def test_labels_match_grouping(make_docs, monkeypatch, spread):
    if spread:  # copies of every text are dealt over several runs
        monkeypatch.setattr(exact_dedup, "COMMON_COPIES", 1)
        monkeypatch.setattr(exact_dedup, "RUN_ROWS", 1)
    rows = [(90 - i, t, "s") for i, t in enumerate(TEXTS * 3)]
    got = exact_dedup.label_copies(make_docs(rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)
    kept = exact_dedup.drop_copies(make_docs(rows))
    assert kept.columns == make_docs(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in expected(rows).items() if r[2])


def test_null_and_repeated_ids_keep_one_row(make_docs):
    rows = [(None, "a", "s"), (None, "a", "s"), (5, "b", "s"), (5, "b", "s"), (None, "b", "s")]
    got = exact_dedup.label_copies(make_docs(rows)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 2, False), (0, 2, True), (5, 3, False), (5, 3, False), (5, 3, True)
    ]
    assert exact_dedup.drop_copies(make_docs(rows)).count() == 2


def test_empty_table(make_docs):
    assert exact_dedup.label_copies(make_docs([])).count() == 0
    assert exact_dedup.drop_copies(make_docs([])).count() == 0
