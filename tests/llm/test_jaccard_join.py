import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from regresskit.llm import jaccard_join
from regresskit.llm.jaccard_join import drop_similar, similar_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = [shingles(t) for _, t, _ in rows]
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 85 * len(sets[i] | sets[j]):
            root = [root[i] if r == root[j] else r for r in root]
    least = {r: min(row[0] for row, x in zip(rows, root, strict=True) if x == r) for r in set(root)}
    return sorted((row[0], len(s), least[r]) for row, s, r in zip(rows, sets, root, strict=True))


def corpus(seed):
    rng = random.Random(seed)
    noise = lambda k: [f"w{rng.randrange(4000)}" for _ in range(k)]
    passage, texts = noise(60), []
    for size in (30, 60, 200):
        base = noise(size)
        for _ in range(40):  # near copies, with more and more edits
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = rng.choice(noise(1))
            texts.append(" ".join(copy))
    texts += [" ".join(noise(10) + passage + noise(rng.randrange(12))) for _ in range(60)]
    texts += [" ".join(noise(50)) for _ in range(30)]
    odd = [None, "", " \n", "a b", "A  b\t", "a b c d", "a b c d e", "x " * 5000, "é É", "é é", texts[0], texts[0].upper()]
    rows = [(i, t, "s") for i, t in enumerate(texts + odd)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("small_blocks", [False, True])
def test_groups_equal_brute_force(make_docs, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(jaccard_join, "BLOCK", 8)
        monkeypatch.setattr(jaccard_join, "PART_FREQUENT", 3)
        monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 2_000)
        monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 900)
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 700)
    rows = corpus(small_blocks)
    docs = make_docs(rows).repartition(5)
    got = expected(rows)
    assert sorted(tuple(r) for r in similar_groups(docs).collect()) == got
    if small_blocks:
        assert sorted(r.doc_id for r in drop_similar(docs).collect()) == [i for i, _, c in got if i == c]


def test_empty_table_and_null_ids(make_docs):
    assert similar_groups(make_docs([])).count() == 0
    got = similar_groups(make_docs([(None, "a b c d", "s"), (3, "a b c d", "s"), (3, "a b c d", "s"), (None, "q", "s")]))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == ["(3, 1, 3)", "(3, 1, 3)", "(None, 1, 3)", "(None, 1, None)"]


def test_only_near_copies_go_where_ids_repeat(make_docs):
    base, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    near = base + " end"
    rows = [(1, base, "a"), (2, near, "a"), (2, other, "a"), (None, near + " x", "a"), (None, "one of its own", "a"), (None, None, "a"), (4, "", "a")]
    docs = make_docs(rows).withColumn("_gone_id", F.lit(1)).withColumn("_GONE_TEXT", F.lit("t")).repartition(3)
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    stay = [(1, base), (2, other), (None, "one of its own"), (None, None), (4, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, stay))


def test_large_groups_are_searched_in_small_parts(spark, make_docs, monkeypatch):
    """Most copies of one text link to a central one; the search among the others keeps to its limit."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)]
    for i in range(300):
        copy = list(base)
        for j in range(1 if i % 10 else 3):
            copy[rng.randrange(100)] = f"v{i}-{j}"
        texts.append(" ".join(copy))
    docs = make_docs(texts)
    sets = jaccard_join.shared_shingles(docs.select(F.col("text").alias("_text")), 4, 85, 4)
    groups, known = jaccard_join.search_groups(sets, 85)
    assert known.count() >= 250
    sizes = [r["count"] for r in groups.groupBy("group").count().collect()]
    assert max(sizes, default=0) <= 80  # two blocks, unevenly filled
    assert sum(sizes) < 300 * 16 / 2  # every block against each would send each set to all 16
    got = sorted(tuple(r) for r in similar_groups(docs).collect())
    assert got == expected([(i, t, "s") for i, t in enumerate(texts)])
