import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from regresskit.llm.filter_audit import audit_filters


def failures(rows, at):
    i, text, _ = rows[at]
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    text = text or ""
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((t or "") == text and j < i for j, t, _ in rows),
    }


def expected(rows, labels):
    known = {d: (q, t) for d, q, t in labels}
    failed = [failures(rows, k) for k in range(len(rows))]
    out = []
    for part in {r[2] or "" for r in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        found = []
        for order in permutations("ABCDE"):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [k for k in left if failed[k][name]]
                left = [k for k in left if not failed[k][name]]
                every = sum(failed[k][name] for k in own)
                alone = sum(failed[k][name] and sum(failed[k].values()) == 1 for k in own)
                marks = [known.get(rows[k][0], (0, 0)) for k in gone]
                lost = sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)
                found.append([part, "".join(order), step, len(left), len(gone), every - len(gone), alone, *lost])
        for row in found:
            name = row[1][row[2] - 1]
            out.append((*row, sum(r[4] for r in found if r[1][r[2] - 1] == name)))
    return sorted(out)


def test_steps_equal_brute_force(spark):
    rng = random.Random(4)
    pick = lambda k, words: " ".join(rng.choice(words) for _ in range(k))
    many, few = [f"w{i}" for i in range(900)], ["a", "bb", "ccc"]
    texts = [None, "", "x", "x ", "A" * 10, " \n\t", "É|"]
    for _ in range(40):
        text = pick(rng.choice((50, 199, 200, 300)), rng.choice((many, few)))
        text += rng.choice(("", "", " #", " " + "Q" * rng.randrange(60)))
        texts += [text] * rng.choice((1, 1, 1, 4))
    rows = [(i, t, rng.choice(("en", "de", None))) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("part", F.lit("x")).withColumn("n", F.lit(1))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(docs.repartition(4), marks).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, labels)


def test_own_filters_and_odd_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id int, text string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (None, 1, 1)], "doc_id int, quality int, toxic int")
    rows = audit_filters(docs, labels, {"P": F.col("_text") == "b"}).orderBy("filter_order", "step").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("PQ", 1, 3, 1, 0, 1, 0, 0, 2), ("PQ", 2, 1, 2, 0, 2, 1, 1, 4), ("QP", 1, 2, 2, 0, 2, 1, 1, 4), ("QP", 2, 1, 1, 0, 1, 0, 0, 2)
    ]
    assert audit_filters(docs.limit(0), labels).count() == 0
