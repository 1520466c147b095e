import random
import re
from collections import Counter

from regresskit.llm.spelling import group_spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    lower = [w.encode().lower().decode() for w in runs if len(w) >= 6]
    n = {w: k for w, k in Counter(lower).items() if k >= 5}
    rows = {}
    for w in n:
        others = [v for v in n if near(v, w)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= 5 * n[w] else None
        rows[w] = [w, form, None, n[w], len(others), n[form] if form else None]
    for w, row in rows.items():
        row[2] = w
        while rows[row[2]][1]:
            row[2] = rows[row[2]][1]
    return sorted(map(tuple, rows.values()))


def test_words_equal_brute_force(make_docs):
    rng = random.Random(2)
    words = ["aabbaa", "aabbaab", "letter", "Ünïcode", "mississippi", "zzzzzz", "short", "x" * 300]
    texts = []
    for _ in range(260):
        w = rng.choice(words)
        for _ in range(rng.choice((0, 0, 0, 1, 1, 2))):
            at = rng.randrange(len(w))
            w = rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice("abÀ") + w[at:], w[:at] + rng.choice("abé") + w[at + 1 :]])
        texts.append(f"({w}) {w.upper() if rng.random() < 0.3 else w}," * rng.choice((1, 3, 20)))
    texts += ["letter " * 4000, "lettér " * 700, "lettéa " * 100, "lettéab " * 10, None, "", "12 ab", "letter" + "$" + "letter"]
    got = group_spellings(make_docs(texts).repartition(3)).collect()
    want = expected(texts)
    assert len(want) > 60 and any(r[1] and r[2] != r[1] for r in want)
    assert sorted(tuple(r) for r in got) == want


def test_empty_table(make_docs):
    assert group_spellings(make_docs([])).count() == 0
    assert group_spellings(make_docs([None, "nothing twice"])).count() == 0
