import hashlib
import random
from collections import Counter

import pytest

from regresskit.llm import repeats
from regresskit.llm.repeats import SPAN, remove_repeats, repeated_windows


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + SPAN] for r in raw for i in range(len(r) - SPAN + 1))
    out = []
    for i, r in enumerate(raw):
        gone = bytearray(len(r))
        for k in range(len(r) - SPAN + 1):
            if seen[r[k : k + SPAN]] > 1:
                gone[k : k + SPAN] = b"\1" * SPAN
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        out.append((i, len(r), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""),
                    hashlib.sha256(kept).hexdigest()))
    return out


def corpus(seed):
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [noise(rng.randrange(150, 500)) for _ in range(6)]
    texts = [noise(rng.randrange(400)) + rng.choice(passages)[rng.randrange(60) :] + noise(rng.randrange(300)) for _ in range(60)]
    return texts + texts[:5] + [None, "", "a" * 700, "ab" * 300, passages[0] + noise(9) + passages[0], noise(SPAN - 1), noise(3000)]


@pytest.mark.parametrize("piece", [repeats.PIECE, 130])
def test_equals_brute_force(make_docs, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    texts = corpus(piece)
    assert sorted(tuple(r) for r in remove_repeats(make_docs(texts).repartition(4)).collect()) == expected(texts)


def test_merged_shards_find_repeated_windows(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 900)
    texts = [t.encode() for t in corpus(3) if t]
    seen = Counter(t[i : i + SPAN] for t in texts for i in range(len(t) - SPAN + 1))
    got = repeated_windows(texts)
    assert [g.tolist() for g in got] == [[seen[t[i : i + SPAN]] > 1 for i in range(len(t) - SPAN + 1)] for t in texts]


def test_common_lines_do_not_outgrow_an_index(make_docs, monkeypatch):
    limit, whole = 6000, repeats.repeated_windows

    def bounded(texts):
        assert sum(map(len, texts)) <= 2 * limit
        return whole(texts)

    monkeypatch.setattr(repeats, "INDEX_BYTES", limit)
    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    lines = [noise(50), noise(120), noise(165)]
    texts = [noise(rng.randrange(150, 250)) + line + noise(rng.randrange(150, 250)) for line in lines for _ in range(70)]
    texts += [t[60:] + noise(40) for t in texts[::9]] + [noise(30) + "-" * n + noise(30) for n in range(190, 260)]
    assert sorted(tuple(r) for r in remove_repeats(make_docs(texts)).collect()) == expected(texts)


def test_empty_table(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
