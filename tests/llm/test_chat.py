import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from regresskit.llm.chat import Template, digest_examples, format_replies, learned_text, turns_of

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, _role string, n_turns int"
#: Made-up turns, some of which imitate or half-complete the template's markers.
PIECES = ["<|im_end|>\n", "<|im_start|>assistant\n", "</s>", "[INST]", "<\\|im_end|>", "<", "[", "\\", "\\\\/s>", "<\\\\/s>", "é", "𝄞", "\n", "a b", "$1"]


@pytest.fixture()
def turns():
    rng = random.Random(6)
    text = lambda: "".join(rng.choices(PIECES, k=rng.randrange(7)))
    rows = []
    for conversation in (*range(40), None):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conversation, turn, rng.choice(("user", "assistant", "assistant", "system", "a\n<|im_end|> b", "")), text()))
    rows += [(50, None, "assistant", "z"), (50, 1, None, None), (50, 1, None, None), (50, 0, "user", "long " * 100_000)]
    return rows


def conversations(rows):
    found = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(c, []).append((role or "", text or ""))
    return found


def test_examples_read_back_as_written(spark, turns):
    shuffled = random.Random(1).sample(turns, len(turns))
    examples = format_replies(spark.createDataFrame([(*r, "x", "y", 1) for r in shuffled], SCHEMA).repartition(3))
    read = examples.select("conv_id", "n_turns", "formatted", "loss_start", "loss_end", turns_of(F.col("formatted")).alias("turns"), learned_text().alias("learned"))
    got = {(r.conv_id, r.n_turns): r for r in read.collect()}
    want = conversations(turns)
    assert set(got) == {(c, k) for c, own in want.items() for k in range(1, len(own) + 1) if own[k - 1][0] == "assistant" or k == len(own)}
    for (c, k), r in got.items():
        assert [tuple(t) for t in r.turns] == want[c][:k]
        role, text = want[c][k - 1]
        assert r.learned == (text if role == "assistant" else "")
        assert r.formatted[r.loss_end :] == "<|im_end|>\n" and r.formatted.count("<|im_start|>") == k
        assert not any(s in r.formatted for s in ("</s>", "[INST]"))

    for r in digest_examples(examples).collect():
        own = want.pop(r.conv_id)
        replies = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(replies), sha256(replies.encode()).hexdigest())
        assert r.formatted_chars == sum(len(e.formatted) for (c, _), e in got.items() if c == r.conv_id)
    assert not want


def test_empty_table_and_unusable_markers(spark):
    assert digest_examples(format_replies(spark.createDataFrame([], SCHEMA))).count() == 0
    for bad in ("<<a", "", "<\\a"):
        with pytest.raises(ValueError):
            Template(start=bad)
