import os

from tokenizers import Tokenizer

from regresskit.llm.token_counts import count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizers_library(make_docs):
    texts = [
        "Hello world, it's 2024!", "", None, " ", "a" * 1000, "aaa aaaa aaaaa", "naïve 你好 🙂🙂", "x\n\n\n  y \t z",
        "<|endoftext|>a<|endoftext|><|endoftext|>", "ab" * 5000 + " " * 300, "the the then there", "é" * 501,
    ] + ["many words of text " * 60_000]
    library = Tokenizer.from_file(FILE)
    got = {r.doc_id: r for r in count_tokens(make_docs(texts), FILE).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 512)


def test_empty_table_and_repeated_rows(make_docs):
    assert count_tokens(make_docs([]), FILE).count() == 0
    rows = [(None, "a b", "s"), (1, "a", None), (1, "a", None)]
    assert sorted(r.n_tokens for r in count_tokens(make_docs(rows), FILE).collect()) == [1, 1, 2]
