import pytest
from pyspark.sql import functions as F

from regresskit.llm.mixture import capped_targets, min_cost_flow, mix_sources


def test_targets_are_capped_and_reshared():
    assert capped_targets(80, [10, 30, 40], [5, 2, 1]) == pytest.approx([30, 100 / 3, 50 / 3])
    assert capped_targets(0, [0, 0], [5, 2]) == [0, 0]


def test_flow_uses_shared_documents_where_they_save_repetition():
    # Source 0 owns little; the shared pattern must serve it, though source 1 could use it as well.
    flow = min_cost_flow([10, 20, 100], [[0], [0, 1], [1]], [30, 100])
    assert flow == [10, 20, 100]
    assert min_cost_flow([10], [[0]], [25]) == [25]
    assert min_cost_flow([10], [[0]], [99]) == [30]


def test_mix_meets_targets(make_docs):
    texts = [(i, "w " * (i % 17), ["a", "b", "é", None][min(i % 7, 3)]) for i in range(400)] + [(400, None, "a"), (3, "w w w", None)]
    rows = mix_sources(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    total = sum(r.size for r in rows)
    assert sum({tuple(r.sources): r.target for r in rows}.values()) == pytest.approx(total)
    for source in {tuple(r.sources) for r in rows}:
        own = [r for r in rows if tuple(r.sources) == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(make_docs(texts).repartition(3)).collect()))


def test_overlapping_sources(make_docs):
    docs = make_docs([(i, "w " * 10, "a") for i in range(60)])
    both = F.when(F.col("doc_id") < 20, F.array(F.lit("a"), F.lit("b"))).when(
        F.col("doc_id") < 30, F.array(F.lit("a"))).otherwise(F.array(F.lit("b")))
    rows = mix_sources(docs, sources=both, weights=(1, 1)).collect()
    assert sum(r.taken for r in rows) == 600
    assert all(r.taken == 10 for r in rows)


def test_empty_table(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    assert mix_sources(make_docs([None, ""])).select("taken").distinct().collect() == [(0,)]
