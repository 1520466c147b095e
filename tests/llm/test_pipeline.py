import random

import corpus_pipeline

VOCABULARY = [a + b for a in ("ba", "do", "ki", "lu", "me", "so") for b in ("n", "r", "st", "ve", "x", "zo", "th", "ing")]


def test_stages_take_effect_and_keep_clean_documents(spark, make_docs, tmp_path):
    rng = random.Random(8)
    prose = lambda k: " ".join(rng.choices(VOCABULARY, k=k))
    item = prose(30)
    good = [prose(rng.randrange(40, 120)) for _ in range(200)]
    bad = [prose(60).upper().replace(" ", "!!! ") for _ in range(100)]
    near = [t + " " + prose(1) for t in good[:20]]
    texts = good + bad + good[:50] + near + [prose(40) + " " + item + " " + prose(9), "", None, "short one"]
    docs = make_docs(texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in mix.collect()}
    assert set(range(200)) <= left
    assert left <= set(range(200)) | {371, 372, 373}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.limit(0), str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == 0
