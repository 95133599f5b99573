"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_stages(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, tiny_dir).collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] * 0.98 <= counts[1] <= counts[0] and counts[2] < counts[1]
    assert counts[3] < counts[2] and counts[3] <= counts[4]
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    assert len(rows) == counts[4]
    assert sorted(r.start for r in rows)[-1] + max(rows, key=lambda r: r.start).n_tokens == sum(r.n_tokens for r in rows)
