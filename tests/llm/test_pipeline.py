import corpus_pipeline


def test_every_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*docs.columns, "rate"]
    rows = after.collect()
    assert 0.5 * len(before) < len(rows) < len(before)
    assert all(r.rate > 0 and len(r.text) <= len(before[r.doc_id]) and r.n_chars == len(r.text) for r in rows)
