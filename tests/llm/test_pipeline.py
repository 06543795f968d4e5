"""The corpus pipeline over small made-up tables."""

import corpus_pipeline


def test_stages_drop_hide_and_mix(spark, tmp):
    good = [f"{' '.join(f'w{i}x{j}' for j in range(60))} end." for i in range(80)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(good)]
    item = "this benchmark question is long enough to be a window of words"
    rows += [(100, good[3], "en", "a", 1), (101, f"{good[70]} {item}", "en", "b", 1), (102, "SHOUT!! " * 50, "en", "a", 1),
             (103, good[71][::-1] + " jo.doe@example.com", None, None, 1)]
    rows += [(200 + i, f"LOUD{i}!! " * 40, "en", "a", 1) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100), 0) for r in rows if r[0] < 100 or r[0] >= 200], "doc_id long, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tmp)
        assert out.columns[:5] == docs.columns
        out.write.parquet(f"{tmp}/{name}")
        docs = spark.read.parquet(f"{tmp}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not {i for i in kept["quality"] if i == 102 or i >= 200} and kept["quality"] >= set(range(80))
    assert 100 not in kept["near_duplicates"] and kept["near_duplicates"] >= set(range(80))
    assert 101 not in kept["decontamination"] and kept["decontamination"] >= set(range(80))
    assert kept["personal_data"] == kept["decontamination"] >= kept["mixing"]
    assert spark.read.parquet(f"{tmp}/personal_data").where("text like '%jo.doe@%'").count() == 0
    assert corpus_pipeline.run(spark, tmp).count() == docs.count()
