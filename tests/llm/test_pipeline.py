import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    """Invented documents, one group for each stage."""
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    long, item = " ".join(words[:100]), " ".join(words[200:230])
    rows = [
        (0, long, "en"), (1, long.upper(), "en"), (2, long.replace("wca", "changed"), "en"), (3, f"before {item} after", "en"),
        (4, "12 34", "en"), (5, None, None), (6, "a clean text of its own", "en"), (7, " ".join(words[100:200]), None),
    ]
    docs = spark.createDataFrame([(i, t, g, "s", len(t or "")) for i, t, g in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in left.collect()} == {r["doc_id"] for r in found} == {1, 6, 7}
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in found)
