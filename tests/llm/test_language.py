from pyspark.sql import functions as F

from playlog.llm.language import has_language, held_out, identify, train
from tests.llm.made import ODD_TEXTS, frame


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("out", held_out())
    found = identify(docs, train(docs.where("not out"))).join(docs, "doc_id").where("out and lang is not null and lang_pred != 'und'")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_odd_texts_and_labels(spark):
    labelled = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("no label", None), ("", "fr")] * 3
    model = train(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    rows = [*enumerate(ODD_TEXTS + ["the dog", "die katze und", "12 34 !!", "½ ² ① Ⅳ"]), (None, "the dog"), (2, "the dog")]
    found = identify(frame(spark, rows), model).collect()
    assert len(found) == len(rows)
    want = {i: "und" for i, t in rows if not any(c.isalpha() for c in t or "")}
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {i for i in want}
    assert {r["lang_pred"] for r in found if r["doc_id"] in (None, len(ODD_TEXTS))} == {"en"}
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = has_language(frame(spark, rows), model)
    assert kept.count() == len(rows) - len(want) and kept.columns == ["doc_id", "text", "_maybe", "n"]


def test_without_labels_everything_is_undetermined(spark):
    model = train(spark.createDataFrame([], "text string, lang string"))
    found = identify(frame(spark, [(1, "some text"), (2, None)]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}
    assert identify(frame(spark, []), model).count() == 0
