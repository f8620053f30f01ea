"""The whole corpus pipeline over a small table. All texts are made up for the test."""

import random

import corpus_pipeline


def test_every_stage_removes_what_it_is_for(spark, tmp_path):
    random.seed(12)
    words = [a + b for a in ("lan", "mer", "tor", "vel", "sid", "pon") for b in ("da", "ki", "mu", "res", "tal", "wen", "zo")]

    def prose(n=60):
        return " ".join(random.choices(words, k=n))

    item = "the seventh lantern on the quiet harbour wall burns only when the northern fleet returns at dawn"
    original = prose(200)
    texts = {i: prose() for i in range(300)}
    texts |= {i: prose(20) + " you stupid idiot " + prose(20) for i in range(300, 400)}  # toxic
    texts |= {400: original, 401: original.replace(" ", "  "), 402: original + " end", 403: prose(20) + " " + item + " " + prose(20), 404: None}
    rows = [(i, t, "row", 1, True, "own") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, signs int, leaks boolean, __row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
        kept[name] = {r.doc_id for r in table.collect()}
    clean = set(range(300))
    assert kept["toxicity"] == clean | {400, 401, 402, 403, 404}
    assert kept["exact_dedup"] == clean | {401, 402, 403, 404}  # the copy with the most characters stays
    assert kept["near_duplicates"] == clean | {401, 403, 404}
    assert kept["decontamination"] == clean | {401, 404}

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.select("doc_id").distinct().collect()} >= clean | {401}
    assert result.filter("not round_trip").count() == 0
