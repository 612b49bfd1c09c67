from postpulse.llm.quality_classifier import document_quality, score_quality


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = (document_quality(spark, base).where("held_out")
            .join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").toPandas())
    good, bad = (rows[rows.quality == k].score.to_numpy() for k in (1, 0))
    ranked = ((good[:, None] > bad) + 0.5 * (good[:, None] == bad)).mean()
    kept, dropped = (good >= 0.3).mean(), (bad < 0.3).mean()
    print("area under curve", ranked, "good kept", kept, "bad dropped", dropped)
    assert ranked > 0.95 and kept > 0.97 and dropped > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 9), (1, "", 9), (None, "some text here", 9), (4, "word " * 50_000, 9)],
        "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (4, 1), (None, 0)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5] * 4
    both = spark.createDataFrame([(i % 7, i % 2) for i in range(40)], "doc_id long, quality int")
    assert score_quality(docs, both).count() == 4
    assert score_quality(docs.limit(0), both).count() == 0
