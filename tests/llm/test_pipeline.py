import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm.storage import read_documents, stored


def test_stages_on_stored_documents(spark, sf_dir):
    docs, columns = read_documents(spark, sf_dir), None
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = columns or docs.dtypes
        docs = stored(stage(spark, docs, sf_dir), "stage")
        assert docs.dtypes == columns, name
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good, single, cut, mixed = kept.values()
    assert single < good and cut <= single and mixed == cut
    assert len(single) > 400
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    clean = [d for d, q in labels.items() if q == 1]
    assert sum(d in good for d in clean) > 0.97 * len(clean)
    packed = corpus_pipeline.pack_sequences(spark, docs, sf_dir)
    pieces = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert sum(r.n == 1024 for r in pieces) > 0.8 * len(pieces) and all(r.n & (r.n - 1) == 0 for r in pieces)
    piece = packed.first()
    assert zlib.crc32(piece.ids) == piece.ids_crc32


def test_odd_documents(spark, data_root):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(
        [(None, "no id", None, None, 5), (1, None, None, None, None), (1, "x y z", "en", "s", 5)],
        "doc_id long, text string, lang string, source string, n_chars long")
    folder = spark.sparkContext.getCheckpointDir() + "/odd-documents"
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    for table in (docs, docs.limit(0)):
        table.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        rows = corpus_pipeline.run(spark, folder).collect()
        assert bool(rows) == (table is docs)


def test_copies_lie_in_different_passes(spark):
    docs = spark.range(1100).selectExpr(
        "id doc_id", "concat('text ', id) text", "'en' lang", "if(id < 1000, 'large', 'small') source", "8L n_chars")
    ids = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    first, second = ids[:1100], ids[1100:]
    assert sorted(first) == list(range(1100)) and first != sorted(first)
    assert len(second) > 50 and len(set(second)) == len(second) and set(second) <= set(range(1000, 1100))
