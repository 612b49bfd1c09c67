"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.mixing import mix
from postpulse.llm.packing import pack
from postpulse.llm.quality_classifier import learn_quality, quality_score
from postpulse.llm.similar_documents import join_similar
from postpulse.llm.storage import read_documents, stored
from postpulse.llm.suffix_dedup import remove_repeated_bytes

QUALITY_CUTOFF = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A document without an id gets a negative one from its text, so that later stages can tell
    documents apart.
    """
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    score = quality_score(learn_quality(docs, labels))
    named = docs.withColumn("doc_id", F.coalesce("doc_id", -F.abs(F.xxhash64("text")) - 1))
    return named.where(score >= QUALITY_CUTOFF)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies."""
    stay = join_similar(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut strings of 100 bytes and more that an earlier document has; drop what is then empty."""
    kept = (remove_repeated_bytes(docs).where("n_removed > 0")
            .select("doc_id", F.expr("make_valid_utf8(cast(kept as string))").alias("left")))
    text = F.coalesce("left", "text")
    return (docs.join(kept, "doc_id", "left").where(F.col("left").isNull() | (F.trim("left") != ""))
            .withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources' shares are more even.

    Rows come pass by pass, each pass in its own permutation, so copies of a document lie far apart.
    """
    mixed = mix(docs, target_entropy=0.9, max_repetition=2.0)
    return mixed.orderBy("mix_pass", "mix_order").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024."""
    return pack(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_strings),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the stored result of the last."""
    docs = read_documents(spark, base_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), "documents")
    return STAGES[-1][1](spark, docs, base_dir)
