"""From raw documents to packed training sequences, in stages that each write their result.

``run(spark, data_dir)`` drops toxic documents, keeps one document of each group
of similar ones, hides personal data and packs what is left into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import personal, queries, similarity, toxicity
from flowmetrics.llm.storage import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that a model trained on the folder's labels finds toxic."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, data_dir))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of similar ones."""
    copies = similarity.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with personal data in their texts replaced by the name of its kind."""
    hidden = personal.redacted(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the tokens of ``docs`` lie in training sequences."""
    return queries.pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
