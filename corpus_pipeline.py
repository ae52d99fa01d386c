"""Cleans the documents table and packs it into training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.llm import packing, repeated_passages, similar_texts, toxicity
from seedbed.llm.encoders import tokenizer_file
from seedbed.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learnt from the labels table, doesn't reject."""
    classifier = toxicity.train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, classifier).filter(~toxicity.toxic()).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest doc_id."""
    others = materialize(similar_texts.similar_texts(docs).filter("doc_id != component_id").select("doc_id"), "similar")
    return docs.join(small(others), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold; texts that repeat nothing stay as they are."""
    kept = repeated_passages.remove_repeated_passages(docs.withColumn("whole", F.col("text")))
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("whole"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All remaining documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_texts", keep_one_of_similar),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
