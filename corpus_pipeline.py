"""Turns raw documents into packed training sequences.

The stages run in order.  Each gets the Parquet table that the one before it
wrote, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.idfilter import drop_ids
from hardwood.llm.lines import drop_shared_lines
from hardwood.llm.mixing import mixed_texts
from hardwood.llm.neardup import near_duplicates
from hardwood.llm.packing import pack_texts
from hardwood.llm.quality import judge_quality
from hardwood.session import fresh_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that are more likely faulty than good."""
    faulty = judge_quality(docs).where("p_good < 0.5").select("doc_id")
    return drop_ids(docs, faulty, "doc_id")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that three or more documents share from all of them but one."""
    kept = drop_shared_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return drop_ids(docs, copies, "doc_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes words from each source by its weight; documents come repeatedly, whole or in part."""
    return mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the mix and packs it into sequences of 1024 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = fresh_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
