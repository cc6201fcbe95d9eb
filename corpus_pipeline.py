"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and is written as Parquet
before the next one reads it; all but the last return documents with their
original columns.

    run(spark, tables_dir)   # reads documents and labels, returns the packed pieces
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import host_rules, jobs, lsh_forest, packing, passage_model, replication
from keelson.session import materialize

#: Documents that the classifier scores lower go.
LOWEST_QUALITY = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the surface rules, or the rules and their host's record, reject."""
    judged = host_rules.judge(materialize(host_rules.measure(docs), "measured"))
    return judged.filter("kept").select("record.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labels, takes for bad."""
    scored = passage_model.score(docs, jobs.quality_model(spark, tables_dir))
    return scored.filter(f"score >= {LOWEST_QUALITY}").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return lsh_forest.near_duplicates(docs).filter("first").select("record.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources weigh more, and shuffle them."""
    return replication.replicate(docs, replication.repetition_rates(docs)).select("record.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_json())
    return packing.pack(pieces).select("item.*", "sequence_id", "offset")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
