"""The corpus jobs: each reads the tables of a folder, runs one operator on all rows and returns its figures.

Every job takes (spark, tables_dir); the folder holds documents, labels and
pages as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    collocations,
    cross_entropy,
    host_rules,
    license_scan,
    lsh_forest,
    packing,
    passage_model,
    repeated_passages,
    replication,
    sharding,
    style_tree,
    syncmers,
    token_alignment,
)
from keelson.llm.text import utf8_bytes
from keelson.session import materialize


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read from a folder (default: TOKENIZER_DIR) and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's definition as text."""
    return tokenizer_file(name, folder).decode("utf-8")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random order of all documents, dealt to 16 shards of equal row counts."""
    docs = table(spark, tables_dir, "documents")
    text = F.col("record.text")
    return sharding.shuffled_shards(docs, shards=16).select(
        "record.doc_id",
        (utf8_bytes(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface measures of every document and the verdict of the document and host rules."""
    docs = table(spark, tables_dir, "documents")
    measured = host_rules.measure(docs)
    # Neither the verdict nor its figures need the texts.
    light = measured.select(F.struct("record.doc_id", "record.source").alias("record"), "measured")
    judged = host_rules.judge(materialize(light, "measured"))
    return judged.select("record.doc_id", "measured.*", "base_failed", "kept", "host_rate")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to; its smallest id is kept."""
    grouped = lsh_forest.near_duplicates(table(spark, tables_dir, "documents"))
    kept = F.col("record.doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select("record.doc_id", "n_shingles", "component_id", kept.alias("kept"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_json(), capacity=4096, end_id=1)
    return packing.pack(pieces, capacity=4096).select("item.*", "sequence_id", "offset")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with an edited tail, and how alike they and neighbours are."""
    followed = syncmers.with_next(table(spark, tables_dir, "documents"))
    edited = followed.withColumn("edited", syncmers.edit_tail(F.col("text"), F.col("next_text")))
    edited = edited.withColumn("edited_fingerprint", syncmers.fingerprint(F.col("edited")))
    own = F.col("fingerprint")
    return edited.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.printed(own).alias("fingerprint"),
        syncmers.printed(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        syncmers.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        syncmers.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of the corpus with small sources lifted, as shuffled copies of whole documents."""
    docs = table(spark, tables_dir, "documents")
    rates = replication.repetition_rates(docs, temperature=0.7, epochs=1.0)
    return replication.replicate(docs, rates).select("record.doc_id", "record.source", "record.text", "copy")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, from phrases and from statement templates."""
    found = license_scan.scan(table(spark, tables_dir, "documents"))
    places = F.col("phrases.word")

    def printed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        printed(F.col("phrases.label")).alias("base_labels"),
        printed(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    extracted = style_tree.extract(table(spark, tables_dir, "pages"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def held_out(doc_id):
    """The fourth of all documents, by a checksum of the id, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> passage_model.PassageModel:
    """The quality classifier, fitted to labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return passage_model.fit(docs, labels.filter(~held_out(F.col("doc_id"))))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document as a trained classifier sees it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = passage_model.score(docs, quality_model(spark, tables_dir))
    return scored.select(
        "record.doc_id",
        held_out(F.col("record.doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def compare_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document resembles those labelled good than the corpus at large."""
    labels = table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    # Joined by broadcast, the texts need not move.
    labels = cross_entropy.sized(materialize(labels, "target-ids"))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return cross_entropy.loss_difference(docs.join(labels, "doc_id", "left"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a byte-level and a piece tokenizer cut every document alike, and how common its links are in the corpus."""
    ranks, pieces = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align(table(spark, tables_dir, "documents"), ranks, pieces)
    return aligned.select(
        "doc_id", "n_a", "n_b",
        F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that stand elsewhere too."""
    found = repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["to"] - part["from"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together best."""
    return collocations.collocations(table(spark, tables_dir, "documents"), least=30, top=2000)
