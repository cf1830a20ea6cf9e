"""Turn a table of raw documents into token ids for training.

Stages run in order, each on all that the one before it kept: quality rules,
a quality model, removal of near duplicates, mixing of sources, tokenizing.
Every stage's result is a Parquet table in the shared work folder, so a lost
executor costs no more than the stage that was running.

A document's columns pass through unchanged, whatever their names.  Missing
texts count as empty and fail the quality rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from hoopflow.llm import mixing, near_duplicates, quality_model, quality_rules, tokenizer
from hoopflow.llm.text import read_table
from hoopflow.session import checkpointed, new_workspace


def _where_scored(docs: DataFrame, score: Callable[[DataFrame], DataFrame], passes: str) -> DataFrame:
    """Documents whose score passes.  Their other columns travel as one, so no score can replace them."""
    packed = docs.select("doc_id", "text", "lang", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    passed = score(packed).where(passes)
    return passed.select(*["text" if c == "text" else F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look unlike their language."""
    return _where_scored(docs, lambda d: quality_rules.judge(d, ["text", "document"]), "kept")


def pass_quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the quality labels scores low.

    It learns from the whole table of documents: few bad examples got this far.
    """
    labels, examples = read_table(spark, sf_dir, "labels"), read_table(spark, sf_dir, "documents")
    return _where_scored(docs, lambda d: quality_model.score_quality(d, labels, ["text", "document"], examples=examples),
                         f"quality_score >= {quality_model.THRESHOLD}")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies.

    Rows that repeat an id count as one document, of which the row with the
    smallest text stays; rows without an id stay.  Ids alone decide, so that
    texts are read once more and never sorted.
    """
    classes = near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("_id"))
    rows = docs.groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    chosen = checkpointed(classes.join(rows, "_id"))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    kept = docs.join(chosen.where("_rows = 1"), docs["doc_id"] == F.col("_id"), "left_semi").unionByName(docs.where(docs["doc_id"].isNull()))
    repeated = chosen.where("_rows > 1")
    if not repeated.isEmpty():
        same = docs.join(repeated, docs["doc_id"] == F.col("_id")).groupBy("_id").agg(
            F.min_by(row, F.struct(docs["text"], F.to_json(row))).alias("_row"))
        kept = kept.unionByName(same.select("_row.*"))
    return kept


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words.

    Rows are told apart by a hash of all their columns, so rows without an id
    each get their own number of copies; equal rows are repeated as one.
    """
    row = F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns])
    mixed = mixing.mix_sources(docs.select(row.alias("doc_id"), docs["source"], docs["text"]))
    copies = checkpointed(mixed.groupBy(F.col("doc_id").alias("_hash")).agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
                               .where("_copies > 0"))
    columns = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row")
    taken = docs.join(copies.where("_rows = 1"), row == F.col("_hash")).select(columns, "_copies")
    repeated = copies.where("_rows > 1")
    if not repeated.isEmpty():
        equal = docs.join(repeated, row == F.col("_hash")).groupBy("_hash", "_copies").agg(F.any_value(columns).alias("_row"))
        taken = taken.unionByName(equal.select("_row", "_copies"))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select("_row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; ``restored`` says that decoding gives the text back."""
    return tokenizer.tokenize(docs)


STAGES = [("quality_rules", pass_quality_rules), ("quality_model", pass_quality_model),
          ("near_duplicates", drop_near_duplicates), ("source_mix", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
