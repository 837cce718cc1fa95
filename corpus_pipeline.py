"""From raw documents to token ids: clean, classify, de-duplicate, mix, encode.

Every stage takes all documents that the one before it kept, with all their
columns, and returns those it keeps; the last returns encoded documents.
``run`` writes each stage's result to the shared folder and reads it again, so
a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.line_cleaning import clean_documents
from keepsake.llm.mixing import mixed_documents
from keepsake.llm.piece_lattice import MODEL_FILE, encode_documents
from keepsake.llm.quality_model import good_documents
from keepsake.llm.simhash import near_duplicates
from keepsake.llm.tables import read, stored


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the rules or lose too much text."""
    return clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that score as good. The model learns from all labelled documents, the rejected ones too."""
    return good_documents(docs, read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: one with the smallest id, or any if none has an id."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows, shingle_words=4, max_bits=4, id_col="__row")
    found = found.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = found.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in the mix's order."""
    return mixed_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the mixed documents into the ids of a SentencePiece vocabulary."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("simhash near-dedup", simhash_dedup),
    ("source mix", source_mix),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
