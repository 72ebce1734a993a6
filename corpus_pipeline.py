"""Prepare a folder's documents for language-model training, one stored stage after another.

Toxic documents go first, then near duplicates and documents that hold
benchmark passages; what remains is packed into training sequences. Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.decontaminate import contamination
from churnlens.llm.packing import pack
from churnlens.llm.queries import tokenizer_file
from churnlens.llm.simhash import fingerprint, near_groups
from churnlens.llm.toxicity import fit_severity, severity
from churnlens.session import store_table
from churnlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the severity model, fitted on the labelled ones among them, does not call toxic."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    found = docs.select(F.struct("*").alias("row"), severity(F.col("text"), model).alias("found"))
    return found.where(~F.col("found.toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at two bits or fewer."""
    rows = docs.select("doc_id", F.struct("*").alias("row"), fingerprint(F.col("text")).alias("fingerprint"))
    return near_groups(rows).where("stays").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no ten consecutive words of a benchmark item occur."""
    rows = docs.select("text", F.struct("*").alias("row"))
    found = contamination(rows, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("found.hit_words") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens, one row for each piece."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), name)
    return docs
