"""The operators of this package applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.alignment import add_support, align
from churnlens.llm.decontaminate import contamination
from churnlens.llm.hard_negatives import mine
from churnlens.llm.language_model import score_texts
from churnlens.llm.licenses import license_scan
from churnlens.llm.neighbours import nearest
from churnlens.llm.packing import pack
from churnlens.llm.page_text import main_text, train_block_tree
from churnlens.llm.shingle_join import similar_texts
from churnlens.llm.simhash import fingerprint, near_groups
from churnlens.llm.toxicity import fit_severity, severity
from churnlens.llm.warc import page_index, page_records, write_archive
from churnlens.session import scratch_path
from churnlens.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states, with the places of the settled phrases."""
    found = read_table(spark, tables, "documents").select("doc_id", license_scan(F.col("text")).alias("found"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "found.n_words", F.size("found.phrase_starts").cast("long").alias("n_base"),
        F.array_min("found.phrase_starts").alias("first_word"), F.array_max("found.phrase_starts").alias("last_word"),
        joined(F.col("found.phrase_labels")).alias("base_labels"),
        joined(F.concat("found.phrase_labels", "found.spans.label")).alias("labels"), "found.score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens, with a checksum of each piece's token ids."""
    packed = pack(read_table(spark, tables, "documents").select("doc_id", "text"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and from which items."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = contamination(documents, read_table(spark, tables, "benchmark")).select("doc_id", "found")
    hits = F.size("found.hit_words").cast("long")
    return found.select(
        "doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    documents = read_table(spark, tables, "documents")
    grouped = near_groups(documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's expected severity of toxic language, from a model fitted on the labelled ones."""
    documents = read_table(spark, tables, "documents")
    model = fit_severity(documents, read_table(spark, tables, "labels"))
    return documents.select("doc_id", severity(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    text = main_text(F.col("html"), train_block_tree(spark))
    found = read_table(spark, tables, "pages").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every web page to a new archive and report what the archive holds for each."""
    folder = scratch_path(spark, "page-archive")
    write_archive(page_records(read_table(spark, tables, "pages")), folder)
    return page_index(spark, folder)


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probabilities of all documents, learnt from those that are not held out (about six in seven)."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how common its links are in the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligned = align(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = add_support(aligned, lambda rows: rows.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Near vectors of other labels for every fiftieth vector; every seventh label is shifted, as noise to mine against."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables, "embeddings").select("vec_id", F.col("embedding").alias("vector"), label.alias("label"))
    return mine(vectors, vectors.where("vec_id % 50 = 0"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The smallest id of each document's group of texts that share at least 80 percent of their five-word shingles."""
    return similar_texts(read_table(spark, tables, "documents"))
