"""Runnable jobs over the tables of a folder: ``f(spark, folder)`` reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.boilerplate import drop_boilerplate_lines
from basketlens.llm.language_id import identify_languages
from basketlens.llm.license_scan import license_report
from basketlens.llm.merkle_manifest import folded, merkle_manifest, proof_digest, row_digest
from basketlens.llm.near_duplicates import near_duplicate_groups
from basketlens.llm.nearest_vectors import nearest_vectors
from basketlens.llm.packing import pack_documents
from basketlens.llm.quality_classifier import score_quality
from basketlens.llm.quality_rules import quality_verdicts
from basketlens.llm.runtime import shared_folder
from basketlens.llm.source_mix import mix_sources
from basketlens.llm.token_alignment import alignment_report
from basketlens.llm.token_files import read_token_files, write_token_files
from basketlens.llm.web_archive import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that over a tenth of their source's documents repeat."""
    return drop_boilerplate_lines(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, Jaccard similarity of 0.9 or more."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, similarity=90)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by the weights 5, 2, 1 takes, up to three epochs."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for each document; every fifth document is held out of learning."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out)).withColumn("held_out", held_out)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the base rules and the learned rules keep it."""
    return quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ["doc_id"]).drop(
        "n_lines", "n_upper", "n_digits", "n_marks"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; every third document is held out of learning."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    docs = _table(spark, folder, "documents")
    return identify_languages(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all vectors for every vector whose id is divisible by 50."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads them back: type, size and digest of each record."""
    archives = shared_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    found = read_archives(spark, archives)
    page = lambda urn: F.expr(f"try_cast(substring_index({urn}, ':', -1) as long)")
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's leaf, subroot and proof in a Merkle tree, and whether the proof still holds.

    To show that changes are found, the text of every fifth document (by a checksum of its id) is lower-cased before its proof is checked.
    """
    docs = _table(spark, folder, "documents")
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.expr("crc32(cast(doc_id as string)) % 5 = 0"), row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), altered]))
    found = merkle_manifest(docs, keep={"changed": changed}).withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to files and reads them back: place, number and checksum of each document's ids."""
    files = shared_folder(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), files)
    return read_token_files(spark, files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its links are."""
    return alignment_report(_table(spark, folder, "documents"))
