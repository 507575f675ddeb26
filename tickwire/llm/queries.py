"""Each operator over whole stored tables, with its production settings.

Every function takes the session and a folder of tables named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.llm.decontaminate import find_leaks
from tickwire.llm.fill_in_middle import fill_in_middle, restored
from tickwire.llm.line_dedup import find_repeated_lines, without_lines
from tickwire.llm.near_dedup import group_near_copies
from tickwire.llm.packing import pack_documents
from tickwire.llm.passage_dedup import remove_repeated_passages
from tickwire.llm.personal_data import BASE_KINDS, described_personal, find_personal_data
from tickwire.llm.quality_classifier import score_quality
from tickwire.llm.quality_rules import judge_documents
from tickwire.llm.secret_scan import BASE_RULES, FORMAT_RULES, described_secrets, find_secrets
from tickwire.llm.url_filter import UrlRule, judge_urls
from tickwire.llm.warc import read_archives, write_archives
from tickwire.plans.inputs import read
from tickwire.session import run_folder

# Sites whose pages are taken or left whatever their layout; the longest that fits decides.
SITE_RULES = (UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"),
              UrlRule("example.org/en/1", "block"), UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document shares with benchmark items, and with which."""
    leak = F.col("leak")
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).select(
        "doc_id", leak["n_words"].alias("n_words"), leak["n_hit"].alias("n_hit"),
        F.size(leak["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", leak["items"]), 256).alias("items_sha256"),
        (leak["n_hit"] > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take, judged by their URLs."""
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "page_rule")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    return pack_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives and read back."""
    path = run_folder(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri", "problem")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether its own rules and its host's record keep it."""
    return judge_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "host_rate")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and places."""
    found = F.col("secrets")
    base = [rule.kind for rule in BASE_RULES]
    return find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(F.size(found[kind]).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(described_secrets(found, base), 256).alias("base_sha256"),
        described_secrets(found, [*base, *(rule.kind for rule in FORMAT_RULES)]).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that would give it away."""
    found = F.col("personal")
    return find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(F.size(found[kind]).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(described_personal(found, list(BASE_KINDS)), 256).alias("base_sha256"),
        described_personal(found).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones, and how many those are."""
    found = find_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("repeated").cast("long").alias("n_repeated"),
                        without_lines(F.col("text"), F.col("repeated")).alias("text"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return group_near_copies(read(spark, tables_dir, "documents").select("doc_id", "text"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document; toxic ones count as bad."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.when(
        F.col("quality").isNotNull(), (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return score_quality(read(spark, tables_dir, "documents"), labels).select(
        "doc_id", "text_score", "page_score", "score", "kept")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as an example with its middle moved to the end, or as it was; checksums of
    the example and of the text put back from it."""
    found = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    example = F.col("example")
    return found.select("doc_id", example["n"].alias("n"), example["form"].alias("form"),
                        example["prefix_chars"].alias("prefix_chars"), example["middle_chars"].alias("middle_chars"),
                        F.sha2(example["output"], 256).alias("output_sha256"),
                        F.sha2(restored(example["output"], example["form"]), 256).alias("restored_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    found = F.col("passages")
    return remove_repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(found[c].alias(c) for c in ("n_bytes", "n_removed", "n_spans")), F.sha2(found["kept"], 256).alias("kept_sha256"))
