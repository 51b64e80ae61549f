"""Ready-made corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.llm import quality
from gustlake.llm.decontamination import find_passages
from gustlake.llm.earlier_matches import without_earlier_matches
from gustlake.llm.infill import fill_in_middle, restore_documents
from gustlake.llm.licenses import find_notices
from gustlake.llm.near_duplicates import near_duplicates
from gustlake.llm.packing import pack
from gustlake.llm.pseudonyms import pseudonym_key, with_pseudonyms
from gustlake.llm.repeated_passages import without_repeated_passages
from gustlake.llm.resampling import resample
from gustlake.llm.shared_lines import without_shared_lines
from gustlake.llm.staging import staged
from gustlake.llm.urls import judge_urls
from gustlake.llm.warc import page_id, read_archives, write_archives
from gustlake.session import scratch_path

#: Sites whose pages are known to be wanted or not; the longest rule that fits a URL decides.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, posterior quality and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = staged(docs.select("doc_id", quality.measurements(F.col("text")).alias("m")))
    m = F.col("m")
    model = quality.fit(measured.select(quality.votes_of(m).alias("votes")))
    return measured.select(
        "doc_id",
        *(F.col(f"m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality.base_failed(m).alias("base_failed"),
        quality.is_kept(model, m).alias("kept"),
        model.posterior(quality.rules(m)).alias("quality"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and how many values that were.

    The key comes from the setting gustlake.pseudonyms.key; without one, a public key stands in, which
    links equal values but hides them from nobody who knows this library.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = docs.select("doc_id", with_pseudonyms(pseudonym_key(spark), F.col("text")).alias("changed"))
    return changed.select("doc_id", "changed.text", "changed.n_replaced")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and say how each page was stored."""
    archives = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives, with_payload=False).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule if any."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), SITE_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold the notice of which license."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere too, and a checksum of the rest."""
    kept = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def earlier_matches_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document an earlier one has too, and a checksum of the rest."""
    kept = without_earlier_matches(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, and checksums of the result and of the text rebuilt from it."""
    rearranged = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return restore_documents(rearranged).drop("text")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document's words resemble the benchmark's, and which tenth of the documents is drawn by that."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many others have them, and a checksum of the rest."""
    kept = without_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
