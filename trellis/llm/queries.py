"""The corpus operators applied to the tables of a data folder, `(spark, folder) -> DataFrame`.

Each query runs its operator over a whole table and returns one row per document or piece
with checksums in place of long texts, so that results can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.decontamination import find_benchmark_passages
from trellis.llm.labels import held_out, labelled_texts
from trellis.llm.language import fit_languages, identify_languages
from trellis.llm.licences import find_licences
from trellis.llm.line_dedup import drop_repeated_lines
from trellis.llm.packing import pack_documents
from trellis.llm.personal_data import KINDS, find_personal_data
from trellis.llm.quality import QualityModel, fit_quality, score_quality
from trellis.llm.quality_rules import apply_quality_rules
from trellis.llm.resampling import resample_documents
from trellis.llm.sharding import shard_rows
from trellis.llm.simhash import near_duplicates
from trellis.llm.toxicity import fit_toxicity, score_toxicity
from trellis.sources.tables import read_table

SHARDS = 24
# The quality model has a few thousand weights and learns from at most so many documents.
QUALITY_SAMPLE = 8_000


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from all labelled documents but a held-out quarter."""
    docs, out = read_table(spark, folder, "documents"), held_out(4, 2)
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~out)
    return score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels))).select(
        "doc_id", out.alias("held_out"), "score", "predicted")


def quality_model(spark: SparkSession, folder: str, sample: int = QUALITY_SAMPLE) -> QualityModel:
    """The quality model learned from `sample` labelled documents outside a held-out third."""
    labels = (read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
              .filter(~held_out(3, 1) & F.col("label").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return fit_quality(labelled_texts(read_table(spark, folder, "documents"), labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    return score_quality(read_table(spark, folder, "documents"), quality_model(spark, folder)).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document under one global shuffle, with its size and text checksum."""
    text = F.coalesce("text", F.lit(""))
    return shard_rows(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier documents, and a checksum of what stays."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a checksum of the items' ids."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, all spans, and a checksum of the patterns' spans."""
    def listed(kind, spans):
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    found = find_personal_data(read_table(spark, folder, "documents"))
    phones = F.array_sort(F.concat(
        F.transform("base.phone", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), "added"))
    first = [listed(kind, F.col(f"base.{kind}")) for kind in KINDS]
    return found.select(
        "doc_id", *[F.size(f"base.{kind}").cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(F.concat(*first), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*first[:-1], listed("phone", phones)), ",").alias("spans"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document, with their places and how exactly they are worded."""
    return find_licences(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("licences").cast("bigint").alias("n_notices"), "licences")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of a tenth towards the benchmark's wording."""
    return resample_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from all documents but a held-out quarter."""
    docs, out = read_table(spark, folder, "documents"), held_out(4, 2)
    return identify_languages(docs, fit_languages(docs.filter(~out))).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")
