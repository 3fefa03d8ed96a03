"""The corpus operators applied to the ``documents`` and ``pages`` tables of a folder.

Every job takes (spark, source_dir), works on whole tables and whole texts, and
returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    source_divergence,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies by Order MinHash: class_id and whether the document stays."""
    return near_dedup.find_near_copies(_table(spark, source_dir, "documents"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(_table(spark, source_dir, "pages"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    return toxicity.score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block or allow for the address of every web page."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal texts: which document stays and how many there are."""
    return exact_dedup.find_exact_copies(_table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of the basic kinds' spans."""
    found = secret_scan.scan_secrets(_table(spark, source_dir, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(basic), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fifth."""
    return quality_model.score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(
        _table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), with_ids=False
    )
    return packed.drop("ids")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    encoded = bpe.encode_and_decode(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return source_divergence.compare_sources(_table(spark, source_dir, "documents"))
