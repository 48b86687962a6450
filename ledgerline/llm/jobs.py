"""Jobs: each reads a table from a folder of Parquet tables, applies one operator to all of it and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    license_scan,
    mixing,
    near_copies,
    near_vectors,
    nearest_vectors,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    token_alignment,
    web_archive,
    whitening,
)
from ledgerline.session import prepare, run_dir
from ledgerline.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(folder, name))


def word_count(text: str = "text"):
    """The number of words between white space; 0 for a null text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, quality_rules.SPACE), "")), F.lit(0)).cast("long")


def score_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    return quality_rules.judge(quality_rules.measures(read(spark, folder, "documents")))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and the output shards that get them."""
    documents = read(spark, folder, "documents").select("doc_id", "source", word_count().alias("n_words"))
    mixed = mixing.mix(documents, "n_words")
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "row.source", F.col("draws.shard").alias("shards"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, folder, "documents"), tokenizer)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then read all records back through the index of captures.

    The archives stay below the checkpoint folder, in a new folder for each run.
    """
    pages = read(spark, folder, "pages")
    archive = run_dir(spark, "web_archive")
    web_archive.write_archive(pages, archive)
    keys = pages.select(web_archive.capture_key(F.col("url")).alias("key"))
    records = web_archive.read_records(web_archive.find_captures(spark, archive, keys), archive)
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to", "url")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality model's score of every document, fitted on labelled documents outside the held-out quarter."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality").filter(~quality_model.held_out())
    weights = quality_model.train(documents, labels, "quality")
    scored = quality_model.score(documents, weights)
    return scored.select("doc_id", quality_model.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(read(spark, folder, "documents"))


def join_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: 80 % of equal five-word shingles, directly or in chains."""
    return near_copies.near_copies(read(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in every document, with counts and a digest of those that rules find."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    counts = {f"n_{kind}": F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long") for kind in personal_data.PATTERNS}
    return found.select(
        "doc_id", *(c.alias(name) for name, c in counts.items()),
        F.sha2(personal_data.spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans"),
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors that each embedding is linked with by a cosine of 0.95 or more."""
    return near_vectors.near_vectors(read(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeated_passages.remove_repeats(read(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document, and how common their pairs of overlapping tokens are.

    ``tokenizers`` is the folder with both files; it defaults to the one that TOKENIZER_DIR names.
    """
    return token_alignment.align(read(spark, folder, "documents"), *token_alignment.default_files(tokenizers))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, each scaled to unit variance."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of largest inner product with each one whose id is divisible by 20."""
    embeddings = read(spark, folder, "embeddings")
    return nearest_vectors.search(embeddings, embeddings.filter("vec_id % 20 = 0"))
