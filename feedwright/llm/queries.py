"""The operators applied to the whole tables of a data folder.

Each function takes (spark, folder) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.decontamination import benchmark_hits, contamination, items_digest
from feedwright.llm.exact_dedup import duplicate_groups
from feedwright.llm.extraction import extract_pages
from feedwright.llm.license_scan import scan_licenses
from feedwright.llm.line_dedup import drop_repeated_lines
from feedwright.llm.near_duplicates import near_duplicates
from feedwright.llm.piece_tokenizer import encode_documents
from feedwright.llm.quality import score_documents
from feedwright.llm.sharding import assign_shards
from feedwright.llm.token_files import read_token_files, write_token_files
from feedwright.llm.url_filter import Rule, judge_pages
from feedwright.llm.whitening import whiten
from feedwright.session import run_folder

N_SHARDS = 24

# Curated verdicts by host and start of the path; the longest that fits decides.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, each shard with the sources' mixture and equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, "source", N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_pages(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    groups = duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the test items of the benchmark."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    hits = contamination(benchmark_hits(documents, _table(spark, folder, "benchmark")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        items_digest().alias("items_sha256"), "contaminated",
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by the links between hosts."""
    judged = judge_pages(_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files in a new shared folder and read them back."""
    target = run_folder(spark, "token-files")
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    write_token_files(_table(spark, folder, "documents"), target, tokenizer)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and its number of links."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier one."""
    return drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the four directions of greatest variance, scaled to variance one.

    A deviation too large for a long, as with tens of millions of vectors, is null.
    """
    found = whiten(_table(spark, folder, "embeddings"), components=4)
    return found.select(
        F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        "whitened", "explained", "identity_error",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, by phrases and by whole notices.

    The score is the largest share of a notice found in one sentence; a phrase counts as 1.
    """
    found = scan_licenses(_table(spark, folder, "documents"))
    phrases, notices = F.col("phrases"), F.col("notices")
    named = F.coalesce(phrases["label"], F.array().cast("array<string>"))
    noticed = F.coalesce(notices["label"], F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words",
        F.coalesce(F.aggregate(phrases["n"], F.lit(0).cast("long"), lambda a, n: a + n), F.lit(0)).alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"), F.array_max(phrases["last"]).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, noticed)).alias("labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )
