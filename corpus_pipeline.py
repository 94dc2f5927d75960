"""From raw documents to training ids: the operators in order.

Each stage takes (spark, documents, data folder) and works on all that the one
before it kept.  `run` writes every stage's result to a new shared folder and
reads it back, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.decontamination import keep_clean
from feedwright.llm.exact_dedup import drop_duplicates
from feedwright.llm.near_duplicates import drop_near_duplicates
from feedwright.llm.piece_tokenizer import encode_documents
from feedwright.llm.quality import keep_good
from feedwright.llm.queries import tokenizer_file
from feedwright.session import run_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    return keep_clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's piece ids, and the text they decode to."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", benchmark_free),
    ("SentencePiece encoding", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
