"""The corpus jobs over the tables of one folder.

Each function takes (spark, folder) and returns one row per document of
``<folder>/documents.parquet`` unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import collocations, decontamination, ngrams, pieces, privacy, quality, repeats, setlinks, simhash, tokenfiles, toxicity
from tidemark.sources.tables import raw_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers."""
    return privacy.report_private_data(raw_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, likeness to trusted documents, and whether a document is kept."""
    return quality.judge_quality(raw_table(spark, folder, "documents"), raw_table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict; a fifth of the documents is held out from learning."""
    return toxicity.score_documents(raw_table(spark, folder, "documents"), raw_table(spark, folder, "labels"))


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff log score under the n-gram counts of all other documents."""
    return ngrams.backoff_scores(raw_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(raw_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids, and whether decoding them gives the text back."""
    return pieces.encode_documents(raw_table(spark, folder, "documents"), vocabulary(PIECE_VOCABULARY))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the token files written from the corpus."""
    return tokenfiles.token_file_index(raw_table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that the document contains."""
    return decontamination.contaminated_documents(
        raw_table(spark, folder, "documents"), raw_table(spark, folder, "benchmark")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 400 bytes that occur elsewhere leaves of each document."""
    return repeats.remove_repeats(raw_table(spark, folder, "documents"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language whose words are bound most strongly."""
    return collocations.collocations(raw_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return setlinks.similar_documents(raw_table(spark, folder, "documents"))
