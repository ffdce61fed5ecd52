"""Copies of the cleaned tables for analysts outside: no names, no identity numbers, pseudonyms for IDs.

A pseudonym is a keyed hash (HMAC-SHA256, first 128 bits) of the ID, so it is the
same in every table and every run with the same key, and nobody without the key can
compute it from an ID. The key is a constant of the query plan: keep event logs of
these jobs as safe as the key itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.silver import clean_table
from tidemark.sources import tables
from tidemark.sources.files import parquet_overwrite, parquet_scan

PERSONAL = ("Name", "SSN")
HASH_BLOCK = 64  # bytes that SHA-256 works on at a time
SHORTEST_KEY = 16
PSEUDONYM_DIGITS = 32


def keyed_hash(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text's UTF-8 bytes as lowercase hex; NULL stays NULL."""
    block = (key if len(key) <= HASH_BLOCK else hashlib.sha256(key).digest()).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in block).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymised(cleaned: DataFrame, key: bytes) -> DataFrame:
    """``cleaned`` without personal columns and with pseudonyms as ``Customer_ID`` and ``loan_id``.

    Spellings of a customer that differ in case or outer spaces get one pseudonym;
    loan IDs count as they stand. A customer and a loan never share a pseudonym.
    """
    if len(key) < SHORTEST_KEY:
        raise ValueError(f"the key needs at least {SHORTEST_KEY} bytes")
    ids = {"Customer_ID": F.concat(F.lit("customer:"), F.lower(F.trim("Customer_ID"))), "loan_id": F.concat(F.lit("loan:"), F.col("loan_id"))}
    return cleaned.select(*[
        F.left(keyed_hash(ids[c], key), F.lit(PSEUDONYM_DIGITS)).alias(c) if c in ids else F.col(c) for c in cleaned.columns if c not in PERSONAL
    ])


def pseudonymised_export(spark: SparkSession, folder: str, key: bytes, out: str | None = None) -> DataFrame:
    """Clean the raw tables in ``folder``, write the four pseudonymised copies under ``out`` and return the loans."""
    root = out or tables.run_folder(spark, "export")
    for name, raw in tables.RAW_TABLES.items():
        parquet_overwrite(pseudonymised(clean_table(tables.raw_table(spark, folder, raw), name), key), f"{root}/{name}")
    return parquet_scan(spark, f"{root}/loans")
