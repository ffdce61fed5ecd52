"""Pseudonymised copies: nothing personal in the files, pseudonyms equal to a plain HMAC."""

import hashlib
import hmac
from collections import Counter

import pytest

from tidemark.plans import export, silver
from tidemark.sources import tables
from tidemark.sources.files import parquet_scan

KEY = b"made up for this test"


def pseudonym(kind, text, key=KEY):
    return hmac.new(key, f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()[:32]


def test_export_replaces_ids_and_drops_personal_columns(spark, odd, tmp_path):
    got = export.pseudonymised_export(spark, odd, KEY, str(tmp_path))
    want = Counter(
        (pseudonym("loan", r.loan_id), pseudonym("customer", r.Customer_ID.strip(" ").lower()), *r[2:])
        for r in silver.clean_loans(tables.raw_loans(spark, odd)).collect()
    )
    assert Counter(map(tuple, got.collect())) == want
    customers = {x for _, x, *_ in want}
    for name in ("clickstream", "attributes", "financials"):
        copy = parquet_scan(spark, f"{tmp_path}/{name}")
        assert not {"Name", "SSN"} & set(copy.columns)
        assert customers & {r[0] for r in copy.select("Customer_ID").distinct().collect()}
    held = b"".join(f.read_bytes() for f in tmp_path.rglob("*") if f.is_file())
    assert b"CUS-" not in held and b"LN-" not in held and KEY not in held


def test_keyed_hash_of_odd_texts_and_long_keys(spark):
    texts = ["", "a", "\u00e9\u4e2d", None, "x" * 500]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for key in (b"k" * 16, bytes(range(64)), b"long" * 40):
        got = [r[0] for r in rows.select(export.keyed_hash(rows.t, key)).collect()]
        assert got == [None if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]
    with pytest.raises(ValueError):
        export.pseudonymised(rows, b"short")
