"""Results do not depend on input order or partitioning; a stopped stream resumes exactly."""

import datetime as dt

from pyspark.sql import functions as F

from compare import normalize
from tidemark.plans.features import feature_store_of, applications_of
from tidemark.plans.silver import clean_attributes, clean_clickstream, clean_financials, clean_loans
from tidemark.sources import tables
from tidemark.streaming import jobs


def _shuffled(df, n, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(n).sortWithinPartitions("_r").drop("_r")


def test_silver_and_features_ignore_order_and_partitioning(spark, odd):
    raw = {n: tables.raw_table(spark, odd, t) for n, t in tables.RAW_TABLES.items()}

    def build(frames):
        loans = clean_loans(frames["loans"])
        spine = applications_of(loans).where(F.col("application_date").isNotNull())
        store = feature_store_of(spine, clean_clickstream(frames["clickstream"]),
                                 clean_attributes(frames["attributes"]), clean_financials(frames["financials"]))
        return normalize(loans.collect()), normalize(store.collect())

    base = build(raw)
    assert build({n: _shuffled(df, 7, 11) for n, df in raw.items()}) == base
    assert build({n: _shuffled(df, 3, 29).coalesce(1) for n, df in raw.items()}) == base


def test_bronze_stream_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    raw = tables.raw_loans(spark, sf001)
    landing, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "cp")
    early = raw.where(F.col("load_ts") < F.lit(dt.datetime(2023, 6, 1)))
    late = raw.where(F.col("load_ts") >= F.lit(dt.datetime(2023, 6, 1)))
    for part in (early, late):
        part.write.mode("append").parquet(landing)
        query = jobs.bronze_loans(jobs.landing_stream(spark, landing, raw.schema, files_per_batch=2), table, checkpoint)
        query.awaitTermination()
        query.stop()
    # A third start with nothing new changes nothing.
    query = jobs.bronze_loans(jobs.landing_stream(spark, landing, raw.schema), table, checkpoint)
    query.awaitTermination()
    query.stop()
    assert normalize(spark.read.parquet(table).collect()) == normalize(raw.collect())
