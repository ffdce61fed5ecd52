"""tidemark: point-in-time feature and label pipelines for dated snapshot tables on Spark.

Subpackages:

- ``functions``: column expressions (date parsing, lenient casts, repair rules, ratios, flags);
- ``operators``: DataFrame operators (repeatable dedup, as-of joins, rule-set cleaning,
  profiling, connected components, store assembly);
- ``sources``: CSV and Parquet sources and sinks, raw-table loading, shared folders;
- ``plans``: the loan-book pipeline (silver, labels, features, layers, reports, model);
- ``streaming``: keyed tables with idempotent merges and Structured Streaming jobs.
"""
