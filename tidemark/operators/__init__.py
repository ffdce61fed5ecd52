"""DataFrame operators: dedup, as-of joins, cleaning, profiling, graphs, stores."""
