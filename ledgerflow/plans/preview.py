"""Console preview of job results: the schema and the first rows of each result."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(results: dict[str, DataFrame], n: int = 5) -> None:
    """Print each result's schema and first ``n`` rows, untruncated."""
    for name, df in results.items():
        print(f"== {name}")
        df.printSchema()
        df.show(n, truncate=False)
