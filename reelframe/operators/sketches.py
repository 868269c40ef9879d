"""Approximate aggregates with stated error bounds and bounded memory.

* Distinct raters per movie: a HyperLogLog sketch of 2^12 registers at most,
  relative standard deviation 1.6%; small counts are kept exactly.
* Median rating per movie: Greenwald-Khanna quantile summaries
  (``percentile_approx``), rank error 1/accuracy.
* Most applied tags: Misra-Gries frequent-item summaries.  Each task
  folds its rows into at most ``k`` counters, Arrow batch by Arrow batch;
  the per-task summaries are merged by key in Spark and cut back to
  ``k`` counters.  Every estimate undercounts by at most N/(k+1), where N
  is the number of counted rows (Agarwal et al., "Mergeable Summaries",
  2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str, log_registers: int = 12) -> DataFrame:
    """Estimated distinct ``value`` count per ``key``; a sketch grows with its count up to 2^``log_registers``."""
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log_registers))).alias(name))


def approx_median_per_key(df: DataFrame, key: str, value: str, name: str, accuracy: int = 1000) -> DataFrame:
    """An input value per key whose rank is within 1/accuracy of the middle; nulls ignored."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.percentile_approx(value, 0.5, accuracy).alias(name)))


def misra_gries_batches(column: str, k: int):
    """A mapInPandas function folding one task's rows into at most k counters.

    The returned closure refers to nothing but pandas, so it travels to
    the Python workers by value and needs no package installed there.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[column].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest count and keep what stays positive.
                counters = counters - counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > 0]
        yield pd.DataFrame({column: counters.index.astype(object), "rows": counters.values.astype("int64")})
    return summarize


def frequent_items(df: DataFrame, column: str, top: int = 20, k: int = 4000) -> DataFrame:
    """Up to ``top`` most frequent non-null values of ``column`` with approximate counts.

    Each count is below the exact one by at most N/(k+1).  Memory per task
    is ``k`` counters plus one Arrow batch; the merge shuffles at most
    ``k`` rows per task.
    """
    schema = f"`{column}` string, rows bigint"
    partial = df.select(column).mapInPandas(misra_gries_batches(column, k), schema)
    merged = partial.groupBy(column).agg(F.sum("rows").alias("rows"))
    # The (k+1)-th largest merged counter, 0 when there are at most k.
    head = merged.orderBy(F.col("rows").desc()).limit(k + 1)
    cut = head.agg(F.when(F.count(F.lit(1)) > k, F.min("rows")).otherwise(F.lit(0)).alias("cut"))
    estimates = merged.select(column, (F.col("rows") - cut.scalar()).alias("rows")).where(F.col("rows") > 0)
    return estimates.orderBy(F.col("rows").desc(), F.col(column).asc()).limit(top)
