"""Windowed flash labels, label frequencies, class weights and ordinal targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.functions.profiles import ordinal_decode, ordinal_encode
from fulgur.functions.scores import safe_div

CELL_MONTH = ["longitude", "latitude", "year", "month"]


def windowed_labels(df: DataFrame, partition: Sequence[str] = CELL_MONTH, order: str = "ts", column: str = "flash") -> DataFrame:
    """Centred three-row sum and maximum of ``column`` within each partition, in ``order``.

    The window counts rows, whatever the time gaps, and never crosses a partition (a cell-month
    by default). Both labels are null unless at least two of the window's values are present.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-1, 1)
    x = F.col(column)
    enough = F.count(x).over(w) >= 2
    return df.withColumns(
        {
            "flash_windowed_sum": F.when(enough, F.sum(x).over(w)).cast("int"),
            "flash_windowed_max": F.when(enough, F.max(x).over(w)).cast("int"),
        }
    )


def label_counts(df: DataFrame, labels: Sequence[str] = ("flash", "flash_windowed_sum", "flash_windowed_max")) -> DataFrame:
    """Row count per label column and value (null counted as a value of its own)."""
    long = df.select(*[F.col(c).cast("int").alias(c) for c in labels]).unpivot([], list(labels), "label", "value")
    return long.groupBy("label", "value").agg(F.count("*").alias("count"))


def positive_weights(df: DataFrame, k: int = 3) -> DataFrame:
    """Negatives over positives per output: mode 1 flash, mode 2 each cumulative bit of the
    windowed sum, mode 3 the windowed maximum. Null labels are left out; 0 positives give null."""
    f, s, m = F.col("flash"), F.col("flash_windowed_sum"), F.col("flash_windowed_max")
    aggs = [F.count_if(f < 1).alias("n1"), F.count_if(f >= 1).alias("p1"),
            F.count_if(m < 1).alias("n3"), F.count_if(m >= 1).alias("p3")]
    for i in range(1, k + 1):
        aggs += [F.count_if(s < i).alias(f"n2_{i}"), F.count_if(s >= i).alias(f"p2_{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(1).alias("mode"), F.lit(1).alias("output"), safe_div(F.col("n1"), F.col("p1")).alias("weight"))]
    entries += [
        F.struct(F.lit(2).alias("mode"), F.lit(i).alias("output"), safe_div(F.col(f"n2_{i}"), F.col(f"p2_{i}")).alias("weight"))
        for i in range(1, k + 1)
    ]
    entries.append(F.struct(F.lit(3).alias("mode"), F.lit(1).alias("output"), safe_div(F.col("n3"), F.col("p3")).alias("weight")))
    return row.select(F.inline(F.array(*entries)))


def ordinal_targets(df: DataFrame, k: int = 3) -> DataFrame:
    """Windowed count as ``k`` cumulative bits, and the count decoded back from them."""
    bits = ordinal_encode("flash_windowed_sum", k)
    return df.filter(F.col("flash_windowed_sum").isNotNull()).withColumn("target_bits", bits).withColumn(
        "decoded", ordinal_decode("target_bits")
    )
