"""Exact medians of groups of any size, and the values far from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Classes of amounts per doubling: those of one class differ by about one percent at most.
CLASSES = 64


def group_medians(values: DataFrame) -> DataFrame:
    """(key, median, n, least, most) per key.  ``values``: key, value (above 0, not null).

    The median is the middle value, or the mean of the two middle ones.  Values are counted by
    class of size first, then only those of the class that holds the middle are counted one by
    one, so no task sorts a whole group, however large it is."""
    values = values.select("key", "value", F.floor(F.least(F.log2("value"), F.lit(1024.0)) * CLASSES).alias("size"))
    sizes = values.groupBy("key", "size").agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    whole = Window.partitionBy("key")
    upto = whole.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select(
        "key", "size", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.col("n").alias("inside"), F.sum("n").over(whole).alias("total"),
        F.min("least").over(whole).alias("least"), F.max("most").over(whole).alias("most"))
    # ranks of the one or two middle values
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = sizes.filter((F.col("before") < high) & (F.col("before") + F.col("inside") >= low)).drop("inside")
    counted = values.join(middle, ["key", "size"]).groupBy("key", "size", "before", "total", "least", "most", "value").agg(F.count("*").alias("n"))
    within = Window.partitionBy("key", "size").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("last", F.col("before") + F.sum("n").over(within))
    return (
        ranked.filter((F.col("last") - F.col("n") < high) & (F.col("last") >= low))
        .groupBy("key").agg(
            ((F.min("value") + F.max("value")) / 2).alias("median"), F.first("total").alias("n"),
            F.first("least").alias("least"), F.first("most").alias("most"))
    )


def far_from_median(rows: DataFrame, key: str, value: str, factor: float = 10) -> DataFrame:
    """Rows whose ``value`` is at least ``factor`` times the median of their ``key``, or at most that
    part of it, with ``median`` and the number ``n`` of values; rows without a value above 0 don't count.

    Only groups that hold such a value are joined with their rows."""
    rows = rows.filter(F.col(value) > 0)
    medians = group_medians(rows.select(F.col(key).alias("key"), F.col(value).alias("value")))
    far = lambda c: (F.col(c) >= factor * F.col("median")) | (factor * F.col(c) <= F.col("median"))
    some = medians.filter(far("least") | far("most")).select(F.col("key").alias(key), "median", "n")
    return rows.join(some, key).filter(far(value))
