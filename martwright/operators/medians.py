"""Exact medians computed without collecting a group's rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count


def exact_medians(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the median ``value_col`` per key, averaging the middle two for an even count.

    Rows are first counted per distinct value, so the window only processes a hot key's histogram.
    """
    histogram_df = df.groupBy(key_col, value_col).agg(count("*").alias("_count"))
    key_window = Window.partitionBy(key_col)
    cumulative_count = F.sum("_count").over(key_window.orderBy(value_col))
    total_count = F.sum("_count").over(key_window)
    is_middle = total_count.between(
        2 * (cumulative_count - col("_count")), 2 * cumulative_count
    )
    return (
        histogram_df.withColumn("_is_middle", is_middle)
        .where("_is_middle")
        .groupBy(key_col)
        .agg(avg(value_col).alias(output_col))
    )
