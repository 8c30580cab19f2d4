"""Dense, gap-free row numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.session import work_dir


def dense_index(df: DataFrame, order_by: list, id_col: str = "id", start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` start, start+1, ... in ``order_by`` order.

    The rows are range-partitioned and sorted inside each partition; every
    row gets its position inside its partition, and a per-partition offset
    (one row per partition, so tiny) turns it into a global number.  Unlike
    ``row_number()`` over an unpartitioned window, no step moves all rows to
    one task.  ``order_by`` should be a total order for a stable numbering.
    Without ``num_partitions`` the session's shuffle settings size the ranges.
    """
    work_dir(df.sparkSession)
    # Written once to the shared checkpoint folder: the partition sizes and
    # the final join then read the same partitions (a recomputation after a
    # lost executor could draw other range bounds), and the input is not
    # recomputed for each of them.
    ordered = (df.repartitionByRange(*([num_partitions] if num_partitions else []), *order_by).sortWithinPartitions(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn(id_col, (F.col("_mid") - F.col("_first") + F.col("_offset") + F.lit(start)).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))
