"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix the same number of times:
the source's target size over its own size.  Laying these expectations end to
end and counting the integers each one crosses, from one random offset on,
gives every document its expectation rounded down or up, with no draw per
document.  Documents lie in order of size, so long and short ones are taken
evenly and the words come close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.llm.common import word_count, written

WEIGHTS = (3, 1, 2)
# Expectations are counted in millionths of a copy, so sums are exact and
# runs agree however the rows are partitioned.
UNIT = 1_000_000


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, have the ``weights`` in turn and
    divide ``share`` times all sizes by them.  No target exceeds ``most``
    times its source's size; what is above goes to the others by weight.  The
    windows run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))) \
        .withColumn("top", F.col("source_size") * F.lit(most))
    # A source reaches its limit before all those with more room per weight.
    room = Window.orderBy(F.col("top") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(
        F.sum("top").over(room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    per = per.withColumn("level", left / F.sum("weight").over(room.rowsBetween(0, Window.unboundedFollowing)))
    capped = F.col("level") * F.col("weight") >= F.col("top")
    level = F.max(F.when(~capped, F.col("level"))).over(everything)
    return per.select("source", "source_size", F.when(capped, F.col("top")).otherwise(level * F.col("weight")).alias("target"))


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """(id, source, size, source_size, target, copies): how often the mix takes each document.

    Sizes are words; a null text has none.  A null source is a source of its
    own.  Rows that share id and source are one document here, as large as
    all of them, and are taken together.  Empty tables give an empty mix; a
    source without words has target 0 and takes nothing.
    """
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"))
                    .groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = written(source_targets(sizes, share, most), "targets").withColumnRenamed("source", "_source")
    wanted = F.coalesce(F.floor(F.col("target") / F.col("source_size") * UNIT), F.lit(0)).cast("long")
    # A range of this order is one task's work, whatever the size of the source.
    laid = written(sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                   .withColumn("wanted", wanted).repartitionByRange("source", "size", "id")
                   .withColumn("part", F.spark_partition_id()), "laid")
    by_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(UNIT))
    parts = (laid.groupBy("source", "part").agg(F.sum("wanted").alias("sum"))
             .select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                     (F.coalesce(F.sum("sum").over(by_source), F.lit(0)) + offset).alias("before")))
    within = Window.partitionBy("source", "part").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (laid.withColumn("upto", F.sum("wanted").over(within))
            .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
            .withColumn("upto", F.col("upto") + F.col("before")))
    return ends.select("id", "source", "size", "source_size", "target",
                       F.expr(f"upto div {UNIT} - (upto - wanted) div {UNIT}").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns."""
    taken = written(copies(docs, id_col, text_col, source_col, share, most, seed).filter(F.col("copies") > 0)
                    .select("id", "source", "copies"), "taken")
    # The row stays in one column, so that no name of its own can clash.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row")[id_col].eqNullSafe(F.col("id")) & F.col("row")[source_col].eqNullSafe(F.col("source"))
    return (rows.join(taken.hint("shuffle_hash"), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
