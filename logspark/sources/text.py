"""Line-oriented text inputs: alarm exports, item baskets, multi-line
program logs and GBK centre logs.

Each reader takes a DataFrame of lines (file_name, line_no, line) as the
log store keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.times import DATE_RE, cut_fraction

# A record header starts with a date: 1-4 digits, a separator, 1-2 digits,
# a separator, 1-2 digits.  Separators: - / . | and the Han year/month marks.
HEADER_RE = r"^[0-9]{1,4}[-/.|年][0-9]{1,2}[-/.|月][0-9]{1,2}"

# Lines per block when carrying the open record across a long file.
BLOCK_LINES = 1 << 16


def alarm_fields(line) -> "F.Column":
    """Fields of an alarm line: split at every single space or tab."""
    return F.split(line, "[ \t]", -1)


def read_alarm_text(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, time, f1, f2, f3) with no validation."""
    p = alarm_fields(F.col("line"))
    return lines.select("file_name", "line_no",
                        F.concat_ws(" ", F.get(p, 0), F.get(p, 1)).alias("_t"), F.get(p, 1).alias("_p1"),
                        F.get(p, 2).alias("f1"), F.get(p, 3).alias("f2"), F.get(p, 4).alias("f3")
                        ).select("file_name", "line_no", F.when(F.col("_p1").isNotNull(), F.col("_t")).alias("time"),
                                 "f1", "f2", "f3")


def load_alarms(lines: DataFrame) -> DataFrame:
    """Alarm rows of lines that start with a yyyy-MM-dd date.

    time is date + ' ' + time with milliseconds cut; alarm_no a 64-bit
    integer (null when it is not one); label the alarm code; timepartition
    the date.
    """
    p = alarm_fields(F.col("line"))
    parsed = lines.select("file_name", "line_no", F.get(p, 0).alias("f0"), F.get(p, 1).alias("f1"),
                          F.get(p, 2).alias("f2"), F.get(p, 3).alias("f3"), F.get(p, 4).alias("f4"))
    return (parsed.filter(F.col("f0").rlike(DATE_RE))
            .select("file_name", "line_no",
                    F.concat(F.col("f0"), F.lit(" "), cut_fraction("f1")).alias("time"),
                    F.col("f2").try_cast("bigint").alias("alarm_no"),
                    F.when(F.col("f3") != "", F.col("f3")).alias("label"),
                    F.col("f4").alias("ip"),
                    F.col("f0").alias("timepartition")))


def read_transactions(lines: DataFrame, id_col: str = "line_id", line: str = "line") -> DataFrame:
    """Comma-separated baskets as sorted distinct item arrays.

    Pieces are trimmed, empty pieces dropped, repeats kept once; lines with
    no item give no row.
    """
    items = F.array_sort(F.array_distinct(F.filter(F.transform(F.split(line, ",", -1), lambda x: F.trim(x)),
                                                   lambda x: x != "")))
    return (lines.select(id_col, items.alias("items"))
            .filter(F.size("items") > 0)
            .withColumn("n_items", F.size("items")))


def read_multiline_logs(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Rebuild multi-line records: a header line opens a record, other lines
    join the open record with no separator; lines before a file's first
    header form a record of their own.

    The open record of each line is the last header at or before it.  It is
    found in blocks of ``block_lines`` lines per file: a running max inside
    each block, plus the last header of all earlier blocks (one row per block,
    tiny), so a very long file is spread over many tasks.
    """
    df = lines.select("file_name", "line_no", "line",
                      F.coalesce(F.col("line").rlike(HEADER_RE), F.lit(False)).alias("is_header"),
                      F.floor(F.col("line_no") / F.lit(block_lines)).alias("_blk"))
    header_no = F.when(F.col("is_header"), F.col("line_no"))
    in_block = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_local", F.max(header_no).over(in_block))
    per_block = df.groupBy("file_name", "_blk").agg(F.max(header_no).alias("_last"))
    carried = per_block.withColumn("_carry", F.max("_last").over(
        Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))).drop("_last")
    df = df.join(carried, ["file_name", "_blk"], "left")
    start = F.coalesce(F.col("_local"), F.col("_carry"))
    df = df.withColumn("_start", F.coalesce(start, F.lit(0)))
    records = df.groupBy("file_name", "_start").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
        F.max(F.when(F.col("line_no") == F.col("_start"), F.col("is_header"))).alias("_h"))
    return records.select("file_name", "first_line_no", "n_lines",
                          F.array_join(F.col("_lines.line"), "").alias("text"),
                          F.coalesce(F.col("_h"), F.lit(False)).alias("has_header"))


def decode_gbk(raw) -> "F.Column":
    """GBK bytes as text; bytes that are not valid GBK become U+FFFD."""
    return F.decode(raw, "GBK")
