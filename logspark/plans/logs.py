"""Queries over the raw log store: tokens, noise, dictionary, vectors, ids.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions import tokens as T
from logspark.functions.ids import dense_index
from logspark.functions.times import DATE_RE, day_partition as day_of
from logspark.operators import dictionary as D
from logspark.operators.messages import message_text
from logspark.session import new_subdir
from logspark.sinks.files import append_table, create_table, export_text, write_parquet
from logspark.sources.tables import read_table

RAW_COLUMNS = ["log_id", "event_time", "ip", "message", "timepartition"]


def raw_logs(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The raw log store, spread over all cores for the per-row text work."""
    return read_table(spark, data_dir, "raw_logs", columns, spread=True)


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every raw log row, stop words removed."""
    return raw_logs(spark, data_dir, ["log_id", "message"]).withColumn("tokens", T.tokenize("message"))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned token array of every raw log row (segment, noise, tails removed)."""
    return raw_logs(spark, data_dir, ["log_id", "message"]).withColumn("tokens", T.clean_tokens("message"))


def strip_segment_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with a leading segment code removed."""
    return (raw_logs(spark, data_dir, ["log_id", "message"])
            .withColumn("text", T.strip_segment("message"))
            .withColumn("had_segment", T.has_segment("message")))


def _segment_free_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_logs(spark, data_dir, ["message"]).select(
        F.explode(T.tokenize(T.strip_segment("message"))).alias("token"))


def noise_token_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw token with its frequency and the noise rules that hit it."""
    counts = _segment_free_tokens(spark, data_dir).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    t = F.col("token")
    flags = counts.select("token", "n", T.is_number(t).alias("is_number"), T.is_hex(t).alias("is_hex"),
                          T.is_ipv4(t).alias("is_ip"), T.is_size(t).alias("is_size"),
                          T.has_underscore(t).alias("has_underscore"))
    dropped = F.col("is_number") | F.col("is_hex") | F.col("is_ip") | F.col("is_size") | F.col("has_underscore")
    return (flags.withColumn("dropped", dropped)
            .withColumn("trimmed", F.when(~F.col("dropped"), T.trim_numeric_tail("token"))))


def trim_numeric_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kept tokens and their numeric-tail-trimmed form."""
    kept = _segment_free_tokens(spark, data_dir).filter(~T.is_noise("token")).distinct()
    return (kept.withColumn("trimmed", T.trim_numeric_tail("token"))
            .withColumn("changed", F.col("trimmed") != F.col("token")))


def _cleaned(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return raw_logs(spark, data_dir, columns).withColumn("tokens", T.clean_tokens("message"))


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty cleaned token arrays of the raw logs."""
    texts = cleaned_message_table(raw_logs(spark, data_dir, ["message", "timepartition"]))
    return texts.select(T.split_tokens("message").alias("tokens")).withColumn("n_tokens", F.size("tokens"))


def group_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows grouped by identical cleaned tokens, with their distinct ids."""
    rows = _cleaned(spark, data_dir, ["log_id", "message"])
    texts = (rows.filter(F.col("tokens").isNotNull() & (F.size("tokens") > 0))
             .select("log_id", message_text("tokens").alias("text")))
    return (texts.groupBy("text").agg(F.array_sort(F.collect_set("log_id")).alias("log_ids"),
                                      F.count(F.lit(1)).alias("n_rows"))
            .select(T.split_tokens("text").alias("tokens"), "log_ids", "n_rows"))


def cleaned_message_table(raw: DataFrame, day_from: str | None = None, day_to: str | None = None) -> DataFrame:
    """Distinct cleaned messages (tokens joined by spaces) of some ingest days with their row counts."""
    if day_from is not None:
        raw = raw.filter(F.col("timepartition") >= day_from)
    if day_to is not None:
        raw = raw.filter(F.col("timepartition") <= day_to)
    tokens = raw.select(T.clean_tokens("message").alias("tokens"))
    texts = (tokens.filter(F.col("tokens").isNotNull() & (F.size("tokens") > 0))
             .select(message_text("tokens").alias("message")))
    return texts.groupBy("message").agg(F.count(F.lit(1)).alias("n_rows"))


def clean_source_logs(spark: SparkSession, data_dir: str, day_from: str | None = None,
                      day_to: str | None = None) -> DataFrame:
    """Distinct cleaned messages of the raw logs with the rows behind each."""
    return (cleaned_message_table(raw_logs(spark, data_dir, ["message", "timepartition"]), day_from, day_to)
            .select("message", F.col("n_rows").cast("bigint")))


def write_cleaned_messages(spark: SparkSession, data_dir: str, table: str, day_from: str | None = None,
                           day_to: str | None = None) -> None:
    """Append the cleaned messages that catalog table ``table`` lacks, creating it if absent.

    Each message is stored once, however often and for whichever days this runs.
    """
    create_table(spark, table, "message string")
    found = clean_source_logs(spark, data_dir, day_from, day_to).select("message")
    append_table(found.join(spark.table(table), "message", "left_anti"), table)


def message_ids(messages: DataFrame) -> DataFrame:
    """Dense ids 0..n-1 for distinct messages, in ascending message order."""
    return dense_index(messages.select("message"), [F.col("message")], "id").select("id", "message")


def add_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer id for every cleaned distinct message."""
    return message_ids(clean_source_logs(spark, data_dir))


def add_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows numbered densely from 0 in column order."""
    rows = raw_logs(spark, data_dir, RAW_COLUMNS).distinct()
    ids = dense_index(rows, [F.asc_nulls_first(c) for c in RAW_COLUMNS], "id")
    return ids.select("id", *RAW_COLUMNS)


def day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day partition text of each row's event time, and whether the row is late."""
    df = raw_logs(spark, data_dir, ["log_id", "event_time", "timepartition"]).withColumn("day", day_of("event_time"))
    valid = F.col("day").rlike(DATE_RE) & F.expr("try_cast(day AS date)").isNotNull()
    return df.withColumn("late", F.coalesce(valid & (F.col("day") < F.col("timepartition")), F.lit(False)))


def valid_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose time starts with a yyyy-MM-dd date; fractional seconds cut."""
    df = raw_logs(spark, data_dir, ["log_id", "event_time", "ip", "message", "timepartition"])
    cut = F.substring_index("event_time", ",", 1)
    return (df.withColumn("event_time", cut)
            .filter(F.substring_index("event_time", " ", 1).rlike(DATE_RE)))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per host (padded values and null are their own keys)."""
    return raw_logs(spark, data_dir, ["ip"]).groupBy("ip").agg(F.count(F.lit(1)).alias("n_rows"))


# ---- dictionary family -------------------------------------------------

def _dictionary_docs(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return raw_logs(spark, data_dir, columns).withColumn("tokens", T.dictionary_tokens("message"))


def build_token_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term dictionary of all raw rows: id in term order, total frequency."""
    return D.token_dictionary(_dictionary_docs(spark, data_dir, ["message"]))


def write_token_dictionary(dictionary: DataFrame, path: str) -> None:
    """Tab-separated text: termID, termCount, term."""
    export_text(dictionary, path, "\t", ["term_id", "term_count", "term"])


def token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, removed and kept token occurrences and the distinct kept terms."""
    return D.token_stats(raw_logs(spark, data_dir, ["message"]).withColumn("tokens", T.tokenize("message")))


def distinct_message_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(messages (id, message), vectors (id, vector), dictionary) of the distinct raw messages.

    Each distinct message is tokenised once and stored under a number, which
    stands for its text in every later step.
    """
    path = f"{new_subdir(spark, 'vectors')}/message_tokens"
    counted = (raw_logs(spark, data_dir, ["message"]).filter(F.col("message").isNotNull())
               .groupBy("message").agg(F.count(F.lit(1)).alias("n")))
    write_parquet(counted.select(F.monotonically_increasing_id().alias("id"), "message", "n",
                                 T.dictionary_tokens("message").alias("tokens")), path)
    messages = spark.read.parquet(path).filter(F.size("tokens") > 0)
    dictionary = D.token_dictionary(messages, repeats="n")
    return messages.select("id", "message"), D.message_vectors(messages, dictionary), dictionary


def _numbered_rows(spark: SparkSession, data_dir: str, messages: DataFrame) -> DataFrame:
    """(log_id, message, id): each distinct raw row with the number of its message.

    Rows are dealt out by message once, which serves both to drop repeats and to find the number.
    """
    rows = raw_logs(spark, data_dir, RAW_COLUMNS).filter(F.col("message").isNotNull()).repartition("message").distinct()
    return rows.select("log_id", "message").join(messages, "message")


def message_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(log_id, vector, message) of each distinct raw row that has dictionary tokens."""
    messages, vectors, _ = distinct_message_vectors(spark, data_dir)
    return _numbered_rows(spark, data_dir, messages).join(vectors, "id").select("log_id", "vector", "message")


def vectorize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id vector of each distinct raw row, ids in token position order."""
    return message_vectors(spark, data_dir).select("log_id", "vector", F.size("vector").alias("n_terms"))


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Text lines: docId, comma-joined term ids."""
    export_text(vectors.select("log_id", F.array_join("vector", ",").alias("v")), path, "\t")


def devectorize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id vectors mapped back to their terms."""
    messages, vectors, dictionary = distinct_message_vectors(spark, data_dir)
    rows = _numbered_rows(spark, data_dir, messages).select("log_id", "id")
    return rows.join(D.devectorize(vectors, dictionary), "id").select("log_id", "tokens")


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows with identical token-id vectors, named L<n>.

    Messages are grouped first, so a vector's text is not moved for each of its rows.
    """
    messages, vectors, _ = distinct_message_vectors(spark, data_dir)
    tags = D.tag_vectors(vectors, "id")
    rows = _numbered_rows(spark, data_dir, messages).select("log_id", "id")
    members = (tags.select("label", F.explode("ids").alias("id")).join(rows, "id")
               .groupBy("label").agg(F.array_sort(F.collect_set("log_id")).alias("log_ids")))
    return tags.select("label", "vector_text").join(members, "label").select("label", "vector_text", "log_ids")


def write_vector_tags(tags: DataFrame, path: str) -> None:
    """Two text folders: label -> vector and label -> member ids."""
    export_text(tags.select("label", "vector_text"), f"{path}/vectors", "\t")
    export_text(tags.select("label", F.array_join("log_ids", ",").alias("m")), f"{path}/members", "\t")


SEARCH_TERMS = ["disk", "error"]


def search_top_k(spark: SparkSession, data_dir: str, terms: list[str] | None = None, k: int = 10) -> DataFrame:
    """Keyword search over distinct raw rows: ten best rows and total hits."""
    docs = raw_logs(spark, data_dir, RAW_COLUMNS).distinct().withColumn("tokens", T.dictionary_tokens("message"))
    return D.search_top_k(docs, terms or SEARCH_TERMS, k)


# ---- reference SQL (DuckDB, tables as views by name) ----------------------

ROWS_PER_HOST_SQL = "SELECT ip, count(*) AS n_rows FROM raw_logs GROUP BY ip"

SEGMENT_STRIPPED_SQL = r"""
SELECT log_id, message,
       CASE WHEN coalesce(regexp_full_match(string_split_regex(message, '[; ]')[1],
                                            '[A-Z]{6}-[0-9]{3}-[A-Z]{3}-CL-SEV[0-9]+'), false)
            THEN array_to_string(string_split_regex(message, '[; ]')[2:], ' ')
            ELSE message END AS text,
       coalesce(regexp_full_match(string_split_regex(message, '[; ]')[1],
                                  '[A-Z]{6}-[0-9]{3}-[A-Z]{3}-CL-SEV[0-9]+'), false) AS had_segment
FROM raw_logs
"""

DATED_ROWS_SQL = r"""
SELECT log_id, split_part(event_time, ',', 1) AS event_time, ip, message, timepartition
FROM raw_logs
WHERE regexp_full_match(split_part(split_part(event_time, ',', 1), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

EVENT_DAY_SQL = r"""
SELECT log_id, event_time, timepartition, split_part(event_time, ' ', 1) AS day,
       coalesce(regexp_full_match(split_part(event_time, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_cast(split_part(event_time, ' ', 1) AS DATE) IS NOT NULL
                AND split_part(event_time, ' ', 1) < timepartition, false) AS late
FROM raw_logs
"""
