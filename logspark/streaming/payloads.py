"""Binary bus payloads decoded as they stream in.

A payload is one Avro record without a file header, whose fields are texts or
unions of null and text.  Damaged payloads go to a table of their own with
their bytes, and the stream goes on.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.session import ship_package
from logspark.sinks.files import write_partitions
from logspark.streaming.labeller import BATCH_INTERVAL

LOG_RECORD = json.dumps({"type": "record", "name": "LogRecord", "fields": [
    {"name": name, "type": ["null", "string"]} for name in ("event_id", "event_time", "ip", "message", "severity")]})
POSITION = "topic string, kafka_partition int, kafka_offset bigint"


def record_fields(schema: str) -> dict[str, list[str]]:
    """{field: its possible types} of an Avro record schema."""
    fields = {f["name"]: f["type"] if isinstance(f["type"], list) else [f["type"]] for f in json.loads(schema)["fields"]}
    if not all(set(kinds) <= {"null", "string"} for kinds in fields.values()):
        raise ValueError("only text fields and unions of null and text can be decoded")
    return fields


def _number(data: bytes, at: int) -> tuple[int, int]:
    """The variable-length zig-zag integer at ``at``, and where it ends."""
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value >> 1 ^ -(value & 1), at


def decode_record(data: bytes, fields: list[list[str]]) -> list[str | None]:
    """The record's values; ValueError or IndexError if ``data`` isn't exactly one record."""
    at, values = 0, []
    for kinds in fields:
        kind, at = _number(data, at) if len(kinds) > 1 else (0, at)
        if not 0 <= kind < len(kinds):
            raise ValueError("no such type")
        if kinds[kind] == "null":
            values.append(None)
            continue
        size, at = _number(data, at)
        if not 0 <= size <= len(data) - at:
            raise ValueError("text is cut")
        values.append(data[at:at + size].decode())
        at += size
    if at != len(data):
        raise ValueError("bytes are left over")
    return values


def decode_payloads(records: DataFrame, schema: str = LOG_RECORD, payload: str = "payload") -> DataFrame:
    """``records`` with ``status`` ('ok' or 'rejected') and the fields of ``schema``, all null when rejected.

    A null payload is rejected.
    """
    fields = record_fields(schema)
    names, kinds = list(fields), list(fields.values())

    @F.pandas_udf(", ".join(["status string", *[f"`{n}` string" for n in names]]))
    def decoded(payloads: pd.Series) -> pd.DataFrame:
        rows = []
        for data in payloads:
            try:
                rows.append(["rejected", *[None] * len(names)] if data is None else ["ok", *decode_record(data, kinds)])
            except (ValueError, IndexError):
                rows.append(["rejected", *[None] * len(names)])
        return pd.DataFrame(rows, columns=["status", *names], dtype=object)

    ship_package(records.sparkSession)
    return records.withColumn("_decoded", decoded(payload)).select("*", "_decoded.*").drop("_decoded")


def start_decoding(stream: DataFrame, out_dir: str, checkpoint_dir: str, schema: str = LOG_RECORD,
                   available_now: bool = False) -> StreamingQuery:
    """Decode a stream of (topic, kafka_partition, kafka_offset, payload).

    Decoded records are appended to ``out_dir/records`` and damaged payloads to
    ``out_dir/rejects``.  A batch that is replayed replaces its own rows.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch, schema).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            ok = F.col("status") == "ok"
            write_partitions(decoded.filter(ok).drop("payload", "status"), f"{out_dir}/records", ["batch_id"])
            write_partitions(decoded.filter(~ok).select("topic", "kafka_partition", "kafka_offset", "payload", "batch_id"),
                             f"{out_dir}/rejects", ["batch_id"])
        finally:
            decoded.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)).start()


def read_decoded(spark: SparkSession, out_dir: str, schema: str = LOG_RECORD) -> DataFrame:
    """Every payload seen so far: its position, status and fields."""
    names = list(record_fields(schema))
    texts = ", ".join(f"`{n}` string" for n in names)
    records = spark.read.schema(f"{POSITION}, {texts}, batch_id bigint").parquet(f"{out_dir}/records")
    rejects = spark.read.schema(f"{POSITION}, payload binary, batch_id bigint").parquet(f"{out_dir}/rejects")
    columns = ["topic", "kafka_partition", "kafka_offset", "status", *names]
    return (records.withColumn("status", F.lit("ok")).select(*columns)
            .unionByName(rejects.withColumn("status", F.lit("rejected")).select(*columns[:4]), allowMissingColumns=True))
