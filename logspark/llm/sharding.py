"""Sharding that keeps linked documents together, by balanced label propagation.

Documents that share a link key are linked.  Starting from a hash, the
documents of each key repeatedly move to the shard where most of their
neighbours are, as far as the shards' quotas allow; then the shards are
settled to equal row counts, moving unlinked documents before linked ones.
Links are never expanded into pairs: neighbours are counted per (key, shard).
SQL functions and joins only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.ids import dense_index
from logspark.llm.common import written

SLACK = 0.05


def _round(state: DataFrame, links: DataFrame, quota: DataFrame, step: int) -> DataFrame:
    """(id, shard, moved) after one round of propagation over the linked documents."""
    votes = links.join(state, "id").groupBy("key", "shard").agg(F.count(F.lit(1)).alias("votes"))
    loads = state.groupBy("shard").agg(F.count(F.lit(1)).alias("load"))
    free = F.greatest(F.lit(0.0), F.col("quota") - F.coalesce("load", F.lit(0)))
    # Entry is drawn by hash, so a margin keeps chance from filling a shard beyond its quota.
    rooms = quota.join(loads, "shard", "left").select("shard", (free - 2 * F.sqrt(free)).alias("room"))
    # A document stays or goes to a shard with room.  Its own vote counts, and
    # ties fall alike for all members of a key, so neighbours never swap places.
    best = (links.join(votes, "key").groupBy("id", "shard").agg(F.sum("votes").alias("votes"), F.min("key").alias("key"))
            .join(F.broadcast(rooms), "shard").join(state.withColumnRenamed("shard", "own"), "id")
            .filter((F.col("shard") == F.col("own")) | (F.col("room") >= 1))
            .groupBy("id", "own").agg(F.max(F.struct("votes", F.xxhash64("shard", "key"), "shard")).alias("best")))
    now = best.select("id", F.col("own").alias("shard"), F.col("best.shard").alias("to"))
    # When more want to enter a shard than fit, a hash decides who does.
    wishes = now.filter(F.col("to") != F.col("shard")).groupBy(F.col("to").alias("shard")).agg(F.count(F.lit(1)).alias("wish"))
    doors = rooms.join(wishes, "shard").select(F.col("shard").alias("to"), (F.col("room") / F.col("wish")).alias("open"))
    draw = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(1_000_003)) / 1_000_003
    moved = (F.col("to") != F.col("shard")) & (draw < F.coalesce("open", F.lit(0.0)))
    return (now.join(F.broadcast(doors), "to", "left")
            .select("id", F.when(moved, F.col("to")).otherwise(F.col("shard")).alias("shard"), moved.alias("moved")))


def _togetherness(state: DataFrame, links: DataFrame) -> int:
    """The number of ordered pairs of neighbours in one shard; pairs are counted, not listed."""
    together = links.join(state, "id").groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n"))
    return together.agg(F.sum(F.col("n").cast("decimal(38,0)") * F.col("n"))).first()[0] or 0


def propagate(docs: DataFrame, links: DataFrame, shards: int = 8) -> DataFrame:
    """(id, shard) of every linked document.

    ``docs``: (id), unique; ``links``: (id, key).  Documents start where the
    hash of their rarest key puts them, or their own hash if that key has more
    documents than a shard.  The rounds end when nothing moves or when one
    brings no more neighbours together, which must happen, as their number is
    bounded.  Unlinked documents fill the shards up later; only where nearly all
    are linked do the quotas exceed an even share, by ``SLACK``, so that there
    is room to move.
    """
    spark = docs.sparkSession
    n_docs, sizes = docs.count(), links.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = links.join(sizes, "key").groupBy("id").agg(F.min(F.struct("n", "key")).alias("rarest"))
    start = F.when(F.col("rarest.n") * shards <= n_docs, F.xxhash64("rarest.key")).otherwise(F.xxhash64("id"))
    state = written(rarest.select("id", F.pmod(start, F.lit(shards)).cast("int").alias("shard")), "shards-0")
    even = max(n_docs, (1 + SLACK) * state.count()) / shards
    quota = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(even).alias("quota"))
    together, step = _togetherness(state, links), 0
    while True:
        step += 1
        after = written(_round(state, links, quota, step), f"shards-{step}")
        if after.filter("moved").isEmpty():
            return state
        now = _togetherness(after, links)
        if now <= together:
            return state
        state, together = after.select("id", "shard"), now


def settle(placed: DataFrame, shards: int) -> DataFrame:
    """``placed`` (id, shard, key, ...) with shard counts at most one apart and a gapless ``slot`` in each.

    A shard over its quota gives away its last rows: unlinked ones (null key)
    first, then whole groups.  One distributed numbering serves all shards.
    """
    spark = placed.sparkSession
    numbered = written(dense_index(placed, [F.col("shard"), F.asc_nulls_last("key"), F.col("id")], "at"), "numbered")
    counts = {r["shard"]: r["count"] for r in numbered.groupBy("shard").count().collect()}
    total = sum(counts.values())
    first = spare = gap = 0
    table, gaps = [], []
    for s in range(shards):
        n, quota = counts.get(s, 0), total // shards + (s < total % shards)
        table.append((s, first, quota, spare))  # spare: rows given away by earlier shards
        if n < quota:
            gaps.append((gap, gap + quota - n, s, n))
            gap += quota - n
        first, spare = first + n, spare + max(0, n - quota)
    table = spark.createDataFrame(table, "shard int, first long, quota long, spare long")
    gaps = spark.createDataFrame(gaps, "low long, high long, new int, filled long")
    placed = numbered.join(F.broadcast(table), "shard").withColumn("slot", F.col("at") - F.col("first"))
    over = F.when(F.col("slot") >= F.col("quota"), F.col("slot") - F.col("quota") + F.col("spare"))
    placed = placed.withColumn("over", over).join(
        F.broadcast(gaps), (F.col("over") >= F.col("low")) & (F.col("over") < F.col("high")), "left")
    return (placed.withColumn("slot", F.coalesce(F.col("over") - F.col("low") + F.col("filled"), "slot"))
            .withColumn("shard", F.coalesce("new", "shard"))
            .drop("at", "first", "quota", "spare", "over", "low", "high", "new", "filled"))


def shard_copies_together(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """(id_col, size, text_crc32, shard, slot): equal texts are linked.

    ``size`` is the text's UTF-8 bytes plus one.  Null texts count as empty
    and are linked with empty ones.  A group larger than a shard is split.
    Rows that share an id are placed one by one but propagate as one;
    a null id has no links.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("key")), "texts")
    shared = rows.filter(F.col("id").isNotNull()).select("id", "key").distinct()
    groups = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    links = written(shared.join(groups, "key"), "links")
    linked = propagate(rows.select("id"), links, shards)
    placed = (rows.join(linked, "id", "left")
              .withColumn("key", F.when(F.col("shard").isNotNull(), F.col("key")))
              .withColumn("shard", F.coalesce("shard", F.pmod(F.xxhash64("id", "key", "size"), F.lit(shards)).cast("int"))))
    return settle(placed, shards).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
