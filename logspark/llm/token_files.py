"""Token ids in compact binary files.

Ids are replaced by their rank in order of frequency, so that the most common
ones fit one byte.  A rank takes 1 to 4 bytes, least significant first; its
length less one is stored apart, two bits each, in control bytes.  A table of
256 rows gives the four lengths of a control byte at once, so numpy decodes a
whole block without a loop.

A file is a run of blocks, each followed by a newline.  A block: the header
``HEADER`` (magic, documents, ids, data bytes), the document ids (int64), one
byte per document that is 1 where its id is null, the ids per document
(uint32), the control bytes and the data bytes, all little-endian.  Files and
the documents in them are in ascending order of document id.  The ids in order
of rank are stored beside them, in ``ranks``.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspark.llm.binary_files import read_files, write_blocks
from logspark.llm.common import in_parts, written
from logspark.llm.pieces import PieceCache
from logspark.session import ship_package

HEADER = "<4sIQQ"
MAGIC = b"RNK1"
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # of the four ids of each control byte
BLOCK_IDS = 1 << 20
_encoders: dict[str, PieceCache] = {}


def word_encoder(tokenizer_file: str) -> PieceCache:
    """Encodes texts given as lists of words in UTF-8, for tokenizers that drop white space.

    Loaded once per Python process.  New words are encoded many at a time,
    parted by a control character that has a token of its own.
    """
    if tokenizer_file not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        (mark,) = tokenizer.encode("\x01", add_special_tokens=False).ids
        stops = {x.encode(): tokenizer.encode(x, add_special_tokens=False).ids for x in ".,"}

        def encode(words: list[bytes]) -> list[list[int]]:
            """Runs of ASCII letters are whole to the tokenizer's splitting rule, so the bare model can take them."""
            found, rest, split = [], [], tokenizer.model.tokenize
            for i, w in enumerate(words):
                if w.isalpha():
                    found.append([t.id for t in split(w.decode().lower())])
                elif w[-1:] in stops and w[:-1].isalpha():
                    found.append([t.id for t in split(w[:-1].decode().lower())] + stops[w[-1:]])
                else:
                    found.append(None)
                    rest.append(i)
            for i, ids in zip(rest, encode_any([words[i] for i in rest])):
                found[i] = ids
            return found

        def encode_any(words: list[bytes]) -> list[list[int]]:
            texts = [w.decode() for w in words]
            groups = [texts[i:i + 256] for i in range(0, len(texts), 256)]
            found = []
            for group, run in zip(groups, tokenizer.encode_batch_fast([" \x01 ".join(g) for g in groups], add_special_tokens=False)):
                ids = run.ids
                cuts = [-1, *[i for i, x in enumerate(ids) if x == mark], len(ids)]
                if len(cuts) == len(group) + 1:
                    found += [ids[a + 1:b] for a, b in zip(cuts[:-1], cuts[1:])]
                else:  # a word holds the mark itself
                    found += [x.ids for x in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
            return found
        _encoders[tokenizer_file] = PieceCache(encode)
    return _encoders[tokenizer_file]


def id_type(tokenizer_file: str) -> str:
    """The smallest numpy type that holds all of a tokenizer's ids."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the ids of every whole text as bytes of ``id_type``, ``end_id`` last; a null text is empty."""
    kind = id_type(tokenizer_file)

    def encode(batches):
        words = word_encoder(tokenizer_file)
        for part in in_parts(batches, "text"):
            flat, counts = words.ids([(t or "").encode().split() for t in part["text"]])
            ends = np.cumsum(counts)
            flat = np.insert(flat, ends, end_id).astype(kind)
            cuts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).tolist()
            yield pd.DataFrame({"id": part["id"], "ids": [flat[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(encode, "id long, ids binary")


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.astype(np.uint8).tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` wrote."""
    sizes = LENGTHS[control].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = data
    return out.view("<u4").ravel()


def write_token_files(tokens: DataFrame, path: str, kind: str) -> None:
    """Write ``tokens`` (id, ids as bytes of the numpy type ``kind``) to the new folder ``path``.

    Reads ``tokens`` three times; give it as a stored table.  Rows that share
    an id are all kept, next to each other; null ids come first.
    """
    spark, size = tokens.sparkSession, np.dtype(kind).itemsize

    def count(batches):
        total = np.zeros(0, np.int64)
        for part in in_parts(batches, "ids", size * BLOCK_IDS):
            found = np.bincount(np.frombuffer(b"".join(part["ids"]), kind))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    ship_package(spark)
    counts = tokens.select("ids").mapInPandas(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row per entry of the tokenizer's vocabulary at most.
    by_rank = [r.token for r in counts.orderBy(F.desc("n"), "token").collect()]
    spark.createDataFrame([(by_rank,)], "ids array<int>").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def blocks(batches):
        for batch in in_parts(batches, "ids", size * BLOCK_IDS):
            sizes = (batch["ids"].str.len() // size).to_numpy("<u4")
            control, data = pack(rank[np.frombuffer(b"".join(batch["ids"]), kind)])
            block = b"".join([struct.pack(HEADER, MAGIC, len(batch), int(sizes.sum()), len(data)),
                              batch["id"].fillna(0).to_numpy("<i8").tobytes(), batch["id"].isna().to_numpy(np.uint8).tobytes(),
                              sizes.tobytes(), control, data])
            yield pd.DataFrame({"block": [block]})

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(blocks, "block binary")
    write_blocks(ordered, F.col("block"), f"{path}/ids")


def parse_blocks(content: bytes, by_rank: np.ndarray):
    """(document ids, null flags, ids per document, all ids) of each block of a file."""
    at = 0
    while at < len(content):
        magic, docs, ids, size = struct.unpack_from(HEADER, content, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        at += struct.calcsize(HEADER)

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes
            return found
        names, nulls, sizes = take("<i8", docs), take("u1", docs), take("<u4", docs)
        control, data = take("u1", -(-ids // 4)), take("u1", size)
        yield names, nulls, sizes, by_rank[unpack(control, data, ids)]
        at += 1


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(file, id, start, n_tokens, ids_crc32, ids) per document, read back from the files.

    ``start`` is the number of ids before it in its file; ``ids`` are
    little-endian uint32 bytes, and ``ids_crc32`` is their CRC-32.
    ``with_ids=False`` leaves the ids out.
    """
    rows = spark.read.parquet(f"{path}/ranks").collect()
    by_rank = np.array(rows[0].ids, "<u4")

    def read(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                before = 0
                for ids, nulls, sizes, flat in parse_blocks(content, by_rank):
                    cuts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                    parts = [flat[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                    rows = pd.DataFrame({"file": os.path.basename(name), "id": pd.Series(ids, dtype="Int64").mask(nulls == 1),
                                         "start": before + cuts[:-1], "n_tokens": sizes.astype(np.int64), "ids_crc32": list(map(zlib.crc32, parts))})
                    yield rows.assign(ids=parts) if with_ids else rows
                    before += int(cuts[-1])

    ship_package(spark)
    schema = "file string, id long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return read_files(spark, f"{path}/ids").mapInPandas(read, schema)


def with_global_starts(found: DataFrame) -> DataFrame:
    """Turn starts within each file into starts within all files, which are in order of the number in their name."""
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    number = F.regexp_extract("file", "^part-([0-9]+)", 1).try_cast("long")
    before = F.coalesce(F.sum("n").over(Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select(F.col("file").alias("_file"), before.alias("_before"))
    return (found.join(F.broadcast(offsets), F.col("file") == F.col("_file"))
            .withColumn("start", F.col("start") + F.col("_before")).drop("file", "_file", "_before"))
