"""SentencePiece models run by the tokenizers library.

The model file's protobuf is read and rebuilt as a ``Tokenizer``: normaliser,
space marker, unigram scores or merge order, byte fallback and decoder.
Texts are encoded piece by piece where the model allows it, each new piece
once, many at a time in the library's threads, and every new piece is checked
against SentencePiece itself, whose ids hold where the two differ.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import in_parts
from logspark.llm.pieces import PieceCache
from logspark.session import ship_package

MARK = "▁"  # stands for a space in pieces
BYTE = re.compile("<0x([0-9A-F]{2})>")
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE_PIECE = 1, 2, 3, 4, 5, 6
_loaded: dict[str, "PieceTokenizer"] = {}


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, the best-scored result first."""
    found = [(-score, len(piece[:i]), piece[:i], piece[i:]) for piece, score in scores.items()
             for i in range(1, len(piece)) if piece[:i] in scores and piece[i:] in scores]
    return [(a, b) for *_, a, b in sorted(found)]


def build_tokenizer(proto: bytes, prefix: bool = True):
    """The ``tokenizers.Tokenizer`` that encodes and decodes as the SentencePiece model does.

    ``prefix=False`` leaves out the marker that the model puts before a text.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    model = pb.ModelProto.FromString(proto)
    spec, kind = model.normalizer_spec, model.trainer_spec.model_type
    if model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models that mark spaces after words are not supported")
    fallback = any(p.type == BYTE_PIECE for p in model.pieces)
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
    if kind == 1:
        # Pieces that text must not produce can never win.
        core = models.Unigram([(p.piece, p.score if p.type in (NORMAL, USER) else -1e6) for p in model.pieces], unknown, fallback)
    elif kind == 2:
        core = models.BPE({p.piece: i for i, p in enumerate(model.pieces)},
                          _merges({p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER)}),
                          unk_token=model.pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"model type {kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if spec.add_dummy_prefix and prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    strip = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix and prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in model.pieces if p.type == USER])
    return tokenizer


class PieceTokenizer:
    """Encodes and decodes lists of texts; ``differing`` counts pieces where SentencePiece had to decide."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto.FromString(proto)
        spec = model.normalizer_spec
        self.own, self.whole, self.part = SentencePieceProcessor(model_proto=proto), build_tokenizer(proto), build_tokenizer(proto, False)
        self.differing = 0
        # A text may be cut before its spaces if no piece of the vocabulary
        # reaches over one and spaces reach the model as they are.
        self.cuts = (spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
                     and not any(p.type == USER or re.search(f"[^{MARK}]{MARK}", p.piece) for p in model.pieces))
        self.table = [bytes([int(m[1], 16)]) if p.type == BYTE_PIECE and (m := BYTE.fullmatch(p.piece)) else
                      b"" if p.type == CONTROL else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self.lead = spec.add_dummy_prefix
        self.cache = PieceCache(self._encode_new)

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        if self.cuts:
            found = [x.ids for x in self.part.encode_batch_fast([f"{MARK}{p}" for p in pieces], add_special_tokens=False)]
        else:
            found = [x.ids for x in self.whole.encode_batch_fast(pieces, add_special_tokens=False)]
        for i, right in enumerate(self.own.encode(pieces, num_threads=1)):
            if found[i] != right and (pieces[i] or not self.cuts):
                found[i], self.differing = right, self.differing + 1
        return found

    def _pieces(self, text: str) -> list[str]:
        """Each stands for itself with one space before it, which the model adds to the first."""
        if not text:
            return []
        if not self.cuts:
            return [text]
        if text[0] == " " or "  " in text or MARK in text:
            return re.split(f"(?<=[^ {MARK}]) ", text)
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        flat, counts = self.cache.ids([self._pieces(t) for t in texts])
        return np.split(flat, np.cumsum(counts)[:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.lead and text[:1] == " " else text


def load(model_file: str) -> PieceTokenizer:
    """The tokenizer of a model file, built once per Python process."""
    if model_file not in _loaded:
        with open(model_file, "rb") as f:
            _loaded[model_file] = PieceTokenizer(f.read())
    return _loaded[model_file]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids, n_tokens, round_trip) for every row of ``docs``.

    ``round_trip`` tells whether the ids decode to the very text; a null text
    is encoded as an empty one, without ids.  Null ids and repeated rows stay
    as they are.  Executors read ``model_file`` from their own disks, as they
    do the installed libraries.
    """
    def of(batches):
        tokenizer = load(model_file)
        for part in in_parts(batches, "text"):
            texts = [t or "" for t in part["text"]]
            ids = tokenizer.encode(texts)
            yield pd.DataFrame({"id": part["id"], "ids": ids, "n_tokens": list(map(len, ids)),
                                "round_trip": [tokenizer.decode(x) == t for x, t in zip(ids, texts)]})

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(of, f"id {kind}, ids array<int>, n_tokens long, round_trip boolean").withColumnRenamed("id", id_col))
