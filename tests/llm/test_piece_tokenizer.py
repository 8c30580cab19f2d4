"""SentencePiece models in the tokenizers library against SentencePiece itself."""

import os
import random

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as pb

from logspark.llm import piece_tokenizer as P


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(6)
    words = ["the", "The", "token", "straße", "l'été", "汉字", "𝄞", "aaaa", "x=1;", "\n", "\t", "", "", "▁", "<s>", "<0x41>", "\x00", "1234567", "don't"]
    return [None, "", " ", "  ", "a", " a", "a ", "a  b ", "▁a▁ b", "word " * 20000] + \
        [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_bpe_model_matches_and_round_trips(spark):
    own = sentencepiece.SentencePieceProcessor(model_file=model_file())
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in P.encode(docs, model_file()).collect()}
    for i, t in enumerate(texts):
        assert got[i].ids == own.encode(t or ""), t
        assert got[i].n_tokens == len(got[i].ids)
        assert got[i].round_trip or P.MARK in t, t  # the marker itself decodes to a space
    assert P.encode(docs.limit(0), model_file()).collect() == []


def test_rebuilt_bpe_needs_no_help():
    with open(model_file(), "rb") as f:
        tokenizer = P.PieceTokenizer(f.read())
    texts = [t for t in odd_texts() if t]
    ids = tokenizer.encode(texts)
    assert tokenizer.differing == 0
    assert [tokenizer.decode(x) for x in ids] == [t.replace(P.MARK, " ") for t in texts]
    plain = [(x, t) for x, t in zip(ids, texts) if "\x00" not in t][:50]
    assert all(tokenizer.whole.decode(x.tolist(), skip_special_tokens=False) == t.replace(P.MARK, " ") for x, t in plain)


def test_unigram_scores_and_byte_fallback():
    # A made-up vocabulary; nothing is trained.
    model = pb.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = True
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=piece, type=kind)
    for b in range(256):
        model.pieces.add(piece=f"<0x{b:02X}>", type=6)
    for piece, score in (("▁", -3.1), ("a", -3.3), ("b", -3.7), ("ab", -4.2), ("▁ab", -5.3), ("ba", -6.9), ("▁a", -4.9), ("abab", -8.1)):
        model.pieces.add(piece=piece, score=score, type=1)
    proto = model.SerializeToString()
    own, tokenizer, rng = sentencepiece.SentencePieceProcessor(model_proto=proto), P.PieceTokenizer(proto), random.Random(8)
    texts = ["".join(rng.choice("aabb  é") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    assert [x.tolist() for x in tokenizer.encode(texts)] == own.encode(texts)
    assert tokenizer.differing == 0
    assert tokenizer.decode(np.array(own.encode("ab éa"))) == "ab éa"
