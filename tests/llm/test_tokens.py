"""Encoding, compression and counting of token ids: round trips and the tokenizers' own results."""

from __future__ import annotations

import json
import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from edrlens.llm import sentence_pieces, token_codec, token_counts
from edrlens.llm.byte_bpe import ByteBpeEncoder, read_tokenizer

TEXTS = [
    None, "", " ", "a  b", " x", "x ", "\t\n a", "a \n b", "日本語 テキスト ☃", "🎉🎉 a", "don't 'll <|endoftext|> <s>",
    "a b\x1cc \x1c d", "word " * 5000, "same text", "same text", "x   y    z",
]


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")


def test_compressed_tokens_come_back_in_order(spark, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    token_codec.write_tokens(documents(spark).repartition(5), str(tmp_path / "t"), path, end_id=2, page_tokens=3000)
    got = token_codec.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert len(got) == len(TEXTS)
    for row, text in zip(got, TEXTS, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        assert row.ids_crc32 == crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_an_empty_token_table(spark, tmp_path):
    token_codec.write_tokens(documents(spark, []), str(tmp_path / "t"), tokenizer("byte_bpe_50k.json"), end_id=2)
    assert token_codec.read_tokens(spark, str(tmp_path / "t")).count() == 0


@pytest.mark.parametrize("kind", ["none", "one", "zeros", "random", "skewed", "repeated", "large"])
def test_any_ids_survive_compression(kind):
    random = np.random.default_rng(3)
    ids = {
        "none": np.zeros(0, int), "one": np.array([9]), "zeros": np.zeros(5000, int), "random": random.integers(0, 50257, 7001),
        "skewed": random.zipf(1.2, 9000) % 50000, "repeated": np.tile(random.integers(0, 50000, 37), 300), "large": random.integers(0, 2**31 - 1, 4097),
    }[kind]
    data, sizes = token_codec.compress(ids)
    assert (token_codec.decompress(data, sizes, len(ids)) == ids).all()
    if kind == "repeated":
        assert len(data) < len(ids) / 2


def test_frequent_ids_take_little_space():
    """Ids that nothing before them predicts take about as many bits as their frequencies allow."""
    random = np.random.default_rng(4)
    often, seldom = random.integers(0, 50000, 64), random.integers(0, 50000, 20000)
    ids = np.where(random.random(200_000) < 0.9, random.choice(often, 200_000), random.choice(seldom, 200_000))
    data, sizes = token_codec.compress(ids)
    assert (token_codec.decompress(data, sizes, len(ids)) == ids).all()
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(data) / len(ids) < 1.2 * -(shares * np.log2(shares)).sum()


def test_more_different_ids_than_have_a_place_of_their_own():
    ids = np.r_[np.arange(70_000) * 30_011 % (2**31 - 1), np.full(9000, 5), 2**31 - 1]
    data, sizes = token_codec.compress(ids)
    assert (token_codec.decompress(data, sizes, len(ids)) == ids).all()


def test_new_words_are_encoded_together():
    """The library takes longer for each text than for a word, so it gets few texts."""
    encoder, given = ByteBpeEncoder(read_tokenizer(tokenizer("byte_bpe_50k.json"))), []
    each = encoder._encode_each
    encoder._encode_each = lambda texts: given.extend(texts) or each(texts)
    text = " ".join(f"word{i}é" for i in range(5000))
    ids, counts = encoder(pa.array([text, None, text]))
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert (ids.tolist(), counts.tolist()) == (want * 2, [len(want), 0, len(want)])
    assert len(given) < 200


def test_white_space_of_any_kind_is_encoded_as_the_library_does():
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u2014", "a", "é", "'s", "12", "か", "<|endoftext|>"]
    random = np.random.default_rng(6)
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(3000)]
    encoder = ByteBpeEncoder(read_tokenizer(tokenizer("byte_bpe_50k.json")))
    ids, counts = encoder(pa.array(texts))
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_a_tokenizer_that_changes_texts_first():
    """Its ids do not stand for the bytes of the text, so words are encoded one by one."""
    definition = json.loads(read_tokenizer(tokenizer("byte_bpe_50k.json")))
    definition["normalizer"] = {"type": "NFD"}
    encoder, text = ByteBpeEncoder(json.dumps(definition)), "é à la carte, déjà vu"
    assert encoder(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_damaged_block_is_named():
    data, sizes = token_codec.compress(np.arange(5000))
    sums = np.array([crc32(data[b - s : b]) for b, s in zip(np.cumsum(sizes), sizes, strict=True)])
    # One byte of the second block is deliberately corrupted.
    broken = bytearray(data)
    broken[sizes[0] + 5] ^= 1
    with pytest.raises(ValueError, match="block 1 "):
        token_codec.read_page(bytes(broken), sizes, sums, 5000)


def test_pieces_match_the_library_and_decode_to_the_text(spark):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    raw = sentence_pieces.read_model(tokenizer("piece_bpe_32k.model"))
    # The library cuts by score only for unigram models, so the same pieces are declared as one.
    model = model_pb2.ModelProto()
    model.ParseFromString(raw)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    got = sentence_pieces.encode_and_check(documents(spark), raw).orderBy("doc_id").collect()
    for row, text in zip(got, TEXTS, strict=True):
        assert row.round_trip
        assert row.n_ids == len(row.ids)
        if len(text or "") < 100:  # the library adds scores in single precision
            assert row.ids == library.encode(text or "")
    encoded = sentence_pieces.encode_texts(documents(spark), raw)
    decoded = sentence_pieces.decode_texts(encoded, raw, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.text for r in decoded] == [t or "" for t in TEXTS]
    assert sentence_pieces.encode_and_check(documents(spark, []), raw).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_counts_do_not_depend_on_where_blocks_end(spark, tmp_path, block):
    end = 9
    files = {
        "a": [1, 2, end, end, 3, 4, 5, 6, 7, 8, end], "b": [1, 2, 3], "c": [end], "d": [], "e": [1] * 10 + [end, 2],
    }
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / f"{name}.bin")
    got = token_counts.count_document_tokens(token_counts.list_token_files(spark, str(tmp_path)), end, block_tokens=block).orderBy("path", "document").collect()
    want = []
    for name, ids in files.items():
        start = number = 0
        for at, token in enumerate(ids):
            if token == end or at == len(ids) - 1:
                want.append((name, number, start, at + 1 - start, token == end))
                start, number = at + 1, number + 1
    assert [(os.path.basename(r.path)[0], r.document, r.start, r.n_tokens, r.ended) for r in got] == want


def test_half_a_token_is_an_error(spark, tmp_path):
    (tmp_path / "x.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within a token"):
        token_counts.count_document_tokens(token_counts.list_token_files(spark, str(tmp_path)), 9).collect()


def test_only_listed_files_count(spark, tmp_path):
    for name in ("kept", "left_by_another_attempt"):
        np.array([1, 2, 9, 3, 9], "<u2").tofile(tmp_path / f"{name}.bin")
    files = token_counts.list_token_files(spark, str(tmp_path)).where("path like '%kept.bin'")
    found = token_counts.count_document_tokens(files, 9).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens) for r in found] == [(0, 0, 3), (1, 3, 2)]
