"""Piece ids and token-id files against the libraries' own encodings."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedwright.llm.piece_tokenizer import PieceEncoder, encode_documents
from feedwright.llm.queries import tokenizer_file
from feedwright.llm.token_files import bit_planes, from_bit_planes, read_token_files, text_encoder, write_token_files

ODD = [
    None, "", " ", "\n", "a  b\n\nc ", "x \n", "  a", "\tb\t c", " x   y　z\xa0q", "<s> x </s><|endoftext|>",
    "x <|endoftext|> y", "x  <|endoftext|>\n\ny<|endoftext|>z  <|endoftext|><|endoftext|>",
    "a\n\n\nb", "it's 12 don't\r\n  q", "\x00a b", "e\x85 b", "▁x ▁▁y", "日本語 \U0001F600 x",
    'f("x");\r\n  }\r\n', "word " * 30_000, "x" * 5000, " " * 700,
]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]


def test_piece_ids_equal_the_library(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = encode_documents(docs.withColumnRenamed("doc_id", "ids_of"), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.ids_of] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids)


def test_random_strings_of_piece_characters():
    encoder = PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    random = np.random.default_rng(1)
    for letters in ("ab", "etaoin ", "th er\n", "();\r }", "xyzéß1 "):
        texts = ["".join(random.choice(list(letters), n)) for n in range(1, 120)]
        want = encoder.library.encode(texts, add_bos=True, add_eos=True)
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def test_token_files_read_back(spark, texts, scratch_dir):
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    write_token_files(docs.repartition(5), f"{scratch_dir}/ids", tokenizer)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect())
    library = Tokenizer.from_str(tokenizer)
    start = 0
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        ids = np.array(library.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens) == (i * 3, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_ids_of_two_kinds_of_vocabularies():
    random = np.random.default_rng(2)
    letters = [*"etaoin  \n\t.,'s1", "\u00e9", "\u2003", "\x1c", "\u4e2d", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(random.choice(letters, n)) for n in range(120)] + ["a" * 50_000, " " * 50_000 + "x"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = tokenizer_file(name).decode()
        library, encode = Tokenizer.from_str(tokenizer), text_encoder(tokenizer)
        for text in texts:
            assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, os.path.join(scratch_dir, "none"), tokenizer_file("byte_bpe_50k.json").decode())
    assert read_token_files(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_bit_planes_round_trip():
    for n in (0, 1, 7, 8, 1001):
        plane = np.random.default_rng(n).integers(0, 256, n, dtype=np.uint8).tobytes()
        assert from_bit_planes(bit_planes(plane), n) == plane
