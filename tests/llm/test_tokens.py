"""Encoding, decoding, counting and storing tokens against the tokenizers library."""

import base64
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from starloom.llm import bpe, matrix_bpe, token_counts, token_files

DOCS = "doc_id long, text string, token_ids string"
# Made-up texts that break careless tokenisers.
ODD = ["", " ", "a  b", "x \n y\n\n z  ", "I'll 'S 's", "<|endoftext|>", "a<|endoftext|> b", "aaaa" * 40, "½ ² 日本語 é ́", "\x1c a\x1cb", "ΑΣ İ É", "!!!??", "0\x00"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = " \n\tab'sTthe!,1½é日Σ" + "<|endoftext|>"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 50))) for _ in range(3000)]


def library(name):
    return Tokenizer.from_file(bpe.vocabulary_path(name))


def test_encoder_gives_the_librarys_ids_and_decodes_them(texts):
    tokenizer, path = library(bpe.BYTE_VOCABULARY), bpe.vocabulary_path(bpe.BYTE_VOCABULARY)
    encoder, decoder = bpe.load_encoder(path), bpe.load_decoder(path)
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encoder.encode(text).tolist() == expected.ids, repr(text)
        assert decoder.decode(encoder.encode(text)) == text


def test_encoder_forgets_words_without_changing_ids(texts, monkeypatch):
    path = bpe.vocabulary_path(bpe.BYTE_VOCABULARY)
    known = bpe.load_encoder(path)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    small = bpe.WordCache(bpe.Vocabulary(path), known.encode_words)
    assert all(small.encode(t).tolist() == known.encode(t).tolist() for t in texts[:500])


def test_counter_agrees_with_the_library(texts):
    counter = token_counts.load_counter(bpe.vocabulary_path(token_counts.WORD_VOCABULARY))
    expected = library(token_counts.WORD_VOCABULARY).encode_batch(texts, add_special_tokens=False)
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in expected]


def test_merges_take_the_lowest_rank_first_and_then_the_leftmost():
    ranks = {("a", "a"): 0, ("aa", "b"): 1, ("a", "b"): 2}
    assert token_counts.count_after_merges(list("aaab"), ranks) == 2  # aa, ab
    assert token_counts.count_after_merges([], ranks) == 0


def test_columns_are_replaced_and_nulls_are_empty(spark):
    docs = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (2, "ab ab", "old")], DOCS)
    path = bpe.vocabulary_path(bpe.BYTE_VOCABULARY)
    rows = bpe.with_decoded_text(bpe.with_token_ids(docs, path), path).collect()
    assert [(r.doc_id, r.decoded) for r in rows] == [(1, ""), (2, ""), (2, "ab ab")]
    assert token_counts.with_token_count(docs, bpe.vocabulary_path(token_counts.WORD_VOCABULARY)).agg({"n_tokens": "sum"}).first()[0] == 2
    assert bpe.with_token_ids(docs.limit(0), path).count() == 0


def test_token_files_keep_every_document_in_order(spark, tmp_path, prose):
    rows = [(i, prose(1 + i * 7 % 900, i), None) for i in range(60)] + [(7, None, None), (7, "again!", None), (None, "no id", None)]
    path, folder = bpe.vocabulary_path(bpe.BYTE_VOCABULARY), str(tmp_path / "files")
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(3), folder, path, length=64)
    tokenizer, start = library(bpe.BYTE_VOCABULARY), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    read = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    for (doc, text, _), row in zip(expected, read, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with pa.memory_map(files.first().file) as source:
        batch = pa.ipc.open_stream(source).read_next_batch()
        assert batch.schema.field("tokens").type == pa.list_(pa.uint16(), 64) and batch.schema.field("mask").type == pa.list_(pa.bool_(), 64)


def test_no_documents_give_no_files(spark, tmp_path):
    folder = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], DOCS), folder, bpe.vocabulary_path(bpe.BYTE_VOCABULARY))
    assert token_files.read_token_files(spark, folder).count() == 0


def test_matrix_encoder_gives_the_ids_of_both_libraries(texts):
    path = bpe.vocabulary_path(matrix_bpe.RANKS)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library_of_ranks = tiktoken.Encoding("ranks", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    long_pieces = ["a" * n for n in range(250, 270)] + ["".join(rng.choice("abcdeth") for _ in range(2000)) for _ in range(5)] + ["aab" * 300]
    encoder, tokens = matrix_bpe.load_encoder(path), matrix_bpe.token_bytes(path)
    for text, packed in zip(texts + long_pieces, encoder.encode(texts + long_pieces)):
        assert np.frombuffer(packed, np.int32).tolist() == library_of_ranks.encode_ordinary(text), repr(text)
        assert matrix_bpe.decode(packed, tokens) == text.encode()
    tokenizer = library(bpe.BYTE_VOCABULARY)
    packed = matrix_bpe.load_encoder(bpe.vocabulary_path(bpe.BYTE_VOCABULARY)).encode(texts + long_pieces)
    for text, ids in zip(texts + long_pieces, packed):
        assert np.frombuffer(ids, np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_fast_and_full_patterns_cut_alike():
    common = [chr(c) for c in range(0x250) if matrix_bpe.COMMON_TEXT.fullmatch(chr(c))]
    assert len(common) > 500
    for char in common:
        for text in (f"a{char}1 {char}{char}!", f"{char} b", f" {char}", f"'s{char}  {char}"):
            assert matrix_bpe.COMMON_PIECES.findall(text) == matrix_bpe.ALL_PIECES.findall(text), repr(text)


def test_matrix_encoder_forgets_pieces_without_changing_ids(texts, monkeypatch):
    path = bpe.vocabulary_path(matrix_bpe.RANKS)
    expected = matrix_bpe.load_encoder(path).encode(texts[:600])
    monkeypatch.setattr(matrix_bpe, "REMEMBERED", 10)
    small = matrix_bpe.MatrixEncoder.from_ranks(path)
    assert [ids for i in range(0, 600, 50) for ids in small.encode(texts[i:i + 50])] == expected


def test_one_pass_replaces_text_by_ids_and_decoded_text(spark):
    docs = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (2, "ab ab", "old"), (None, "é" * 30_000, "old")], DOCS)
    for encode, name in ((bpe.with_round_trip, bpe.BYTE_VOCABULARY), (matrix_bpe.with_tokens, matrix_bpe.RANKS)):
        out = encode(docs, bpe.vocabulary_path(name))
        assert out.columns == ["doc_id", "token_ids", "decoded"]
        rows = [(r.doc_id, r.decoded if isinstance(r.decoded, str) else r.decoded.decode()) for r in out.collect()]
        assert rows == [(1, ""), (2, ""), (2, "ab ab"), (None, "é" * 30_000)]
        assert encode(docs.limit(0), bpe.vocabulary_path(name)).count() == 0
