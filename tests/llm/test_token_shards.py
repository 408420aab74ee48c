from __future__ import annotations

import os
import random

import numpy as np
import pytest
from made_up import words
from tokenizers import Tokenizer

from adfunnel.llm import queries, token_shards
from adfunnel.llm.wavelet import WaveletMatrix

PATH = "$TOKENIZER_DIR/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    whole = Tokenizer.from_file(os.path.expandvars(PATH))
    whole.encode_special_tokens = True
    return whole


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    odd = [None, "", " ", "\n\n", "it's we'll 's", "a\t\n b", "x<|endoftext|>y", "😀​ é́\x85ß", "one!  two", "!!!"]
    texts = [" ".join(words(rng, rng.randint(1, 60), rng.choice(["en", "fr", "de"]))) for _ in range(150)]
    rows = list(enumerate([*texts, *odd, " ".join(words(rng, 300_000))]))
    rng.shuffle(rows)
    return [*rows, (None, "no id"), (5, "the same id"), (5, "the same id")]


def test_matrix_equals_the_plain_sequence():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 4097):
        ids = (rng.zipf(1.3, size) % 1000).astype(np.uint32)
        matrix = WaveletMatrix(WaveletMatrix.encode(ids, 10), size)
        places = rng.permutation(size)
        assert np.array_equal(matrix.decode(), ids) and np.array_equal(matrix.access(places), ids[places])
        for token in (0, 1, 2, 999, 5000):
            assert np.array_equal(matrix.find(token), np.flatnonzero(ids == token))
            assert np.array_equal(matrix.count_before(token, np.arange(size + 1)), np.cumsum([0, *(ids == token)]))


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(9)
    encoder = token_shards.Encoder(os.path.expandvars(PATH))
    signs = ["a", "Z", "é", "9", "²", "_", "'", "s", "ll", ".", "#", "(", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", "́", "😀", "中", "​"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(4000)]
    texts[50] = "".join(rng.choices(signs, k=900_000))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text[:20])


def test_words_of_letters_need_only_the_merges(tokenizer):
    rng = random.Random(8)
    letters = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)) if c not in (0xD7, 0xF7)]
    text = " ".join([*letters, *("".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(3000))])
    encoder = token_shards.Encoder(os.path.expandvars(PATH))
    encoder.tokenizer = None
    assert list(encoder.encode([text])) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_shards_hold_every_document(spark, tmp_path, rows, tokenizer):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, start int").repartition(7)
    token_shards.write_shards(docs, f"{tmp_path}/shards", PATH, shard_tokens=1000)
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 5
    found = token_shards.read_documents(spark, f"{tmp_path}/shards").orderBy("start").collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows]
    read = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(read, key=str) == sorted(((i, own) for (i, _), own in zip(rows, ids)), key=str)
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found[:-1])]).tolist()
    for token in (0, 262, 50_000):
        counted = token_shards.count_token(spark, f"{tmp_path}/shards", token).collect()
        assert sorted(map(tuple, counted), key=str) == sorted(((i, own.count(token)) for i, own in read), key=str)
        places = token_shards.find_token(spark, f"{tmp_path}/shards", token).collect()
        assert sorted(map(tuple, places), key=str) == sorted(((i, at) for i, own in read for at, t in enumerate(own) if t == token), key=str)


def test_other_tokenizers_encode_whole_texts(tokenizer):
    path = os.path.expandvars("$TOKENIZER_DIR/word_bpe_49k.json")
    text = "Some Words,  in mixed CASE"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert list(token_shards.Encoder(path).encode([text])) == [np.array(ids, "<u4").tobytes()]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_tokens(spark, str(tmp_path)).count() == 0
