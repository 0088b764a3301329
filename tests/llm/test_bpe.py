import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tandemhouse.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    import json

    return bpe.WordTokenizer(json.loads(bpe.read_tokenizer()))


# Made up for the test: words, case, marks, special tokens and odd characters.
TEXTS = [
    "", "   \n\t", "Hello there, it's GOOD 12345!!", "ΑΣ ΟΔΟΣ Σ İstanbul ǅ", "a<|endoftext|>b <|startoftext|>",
    "école   x y \x1c \x85", "東京 서울 \U0001f600\U0001f600", "ab" * 4000, "don't we'll 'S they'RE",
]


@pytest.mark.parametrize("text", TEXTS)
def test_same_as_library(library, own, text):
    want = library.encode(text, add_special_tokens=False).ids
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F, exclude_categories=["Cs"]), max_size=60))
def test_random_texts(library, own, text):
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == want


@settings(max_examples=500, deadline=None)
@given(st.text("abcelrst.!", max_size=4), st.text("celr.!", max_size=1), st.integers(1, 40), st.text("abcelrst", max_size=4))
def test_repeated_letters(library, own, head, letter, times, tail):
    text = head + letter * times + tail
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == want


def test_documents(spark, data_dir, library):
    rows = bpe.tokenized_documents(spark, f"{data_dir}/sf0.01").collect()
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_null_text_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, None, "x", 5), (2, "hi", "y", 6)], "doc_id long, text string, ids string, decoded int")
    rows = bpe.decode_ids(bpe.encode_texts(df, "text", bpe.read_tokenizer()), "ids", bpe.read_tokenizer()).collect()
    assert [(r.doc_id, bytes(r.ids) == b"", r.decoded) for r in rows] == [(1, True, ""), (2, False, "hi</w>")]
