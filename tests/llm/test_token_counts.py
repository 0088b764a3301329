import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tandemhouse.llm.token_counts import count_tokens, document_token_counts, read_model

ODD = [
    None, "", " ", "   ", "▁", "one", "<s>one</s><unk>", "a" * 3000, "ab" * 2000, " " * 2500,
    "\n" * 900, "é一\U0001f600 é ﬁ\x00" * 200, "一二三四五六七八九十" * 300, "aaab" * 700 + " end",
    "\U0001f600" * 900, "\t \n" * 500, "x▁ ▁" * 400,
]


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 4), (64, 16), (300, 40)])
def test_chunks_count_as_the_whole_text(spark, model, chunk, overlap):
    rng = np.random.default_rng(chunk)
    letters = list("abcdeeeettooaainn     .,\n1207éü漢字▁\U0001f642")
    texts = ODD + ["".join(rng.choice(letters, rng.integers(1, 3000))) for _ in range(60)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "id long, text string, text_key string")
    own = SentencePieceProcessor(model_proto=model)
    rows = count_tokens(spark, docs, model, chunk=chunk, overlap=overlap).collect()
    assert len(rows) == len(texts)
    assert {r.text: r.n_tokens for r in rows} == {t: len(own.encode(t or "")) for t in texts}


def test_documents(spark, data_dir, model):
    own = SentencePieceProcessor(model_proto=model)
    root = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in document_token_counts(spark, root).collect():
        n = len(own.encode(texts[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 4096)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(spark, docs, model).collect() == []
