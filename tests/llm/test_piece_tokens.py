import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

import pyarrow as pa
from cohortkit.llm import piece_tokens as pieces
from tests.llm import odd_rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as file:
        return file.read()


def check(df, model):
    library = SentencePieceProcessor(model_file=PATH)
    rows = df.select("doc_id", "text").collect()
    encoded = pieces.encode(df, model)
    want = [(r.doc_id, None if r.text is None else library.encode(r.text)) for r in rows]
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, pieces.decode(encoded, model).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_ids_equal_the_library_and_decode_to_the_text(spark, sf001, model):
    check(spark.read.parquet(f"{sf001}/documents.parquet").limit(300), model)
    check(odd_rows.documents(spark, [(30, "<s> 日本語 \0a  b   c\r\n\t émoji 👩‍👩‍👧 </s>   "), (31, " "), (32, "ab" * 900 + " " * 70 + "c")]), model)
    assert pieces.encode(odd_rows.empty(spark), model).count() == 0


def test_documents_come_with_ids_and_decoded_text(spark, sf0001, model):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = pieces.encoded_documents(spark, sf0001).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(map(tuple, documents.select("doc_id", "text").collect()))
    assert {r.doc_id: r.ids for r in rows} == {r.doc_id: r.ids for r in pieces.encode(documents, model).collect()}


TEXTS = st.lists(st.text(st.sampled_from("aeinrst hlo  \nTé語👍.,0'") | st.characters(exclude_categories=["Cs"]), max_size=60), min_size=1, max_size=8)


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_any_text(texts):
    with open(PATH, "rb") as file:
        own = pieces.piece_tokens(file.read())
    own.forget()
    words = pieces.units(pa.array(texts, pa.string()))
    ids, sizes = own.ids(words)
    library = SentencePieceProcessor(model_file=PATH)
    assert ids.tolist() == [i for t in texts for i in library.encode(t)]
