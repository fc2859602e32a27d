import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from tokenizers import Tokenizer

from cohortkit.llm import token_files
from cohortkit.llm.byte_tokens import ByteTokens, parts
from tests.llm import odd_rows


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def plain(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_by_part_equal_the_tokenizer(definition, plain):
    draw = random.Random(3)
    signs = [*map(chr, (9, 10, 13, 28, 32, 32, 0x85, 0xA0, 0x2003, 0x200B, 0x2028, 0x3000, 0xE9, 0x301, 0x6F22, 0x1F642)),
             "  ", "a", "The", "'s", "'ll", "12", "-", "...", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(5000)] + ["", None, " ", "x" * 3000]
    encoder, cut = ByteTokens(definition), parts(pa.array(texts))
    ids, sizes = encoder.ids(cut)
    ends = np.concatenate([[0], np.cumsum(sizes)])[cut.first]
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def expected(rows, plain):
    """Brute force over (doc_id, text) in order."""
    start = 0
    for doc_id, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, token_files.END], "<u4")
        yield doc_id, start, len(ids), zlib.crc32(ids)
        start += len(ids)


def test_files_give_back_every_document(spark, sf0001, definition, plain, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    token_files.write(docs, f"{tmp_path}/plain", definition)
    got = token_files.checksums(token_files.read(spark, f"{tmp_path}/plain")).collect()
    rows = sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())
    assert sorted(map(tuple, got)) == list(expected(rows, plain))

    docs = odd_rows.documents(spark)
    token_files.write(docs, f"{tmp_path}/odd", definition)
    got = token_files.read(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
    texts = sorted((r.doc_id or 0, (r.text or "")) for r in docs.collect())
    assert sorted((r.doc_id or 0, plain.decode(r.ids[:-1])) for r in got) == texts and {r.ids[-1] for r in got} == {token_files.END}

    token_files.write(odd_rows.empty(spark), f"{tmp_path}/empty", definition)
    assert token_files.read(spark, f"{tmp_path}/empty").count() == 0


def test_readers_of_some_documents_skip_row_groups(spark, definition, tmp_path):
    path = f"{tmp_path}/many"
    docs = spark.range(0, 40_000, 2).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    token_files.write(docs, path, definition)
    some = token_files.of_documents(spark, path, [10, 11, 39_998])
    assert sorted(r.doc_id for r in some.collect()) == [10, 39_998]
    assert "PushedFilters: [In(doc_id" in some._jdf.queryExecution().toString()
    names = sorted(tmp_path.glob("many/*.orc"))
    assert sum(pyarrow.orc.ORCFile(name).nrows for name in names) == 20_000
    # Bloom filters make the files larger than the same rows without.
    options = {k: v for k, v in token_files.ORC.items() if "bloom" not in k}
    spark.read.orc(path).write.options(**options).orc(f"{tmp_path}/without")
    size = [sum(f.stat().st_size for f in tmp_path.glob(f"{name}/*.orc")) for name in ("many", "without")]
    assert size[0] > size[1]
