import base64
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm import compression_bands as bands
from cohortkit.llm.samples import remainder
from tests.llm import odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            repeated |= set(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), failed)


def check(df):
    want = sorted(((r.doc_id, *counted(r.text)) for r in df.collect()), key=str)
    rows = bands.judged(df).collect()
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in rows), key=str) == want
    assert not any(r.kept and r.base_failed for r in rows)


def test_counts_match_brute_force(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))
    check(odd_rows.documents(spark))
    assert bands.judged(odd_rows.empty(spark)).count() == 0


def test_repetitive_and_random_texts_leave_the_band():
    draw = odd_rows.random.Random(3)
    prose = "".join(draw.choice("etaoinshrdlu") + draw.choice(["", "n", "r", " ", "s "]) for _ in range(6000)).encode()
    texts = [prose, b"again and " * 900, base64.b64encode(os.urandom(9000)), prose + b"spam " * 2000, b"", b"short"]
    assert bands.CompressionLimits().verdicts(texts)[2].tolist() == [True, False, False, False, True, True]
    noise = os.urandom(9000)
    assert not bands.CompressionLimits().verdicts([noise])[2][0]


def test_junk_in_any_part_of_a_text_is_found():
    """The junk is made up: random printable characters and encoded random bytes."""
    draw = odd_rows.random.Random(4)
    printable = bytes(range(33, 127))

    def prose(size):
        return odd_rows.prose(size, draw.random()).encode()[:size]

    for junk in (lambda size: bytes(draw.choices(printable, k=size)), lambda size: base64.b64encode(draw.randbytes(size))[:size]):
        texts = [prose(8192) + junk(4090), junk(4090) + prose(8192), prose(4093) + junk(4093), junk(4093) + prose(4093),
                 prose(1000) + junk(2000) + prose(1000), prose(500) + junk(500)]
        assert not bands.CompressionLimits().verdicts(texts)[2].any()
    assert bands.CompressionLimits().verdicts([prose(size) for size in (100, 256, 300, 1000, 4096, 5000, 8191, 8192, 12_287, 50_000)])[2].all()


def test_short_chinese_prose_passes():
    text = ("人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。人人有资格享有本宣言所载的一切权利和自由,"
            "不分种族、肤色、性别、语言、宗教、政治或其他见解、国籍或社会出身、财产、出生或其他身分等任何区别。").encode()
    assert bands.CompressionLimits().verdicts([text, text[:255], text[:300]])[2].all()


def test_fitted_bands_reject_bad_texts_that_were_not_learned_from(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = remainder("doc_id", 4) == 1
    found = bands.judged(docs, bands.fit(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.7, kept
    assert bands.fit(docs, labels.limit(0)).chunks == tuple(bands.CHUNK_BANDS)


def test_bands_come_from_every_good_text(spark):
    """Seven thousand alike texts and a few dozen others: each of them moves the ends of its band."""
    draw = odd_rows.random.Random(5)
    texts = [odd_rows.prose(300, draw.random())[:300] if n % 100 else "ab " * 100 for n in range(7000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    limits = bands.fit(docs, labels)
    sizes = np.array([len(t.encode()) for t in texts])
    ratio = bands.CompressionLimits().verdicts([t.encode() for t in texts])[0]
    for (least, low, high), below in zip(limits.bands, [*(b[0] for b in limits.bands[1:]), np.inf]):
        own = ratio[(sizes >= least) & (sizes < below)]
        if len(own) >= bands.FEW:
            want = np.quantile(own, [bands.TAIL, 1 - bands.TAIL]) * [1 - bands.SLACK, 1 + bands.SLACK]
            assert np.allclose([low, high], want, atol=2 / bands.STEPS, rtol=0)
