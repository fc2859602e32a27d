"""Held-out accuracy of the learned text models, and their results on odd rows."""

from cohortkit.llm import language_filters as language
from cohortkit.llm import quality_classifier as quality
from tests.llm import odd_rows


def test_quality_separates_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    good, bad = ([r.score for r in rows if labels[r.doc_id] == c] for c in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.9
    assert sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) > 0.9


def test_quality_of_odd_rows(spark):
    docs = odd_rows.documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (12, 0, 0), (99, 1, 1), (None, None, None)], "doc_id bigint, quality int, toxic int")
    for model in (quality.fit(docs, labels), quality.fit(docs, labels.limit(0)), quality.CompressionModel(b"", b"")):
        scored = quality.with_quality(docs, model)
        assert sorted(scored.columns) == sorted(docs.columns)
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.with_quality(odd_rows.empty(spark), model).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) / len(rows) > 0.95


def test_languages_of_odd_rows(spark):
    docs = odd_rows.documents(spark, [(20, "123 !?"), (21, "жук")])
    found = {r.doc_id: r for r in language.predicted(docs, language.fit(docs)).collect()}
    assert len(found) == docs.select("doc_id").distinct().count()
    assert {found[i].lang_pred for i in (4, 5, 6, 20)} == {"und"}
    assert (found[21].lang_pred, found[21].score) == ("en", 0.0)
    untaught = language.predicted(docs, language.fit(odd_rows.empty(spark))).collect()
    assert {r.lang_pred for r in untaught} == {"und"}
    assert language.predicted(odd_rows.empty(spark), language.fit(docs)).count() == 0


def test_every_language_is_learned(spark):
    """Made-up languages, each with words of its own; the later ones have fewer documents."""
    def text(lang, seed):
        words = odd_rows.random.Random(lang)
        own = ["".join(words.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)]
        return " ".join(odd_rows.random.Random(seed).choices(own, k=200))

    rows = [(200 * n + i, text(n, i), f"x{n}") for n in range(130) for i in range(2 if n > 60 else 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(docs)
    new = spark.createDataFrame([(n, text(n, 99)) for n in range(130)], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in language.predicted(new, model).collect()} == {n: f"x{n}" for n in range(130)}
