"""Language identification on held-out rows, and on texts that only other evidence can settle."""

from framelake.llm import languages


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = {r.doc_id: r.lang for r in docs.collect()}
    hidden = docs.selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, lang) lang", "source", "1 host", "2 prior")
    got = languages.identify(hidden).collect()
    assert len(got) == len(labels)
    held = [r for r in got if r.doc_id % 3 == 0]
    assert sum(r.language == labels[r.doc_id] for r in held) > 0.95 * len(held)
    assert sum(r.accepted for r in got) > 0.98 * len(got)


def test_pages_by_markup_and_host(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = languages.page_evidence(pages)
    want = {r.doc_id: r.lang for r in rows.collect()}
    got = languages.identify(rows).collect()
    assert len(got) == len(want)
    assert sum(r.language == want[r.doc_id] for r in got) > 0.9 * len(got)


def test_host_settles_short_texts(spark):
    german = "der die und nicht einheit schlich ung keit über straße "
    spanish = "que los las ción para donde está mañana llama "
    rows = [(i, german * 5, "de", "a.example.de") for i in range(40)]
    rows += [(i + 40, spanish * 5, "es", "b.example.es") for i in range(40)]
    rows += [(100, "x", None, "a.example.de"), (101, "x", None, "b.example.es"), (102, "x", None, "new.example.es")]
    rows += [(103, "12 345", "de", None), (104, None, None, None), (None, "", "xx", ""), (105, german * 30000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in languages.identify(docs).collect()}
    assert [got[i].language for i in (100, 101, 102, 105)] == ["de", "es", "es", "de"]
    assert not (got[103].accepted or got[104].accepted or got[None].accepted)
    kept = languages.keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(80), 100, 101, 102, 105, None}


def test_nothing_declared(spark):
    docs = spark.createDataFrame([(1, "abc", None, "s")], "doc_id long, text string, lang string, source string")
    assert [tuple(r) for r in languages.identify(docs).collect()] == [(1, None, 0.0, None, None, False)]
    assert languages.identify(docs.limit(0)).count() == 0


def test_rare_declared_language(spark):
    english, finnish = "the and that which there with from this ", "että hän oli mutta kaikki sitten joka tämä "
    rows = [(i, english * 3 + str(i), "en", "a.example") for i in range(3000)]
    rows += [(3000 + i, finnish * 3 + str(i), "fi", "a.example") for i in range(3)]
    rows += [(4000, english * 3, "eng", "a.example"), (4001, finnish * 2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in languages.identify(docs, training_rows=40).collect()}
    assert [got[i].language for i in (3000, 3001, 3002, 4001)] == ["fi"] * 4
    assert all(got[i].language == "en" and got[i].accepted for i in range(3000))


def test_unknown_languages_are_rejected(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null and text is not null")
    labels = {r.doc_id: r.lang for r in docs.collect()}
    for missing in ("de", "en"):
        hidden = docs.selectExpr("doc_id", "text", f"nullif(lang, '{missing}') lang", "source")
        got = languages.identify(hidden).collect()
        wrong = [r for r in got if labels[r.doc_id] == missing]
        assert wrong and sum(r.accepted for r in wrong) < 0.02 * len(wrong)
        assert sum(r.accepted and r.language == labels[r.doc_id] for r in got) > 0.98 * (len(got) - len(wrong))
