"""Texts that strain single operators; all are made up for this test."""

from pnlcube.llm.pseudonyms import pseudonymised
from pnlcube.llm.quality import text_quality


def test_an_endless_mail_address_is_replaced(spark):
    texts = ["x@a" + ".a" * 8000, "x@a" + ".a" * 1_000_000, "1" * 100_000, "+1 " + "234 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymised(docs, "key of this test").collect()}
    for i in (0, 1):
        assert got[i].n_replaced == 1 and got[i].text.endswith(texts[i][1:]) and got[i].text != texts[i]


def test_tables_of_texts_without_words_have_statistics(spark):
    for texts in ([None, ""], [" \n\n "], ["", "one"]):
        docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        got = text_quality(docs.coalesce(1)).collect()
        assert [r.n_words for r in sorted(got)] == [len((t or "").split()) for t in texts]
        assert not any(r.kept for r in got)
