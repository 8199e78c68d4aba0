"""The jobs over a folder of tables: their columns, folds and limits."""

import zlib

import pytest

from msgflow.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A few documents made up for the test, in two invented languages."""
    root = str(tmp_path_factory.mktemp("tables"))
    words = {"aa": "abe dico lane nobi", "bb": "zork tusk ruzt okts"}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        own = words[lang].split()
        text = " ".join(own[(i * k) % 4] for k in range(1, 40)) + (" vilespeak" if i % 5 == 1 else "")
        # Labels of the parts that are held out are wrong, so that learning from them would show.
        seen_lang, seen_toxic = zlib.crc32(b"%d" % i) % 4 != 2, zlib.crc32(b"%d" % i) % 5 != 0
        rows.append((i, text, lang if seen_lang else "xx", int((i % 5 == 1) == seen_toxic)))
    rows.append((400, "word " * 3000, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs.select("doc_id", "text", "lang").write.parquet(f"{root}/documents.parquet")
    docs.where("toxic is not null").select("doc_id", "toxic").write.parquet(f"{root}/labels.parquet")
    return root


def test_languages_are_not_learned_from_the_held_out_part(spark, folder):
    rows = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert len(rows) == 401
    for i in range(400):
        assert rows[i].held_out == (zlib.crc32(b"%d" % i) % 4 == 2) and rows[i].lang_pred == ("aa" if i % 2 else "bb")


def test_toxicity_is_not_learned_from_the_held_out_part(spark, folder):
    rows = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    for i in range(400):
        assert rows[i].held_out == (zlib.crc32(b"%d" % i) % 5 == 0) and rows[i].predicted == (i % 5 == 1)


def test_long_documents_exceed_the_token_limit(spark, folder):
    rows = {r.doc_id: r for r in queries.token_counts(spark, folder).collect()}
    assert rows[400].n_tokens == 3000 and [i for i, r in rows.items() if r.over_limit] == [400]


def test_languages_of_an_empty_table_and_without_labels(spark, tmp_path):
    rows = [(1, "some text", None), (2, None, "aa"), (3, "12", None)]
    for name, some in (("none", []), ("unlabelled", rows)):
        spark.createDataFrame(some, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert queries.languages(spark, f"{tmp_path}/none").collect() == []
    got = queries.languages(spark, f"{tmp_path}/unlabelled").orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in got] == [("und", 0, False), ("und", 0, True), ("und", 0, True)]
