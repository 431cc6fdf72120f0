"""Stages of the corpus pipeline on small tables; all texts and labels are made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline

from .rows import odd_documents, text


@pytest.fixture
def docs(spark):
    """Odd documents with columns whose names the stages might use themselves."""
    return (odd_documents(spark).withColumnRenamed("score", "_quality").withColumnRenamed("key", "_digest")
            .withColumnRenamed("lang", "copies"))


def kept(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_equal_texts_leave_the_largest_id(spark, docs):
    found = corpus_pipeline.keep_one_of_equals(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [2, 3, 5, 6, 8, 9, 10, 11, 12, 13, 15]
    assert set(kept(found)) <= set(kept(docs))


def test_similar_texts_leave_the_smallest_id(spark, docs):
    found = corpus_pipeline.keep_one_of_similar(spark, docs.where("doc_id not in (2, 8, 14)").dropDuplicates(["doc_id"]), "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [1, 4, 5, 6, 7, 9, 10, 11, 12, 15]


def test_mix_takes_whole_documents(spark):
    # One text of a source is far longer than the rest of it, so the mix ends inside it.
    rows = [(i, text(i, 4000 if i == 7 else 20), f"s{i % 4}", i) for i in range(60)] + [(100, None, "s0", 0), (101, "", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy long")
    found = corpus_pipeline.mix_sources(spark, docs, "")
    assert found.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    copies = Counter(r.doc_id for r in found.collect())
    assert all(r.text == texts[r.doc_id] for r in found.collect())
    assert max(copies.values()) == 2 and not {100, 101} & set(copies)
    words = Counter()
    for i, n in copies.items():
        words[i % 4] += n * len(texts[i].split())
    # Sources weigh 5, 2, 1 and 5, within one document of their targets; none gives more than twice its words.
    assert words[0] == words[1] == 600


def test_quality_stage_learns_from_labels(spark, tmp_path):
    good = [(i, "\n".join(text(i * 9 + k, 12).capitalize() + "." for k in range(5))) for i in range(120)]
    junk = [(200 + i, "\n".join("$$ %% ## buy now !!! 1234 ||" for _ in range(3 + i % 5))) for i in range(120)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string").withColumnRenamed("x", "_quality")
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + junk], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {r.doc_id for r in found.collect()} == {i for i, _ in good}


def test_stages_pass_empty_tables_on(spark, docs):
    none = docs.limit(0)
    for stage in (corpus_pipeline.keep_one_of_equals, corpus_pipeline.keep_one_of_similar, corpus_pipeline.mix_sources):
        assert stage(spark, none, "").count() == 0
