"""The document pipeline: what each stage keeps, on a small snapshot and on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoopflow.llm.text import read_table


@pytest.fixture(scope="module")
def stages(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stages")
    docs, kept = read_table(spark, sf001, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{folder}/{name}")
        kept.append((docs, spark.read.parquet(f"{folder}/{name}")))
        docs = kept[-1][1]
    return kept


def test_filters_keep_good_documents_unchanged(spark, sf001, stages):
    labels = read_table(spark, sf001, "labels")
    for before, after in stages[:3]:
        assert after.columns == before.columns
        assert after.exceptAll(before).isEmpty()
    good = stages[1][0].join(labels.where("quality = 1"), "doc_id", "left_semi")
    assert stages[1][1].join(good, "doc_id", "left_semi").count() == good.count()
    texts = stages[2][1]
    assert texts.count() == texts.select("text").distinct().count()


def test_mixing_repeats_whole_documents(stages):
    before, after = stages[3]
    assert after.columns == before.columns
    assert after.join(before, "doc_id", "left_anti").isEmpty()
    assert after.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_tokens_restore_every_text(stages):
    before, after = stages[4]
    assert after.count() == before.count()
    assert after.where("NOT restored").isEmpty()


def test_odd_rows_clashing_names_and_empty_tables(spark, sf001):
    schema = ("doc_id long, text string, lang string, source string, n_chars long, kept string, quality_score string, "
              "copies string, document string, size string, taken string, class_id string, token_ids string")
    docs = read_table(spark, sf001, "documents").limit(40)
    for name in schema.split(", ")[5:]:
        docs = docs.withColumn(name.split()[0], F.lit("own"))
    odd = spark.createDataFrame([(9000, None, None, None, None) + ("own",) * 8, (9001, "", "xx", "", 0) + ("own",) * 8,
                                 (9001, "", "xx", "", 0) + ("own",) * 8, (None, "a b " * 90, "en", "s", 1) + ("own",) * 8], schema)
    for frame in (docs.unionByName(odd), docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, frame, sf001)
            assert found.columns == frame.columns, name
            assert {r.kept for r in found.collect()} <= {"own"}, name
        assert corpus_pipeline.tokenize(spark, frame, sf001).count() == frame.count()


def test_rows_without_an_id_or_sharing_one(spark, sf001):
    """Each row without an id is mixed on its own, equal rows together; of rows with one id the first text stays."""
    texts = {"en": ["word " * n for n in (60, 70, 80, 90)], "de": ["wort " * 400]}
    rows = [(None, text, lang, lang) for lang, own in texts.items() for text in own] + [(None, "word " * 60, "en", "en")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert abs(words["de"] - 880 * 5 / 7) <= 400 and abs(words["en"] - 880 * 2 / 7) <= 90
    shared = [(1, "b c d", "en", "s"), (1, "a c d", "en", "s"), (2, "x y z", "en", "s"), (2, "x y z", "en", "s"), (None, "x y z", "en", "s")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(shared, docs.schema), sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "x y z"), (1, "a c d"), (2, "x y z")]
