"""Every stage of the corpus pipeline on documents made up for the tests, odd ones included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SOUNDS = {"en": ["wh", "th", "ea", "ing"], "de": ["sch", "ei", "ung", "tz"], "fr": ["eau", "oi", "que", "é"]}


def prose(seed, lang="en", n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(1)
    rows = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    insults = ["vilewretch", "foulscum"]  # made up: stand for toxic words
    rows += [(i, " ".join(rng.sample([*prose(i).split(), *insults * 6], 90)), "en") for i in range(200, 240)]
    rows += [
        (300, " ".join(prose(300, lang, 40) for lang in SOUNDS), None),  # three languages in equal parts
        (301, None, None),
        (302, "", "en"),
        (303, "12 34 !", "en"),
        (305, prose(0) + " whthea", "en"),  # nearly document 0
        (306, prose(306), "en"),
        (306, prose(306), "en"),
        (307, prose(307) + " " + prose(999) + " " + prose(308), "en"),  # holds the benchmark item
        (None, prose(309), "en"),
    ]
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 240)) for i in [*range(120), *range(200, 230)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(999)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def kept(stage, spark, docs, tables):
    out = stage(spark, docs, tables)
    assert out.schema.simpleString() == docs.schema.simpleString()
    return sorted((r.doc_id is None, r.doc_id) for r in out.collect())


def ids(rows):
    return [i for _, i in rows]


def test_only_texts_without_language_go(spark, docs, tables):
    found = ids(kept(pipeline.keep_known_languages, spark, docs, tables))
    assert set(range(120)) | {300, 305, 306, 307} <= set(found)
    assert not {301, 302, 303, None} & set(found) and found.count(306) == 2


def test_toxic_texts_go(spark, docs, tables):
    found = ids(kept(pipeline.drop_toxic, spark, docs, tables))
    assert not set(range(200, 240)) & set(found)
    assert set(range(120)) | {300, 301, 302, 303, 306, None} <= set(found)


def test_one_of_each_group_stays(spark, docs, tables):
    found = ids(kept(pipeline.drop_near_duplicates, spark, docs, tables))
    assert found.count(306) == 1 and 0 in found and None not in found
    assert len({301, 302} & set(found)) == 1  # texts without words are alike
    assert set(range(120)) <= set(found)


def test_texts_with_benchmark_items_go(spark, docs, tables):
    found = ids(kept(pipeline.drop_benchmark_leaks, spark, docs, tables))
    assert 307 not in found and set(range(120)) <= set(found)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]], ids=[n for n, _ in pipeline.STAGES[:-1]])
def test_an_empty_table_stays_empty(spark, docs, tables, stage):
    assert kept(stage, spark, docs.limit(0), tables) == []


def test_stages_follow_each_other(spark, tables):
    encoded = pipeline.run(spark, tables)
    found = {r.doc_id for r in encoded.collect()}
    assert {1, 2, 300, 306} <= found and not {301, 303, 307, None} & found
