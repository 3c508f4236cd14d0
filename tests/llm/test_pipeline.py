"""Each stage of the corpus pipeline on made-up documents with nulls, repeats, ties and no rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages

KIND = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": ["the", "house", "with", "green", "windows", "that", "they", "bought", "should", "weather"], "de": ["das", "haus", "mit", "grünen", "fenstern", "welches", "sie", "kauften", "könnte", "wetter"]}


def prose(lang: str, seed: int, length: int = 40) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=length))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], KIND).repartition(3)


def ids(df) -> Counter:
    return Counter(r.doc_id for r in df.collect())


def test_documents_without_a_known_language_go(spark):
    rows = [(i, prose(lang, i), lang, "a") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, None, "en", "a"), (101, "", None, "a"), (102, "12 34 !", "de", "a"), (103, prose("de", 103), None, None), (0, rows[0][1], "en", "a")]
    kept = ids(stages.keep_known_languages(spark, frame(spark, rows), ""))
    assert kept == Counter([*range(80), 103, 0])


def test_one_document_of_each_text_stays(spark):
    rows = [(1, "same", "en", "a"), (5, "same", "de", "b"), (5, "same", "de", "b"), (3, "Same", "en", "a"), (2, None, "en", "a"), (4, "", "en", "a"), (None, "alone", "en", "a"), (None, "same", "en", "a")]
    kept = stages.drop_exact_copies(spark, frame(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(5, "same"), (3, "Same"), (4, ""), (None, "alone")])


def test_one_document_of_each_class_of_near_copies_stays(spark):
    first = prose("en", 1, 200)
    rows = [(9, first, "en", "a"), (4, first + " indeed", "en", "b"), (7, "so " + first, "en", "b"), (1, prose("de", 2, 200), "de", "a"), (2, None, "en", "a"), (3, "", "en", "a"), (6, "two words", "en", "a")]
    assert ids(stages.drop_near_copies(spark, frame(spark, rows), "")) == Counter([4, 1, 2, 3, 6])


def test_sources_reach_their_shares_in_whole_documents(spark):
    rows = [(i, prose("en", i, 10), "en", "abc"[i % 3]) for i in range(300)] + [(None, prose("en", 300, 10), "en", None), (301, None, "en", "a")]
    taken = stages.mix_to_weights(spark, frame(spark, rows), "")
    size = Counter(r.source for r in taken.collect())
    assert taken.columns == [field.split()[0] for field in KIND.split(", ")]
    assert sum(size.values()) == pytest.approx(1.5 * 301, abs=3)
    assert size["a"] == pytest.approx(200, abs=1)  # weighs most, and no source is taken more than twice
    assert 1 <= size[None] <= 2
    assert max(ids(taken).values()) <= 2


def test_tokens_decode_to_their_texts(spark):
    rows = [(1, prose("de", 1), "de", "a"), (1, prose("de", 1), "de", "a"), (2, None, None, None), (3, "", "en", "a"), (None, "🙂 x", "en", "a")]
    coded = stages.tokenise(spark, frame(spark, rows), "").collect()
    assert len(coded) == len(rows) and all(r.exact for r in coded)
    assert {r.doc_id for r in coded if r.n_tokens == 0} == {2, 3}


@pytest.mark.parametrize("stage", [f for _, f in stages.STAGES], ids=lambda f: f.__name__)
def test_stages_of_no_documents(spark, stage):
    assert stage(spark, frame(spark, []).where(F.lit(True)), "").collect() == []
