"""Stages of the corpus pipeline on rows with null and repeated ids and clashing columns."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, score string, n_words string"
GOOD = (
    "The river runs past the old town and the people who live there walk along it in the evening. "
    "It was a quiet place for a long time, but now there are many visitors from all over the country. "
    "They come to see the bridge and the market, which is open on every day of the week. {}"
)


def _documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, "en", source, 0, "own", "own", "own") for i, text, source in rows], SCHEMA)


def test_rules_and_classifier_keep_columns_and_good_documents(spark, sf001):
    rows = [(1, GOOD.format("One."), "a"), (None, GOOD.format("Two."), None), (1, GOOD.format("Three."), "a"), (2, None, "a"), (3, "", "a"), (4, "@# $ %% " * 40, "b")]
    docs = _documents(spark, rows)
    for stage in (corpus_pipeline.follow_quality_rules, corpus_pipeline.keep_good_documents):
        docs = stage(spark, docs, sf001)
        assert docs.schema == _documents(spark, rows).schema
        assert {(r.doc_id, r.text, r.kept, r.score, r.n_words) for r in docs.collect()} == {(i, t, "own", "own", "own") for i, t, _ in rows[:3]}
        assert stage(spark, docs.where("false"), sf001).count() == 0


def test_sources_reach_their_targets_without_usable_ids(spark, sf001):
    rows = [(None, f"a{k} " * 100, "a") for k in range(10)] + [(5, f"b{k} " * 100, "b") for k in range(10)] + [(k, f"c{k} " * 100, None) for k in range(10)]
    mixed = corpus_pipeline.mix_sources(spark, _documents(spark, rows), sf001)
    assert mixed.columns == _documents(spark, rows).columns
    words = Counter()
    for row in mixed.collect():
        words[row.source] += len(row.text.split())
    # 4500 words by weights 5, 2 and 1; the first source is capped at twice its size
    expected = {"a": 2000, "b": 2500 * 2 / 3, None: 2500 / 3}
    assert all(abs(words[s] - n) <= 100 for s, n in expected.items())


def test_one_document_of_each_group_stays_and_no_texts_are_stored(spark, sf001):
    text = GOOD.format("One.")
    rows = [(7, text, "a"), (None, text, "a"), (3, text + " More", "a"), (3, text + " More", "a"), (3, GOOD.format("").upper()[::-1], "b"), (None, "", "a"), (None, "", "a"), (5, "", "a"), (6, None, "a")]
    docs = _documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[2][:2], rows[4][:2], (None, ""), (5, ""), (6, None)])
    stored = [f for part in (kept, corpus_pipeline.follow_quality_rules(spark, docs, sf001)) for f in part.inputFiles()]
    assert not [f for f in stored if "numbered" in f or "judged" in f]
