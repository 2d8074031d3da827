"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from fleetlake.plans.tables import table


def test_stages_keep_columns_and_shrink(spark, tables):
    docs = table(spark, tables["odd"], "documents")
    count = docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, tables["odd"])
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert 0.5 * count < kept.count() <= count, name


def test_one_of_each_group_stays(spark, tables):
    text = "some words that are long enough to be told apart from any other text in this table"
    rows = [(3, text, None), (3, text, None), (2, text.upper(), "b"), (7, "quite another text with its own words", "a"),
            (7, "quite another text with its own words", "a"), (None, text, "n"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, tables["odd"]).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or "") for r in kept) == [(0, "n"), (2, "b"), (7, "a"), (9, "")]


def test_run(spark, tables):
    encoded = corpus_pipeline.run(spark, tables["sf0.001"])
    assert 0 < encoded.count() < table(spark, tables["sf0.001"], "documents").count()
    assert encoded.filter("not restored").count() == 0
