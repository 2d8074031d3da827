"""Held-out accuracy of the classifiers, and what the toxicity penalty changes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import boosting, quality, toxicity
from fleetlake.llm.labelled import held_out
from fleetlake.plans.tables import table
from tests.llm.made_up import documents, odd_texts


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4_000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = boosting.fit(x[:3_000], y[:3_000])
    assert ((forest.predict(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.97


def test_trees_match_a_walk_node_by_node():
    x = np.random.default_rng(1).random((500, 4))
    forest = boosting.fit(x, (x.sum(axis=1) > 2).astype(float), trees=7, depth=3)
    for row, score in zip(x[:50], forest.predict(x[:50])):
        total = forest.base
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert np.isclose(score, boosting.sigmoid(np.array(total)))


@pytest.mark.parametrize("module, label, least", [(quality, "quality", 0.95), (toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, tables, module, label, least):
    docs, labels = (table(spark, tables["sf0.1"], name) for name in ("documents", "labels"))
    score = quality.quality_scores if module is quality else toxicity.toxicity_scores
    scored = score(docs, module.fit(docs, labels)).filter("held_out").join(labels, "doc_id")
    right, positive = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.avg(label)).first()
    assert right > max(least, positive, 1 - positive)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for labels in (none, spark.createDataFrame([(2, 1, 1), (3, None, None), (3, 0, 0), (None, 1, 1), (5, 1, 0)],
                                               none.schema)):
        for scored in (quality.quality_scores(docs, quality.fit(docs, labels)),
                       toxicity.toxicity_scores(docs, toxicity.fit(docs, labels))):
            rows = scored.collect()
            assert len(rows) == len(odd_texts())
            assert all(0 <= r["score"] <= 1 for r in rows)
            assert len({r["score"] for r in rows if r["doc_id"] == 3}) == 1
    assert documents(spark, [(k, "") for k in range(20)]).filter(held_out("doc_id")).count() < 20


def test_groups_are_no_sign_of_toxicity(spark):
    """Made-up sentences: half of the insults are never seen twice, and all hit one group."""
    chance = random.Random(1)
    words = "the town has many streets with small shops where they meet every day after work and talk".split()
    rows, labels = [], []
    for k in range(600):
        text = chance.choices(words, k=12)
        if k % 3 == 0:
            text[chance.randrange(6)] = chance.choice(["scumbag", "".join(chance.choices("qxzjkvw", k=7))])
            text[6 + chance.randrange(6)] = "muslims"
        rows.append((k, " ".join(text)))
        labels.append((k, 1, int(k % 3 == 0)))
    rows += [(10_000, "the muslims meet after work and talk"), (10_001, "the people meet after work and talk")]
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    def excess(penalty: float) -> float:
        scored = toxicity.toxicity_scores(docs, toxicity.fit(docs, labels, penalty=penalty))
        score = {r["doc_id"]: r["score"] for r in scored.filter("doc_id >= 10000").collect()}
        return score[10_000] - score[10_001]

    assert excess(0.0) > 0.4
    assert excess(toxicity.PENALTY) < 0.1


def test_mentions_match_whatever_their_case():
    """Letters that equal a listed one only when case is ignored: dotless i, long s, Kelvin sign."""
    for text in ("The as\u0131an team", "A\u017fian food", "ASIAN", "blac\u212a cats", "\u0130MMIGRANTS"):
        assert all(len(t) > 3 and t != text for t in toxicity.swapped(text))
    assert toxicity.swapped("nobody here") == []
