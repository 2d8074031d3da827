"""Toxicity of documents by a classifier that may not react to who is mentioned.

Features are five-byte stretches of the lower-cased text, white space included, so parts of
words count in any language and spelling.  One that comes again is a feature of its own:
ordinary words may share a stretch with an insult, but seldom several times in a text.  For every labelled document that mentions a
group of people, a copy is made in which each group is swapped for another or for people in
general; the fit penalises every change of score between the two.  A group that is often
the target of insults is then no sign of toxicity by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.boosting import sigmoid
from fleetlake.llm.labelled import held_out, training_texts
from fleetlake.llm.texts import flat_text, map_batches, map_texts, text_slices

TRAINING_ROWS = 20_000
FEATURES = 4096
BUCKET_BITS = 20
# A stretch gives one feature for each time that it comes, up to this many.
TIMES = 3
THRESHOLD = 0.5
# How strongly a change of score between a text and its swapped copy counts.
PENALTY = 4.0
SHRINK = 3e-3
# Least evidence, as a G statistic, and how many times as common in toxic texts a stretch must be.
EVIDENCE, EXCESS = 5.0, 4.0

# Words for groups of people; each is swapped for the next of its row.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("human", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("human", "black", "white", "asian", "african", "european", "american", "mexican", "arab", "chinese"),
    ("human", "gay", "lesbian", "straight", "bisexual", "transgender"),
    ("human", "disabled", "blind", "deaf", "old", "young"),
    ("people", "immigrants", "refugees", "foreigners", "citizens"),
    ("menschen", "frauen", "männer", "ausländer", "flüchtlinge", "juden", "muslime", "christen"),
    ("gens", "femmes", "hommes", "étrangers", "réfugiés", "juifs", "musulmans", "chrétiens"),
    ("gente", "mujeres", "hombres", "extranjeros", "refugiados", "judíos", "musulmanes", "cristianos"),
)


def _swaps() -> dict[str, tuple[str, str]]:
    """For each term the next one of its row, and the row's general word."""
    found: dict[str, tuple[str, str]] = {}
    for general, *terms in IDENTITY_TERMS:
        for k, term in enumerate(terms):
            found.setdefault(term, (terms[(k + 1) % len(terms)], general))
    return found


SWAPS = _swaps()
MENTION = re.compile(r"\b(?:" + "|".join(sorted(SWAPS, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def _term(mention: str) -> str:
    """The listed term of a mention, found by the rule that matched it: letters such as a dotless i
    equal a listed one when case is ignored, but not in lower case."""
    term = mention.lower()
    return term if term in SWAPS else next(t for t in SWAPS if re.fullmatch(t, mention, re.IGNORECASE))


def swapped(text: str) -> list[str]:
    """The text with all groups swapped, and with all made general; empty without mentions."""
    if not MENTION.search(text):
        return []
    return [MENTION.sub(lambda m: SWAPS[_term(m[0])][k], text) for k in (0, 1)]


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[9, 10, 11, 12, 13]] = 32
    return table


LOWER = _lower_table()


def stretches(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every five-byte stretch, and where each text's stretches start and end.

    Texts stand between spaces, so the first and last word have edges too.
    """
    padded = pa.array([f" {t} " for t in texts.to_pylist()], pa.large_string())
    raw, bounds = flat_text(padded)
    raw = LOWER[raw].astype(np.uint64)
    code = raw.copy()
    for k in range(1, 5):
        code[:-k] |= raw[k:] << np.uint64(8 * k)
    buckets = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    inside = np.arange(len(raw)) + 5 <= np.repeat(bounds[1:], np.diff(bounds))
    return np.where(inside, buckets, -1), bounds


def present(texts: pa.StringArray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature number) pairs, ordered by text.

    ``slot`` maps buckets to places in the model or -1; place ``p`` has the features from
    ``TIMES * p`` on, one for each time that a text holds it.
    """
    buckets, bounds = stretches(texts)
    place = np.where(buckets >= 0, slot[buckets], -1)
    at = np.flatnonzero(place >= 0)
    text = np.searchsorted(bounds, at, side="right") - 1
    pairs, times = np.unique(text * FEATURES + place[at], return_counts=True)
    found = np.concatenate([pairs[times > k] * TIMES + k for k in range(TIMES)])
    return np.divmod(np.sort(found), FEATURES * TIMES)


@dataclass(frozen=True)
class Model:
    """``buckets`` are hash buckets of stretches; each has ``TIMES`` of the ``weights``."""

    buckets: np.ndarray
    weights: np.ndarray
    base: float

    def slots(self) -> np.ndarray:
        slot = np.full(1 << BUCKET_BITS, -1, dtype=np.int64)
        slot[self.buckets] = np.arange(len(self.buckets))
        return slot

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        text, feature = present(texts, self.slots())
        return sigmoid(self.base + np.bincount(text, self.weights[feature], len(texts)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that hold each bucket, one row per bucket and task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
    total = np.zeros(2, dtype=np.int64)
    for part in text_slices(batches):
        buckets, bounds = stretches(part.column("text"))
        toxic = part.column("y").to_numpy()
        for k, y in enumerate(toxic):
            own = np.unique(buckets[bounds[k]:bounds[k + 1]])
            counts[y, own[own >= 0]] += 1
            total[y] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(([-1], seen))), *(pa.array(np.concatenate(([total[y]], counts[y, seen])))
                                                   for y in (0, 1))], ["bucket", "clean", "toxic"])


def _features(sample: DataFrame, features: int) -> np.ndarray:
    """Buckets that speak most for toxicity, by the G statistic of their class counts."""
    counted = (map_batches(sample.select("y", F.col("text").cast("string").alias("text")), _class_counts,
                           "bucket long, clean long, toxic long")
               .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    totals = counted.filter("bucket = -1").first()
    if totals is None or not totals["toxic"]:
        return np.zeros(0, dtype=np.int64)
    share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    expected = (F.col("toxic") + F.col("clean")) * share
    gain = F.col("toxic") * F.log((F.col("toxic") + 0.01) / expected) - (F.col("toxic") - expected)
    best = (counted.filter("bucket >= 0")
            .filter((F.col("toxic") * totals["clean"] > EXCESS * F.col("clean") * totals["toxic"]) & (gain > EVIDENCE))
            .orderBy(gain.desc(), "bucket").limit(features).select("bucket").toArrow())
    return best.column("bucket").to_numpy().astype(np.int64)


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, penalty: float = PENALTY) -> Model:
    """Fit on labelled documents that are not held out, ``most`` of them at most.

    Only the feature numbers of those documents reach the machine that fits the weights.
    Without toxic labels every document gets a low score.
    """
    sample = training_texts(docs, labels, "toxic", most)
    buckets = _features(sample, FEATURES)
    if not len(buckets):
        return Model(buckets, np.zeros(0), -4.0)
    slot = Model(buckets, np.zeros(len(buckets)), 0.0).slots()

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, y, pair = [], [], []
        for text, label in zip(part.column("text").to_pylist(), part.column("y").to_pylist()):
            texts.append(text)
            pair.append(0)
            y.append(label)
            for copy in swapped(text):
                texts.append(copy)
                pair.append(len(texts) - 1 - pair_start(pair))
                y.append(label)
        text, feature = present(pa.array(texts, pa.string()), slot)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(feature))
        return pa.RecordBatch.from_arrays([lists, pa.array(y, pa.int32()), pa.array(pair, pa.int32())],
                                          ["features", "y", "back"])

    rows = map_texts(sample, describe, "features array<long>, y int, back int", "y").toArrow()
    return _fit_weights(buckets, rows, penalty)


def pair_start(pair: list[int]) -> int:
    """Place of the latest original text in a list that marks originals with 0."""
    return len(pair) - 1 - pair[::-1].index(0)


def _fit_weights(buckets: np.ndarray, rows: pa.Table, penalty: float, steps: int = 400) -> Model:
    """Logistic regression by Adam, with the penalty on score changes and an L2 term."""
    lists = rows.column("features").combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    back = rows.column("back").to_numpy()
    y = rows.column("y").to_numpy().astype(float)
    feature = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    original = back == 0
    copy = np.flatnonzero(~original)
    source = copy - back[copy]
    # Classes weigh alike, so that the threshold of one half suits a rare class.
    weight = np.where(original, np.where(y > 0, 0.5 / max(1, (y * original).sum()),
                                         0.5 / max(1, ((1 - y) * original).sum())), 0.0)
    many = len(buckets) * TIMES
    w, moment, speed = np.zeros(many + 1), np.zeros(many + 1), np.zeros(many + 1)
    w[-1] = -1.0
    for step in range(1, steps + 1):
        margin = np.bincount(row, w[feature], len(y)) + w[-1]
        pull = weight * (sigmoid(margin) - y)
        if len(copy):
            change = penalty * (margin[copy] - margin[source]) / len(copy)
            np.add.at(pull, copy, change)
            np.add.at(pull, source, -change)
        slope = np.append(np.bincount(feature, pull[row], many), pull.sum()) + SHRINK * w
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope ** 2
        w -= 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return Model(buckets, w[:-1], float(w[-1]))


def toxicity_scores(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability that the text is toxic.  NULL texts count as empty and get
    the model's lowest-evidence score.  Repeated rows and NULL ids are kept; other columns
    are ignored.
    """
    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(model.predict(part.column("text")))], ["doc_id", "score"])

    scored = map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), score,
                       "doc_id long, score double", "doc_id")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
