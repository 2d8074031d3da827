"""Benchmark passages in training documents, also with other numbers, names and units.

1. **Templates.**  Numbers, units behind numbers, and names become typed placeholders; all
   other words are lower-cased and lose their punctuation.  A question that was asked again
   with new figures has the same template.
2. **Window join.**  The windows that start at each word of a document are hashed and joined
   to all windows of the benchmark, so any ``WINDOW`` words in a row that both share make a
   candidate.  Windows of placeholders alone say nothing and are joined by their real values.
   Items shorter than a window are looked up whole, word for word.
3. **Alignment and slots.**  Each candidate item is laid over the document where a window
   matched.  Inserted and missing words move the rest of an item, so the agreeing words of
   neighbouring places add up.  It counts as a leak when enough of its words agree, or a long
   stretch stands there word for word, and the placeholders in its agreeing stretches are
   filled consistently: equal values stay equal.  Different ones may become equal.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.plans.tables import stage

WINDOW = 5
# Items with fewer words only match texts that consist of them.
SHORTEST = 3
# Window hashes that are sent to every task, at most (8 bytes each); more are joined by shuffling.
MOST_SENT = 20_000_000
# Share of an item's words that must agree in place.
COVERAGE = 0.6
# So many unchanged words in a row are a leak of their own, however long the item is.
PASSAGE = 13
# Places whose agreeing words add up lie this close together, in percent of the item's length.
SHIFT = 50
# A 1 in a row of at least WINDOW of them.
IN_STRETCH = "|".join(f"(?<=1{{{before}}})1(?=1{{{WINDOW - 1 - before}}})" for before in range(WINDOW))

UNITS = ("mm cm m km in ft yd mi miles feet inches meters metres kilometers kilometres mg g kg lb lbs oz grams "
         "kilograms pounds ounces ml l liters litres gallons s sec seconds min minutes h hours days weeks months years "
         "mph kmh kph percent degrees dollars euros cents usd eur w kw kwh j kj v a hz khz mhz ghz kb mb gb tb").split()
NUMBER, UNIT, NAME = "#n", "#u", "#x"


def _marked(text: Column) -> Column:
    """Words parted by single spaces; units behind numbers begin with ``#``, names with ``@``.

    A name of several words is one word here, its parts joined by ``_``.  Other words with a
    capital at the start of a sentence begin with ``~``: they may be names or not.
    """
    text = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[#@_~]", " ")
    # A capital inside a sentence begins a name; the first word of a sentence is one when the
    # text has the same name inside a sentence too.
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", "@")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}@])(?=\p{Lu}\p{Ll})", "~")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    text = F.regexp_replace(text, r"(?<=\p{N})(?=\p{L})|(?<=\p{L})(?=\p{N})", " ")
    text = F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}@~]+", " ")))
    text = F.regexp_replace(text, r"(@[^ ]+) (?=@)", "$1_")
    text = F.regexp_replace(text, rf"(?<=\p{{N}} )(?=(?:{'|'.join(UNITS)})(?: |$))", "#")

    def name_starts(marked: Column) -> Column:
        names = F.array_intersect(F.regexp_extract_all(marked, F.lit("~([^ ]+)"), F.lit(1)),
                                  F.regexp_extract_all(marked, F.lit("@([^ _]+)"), F.lit(1)))
        return F.when(F.size(names) == 0, marked).otherwise(F.regexp_replace(
            marked, F.concat(F.lit("~(?=(?:"), F.array_join(names, "|"), F.lit(")(?: |$))")), F.lit("@")))
    return _with(text, name_starts)


def _with(value: Column, work: Callable[[Column], Column]) -> Column:
    """``work(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), work)[0]


def _plain(marked: Column) -> Column:
    """The marked words without their marks."""
    return F.translate(marked, "#@~", "")


def _template(marked: Column, starts: bool = False) -> Column:
    """The marked words with placeholders for numbers, units and names; as many words as before.

    ``starts`` makes every capitalized word at the start of a sentence a name.
    """
    marked = F.translate(marked, "~", "@" if starts else "")
    for kind, place in ((r"#[^ ]+", UNIT), (r"@[^ ]+", NAME), (r"\p{N}+", NUMBER)):
        marked = F.regexp_replace(marked, kind, place)
    return marked


def _windows(template: Column) -> Column:
    """``(place, hash)`` of the windows that start at each word."""
    def cut(words: Column) -> Column:
        last = F.size(words) - WINDOW
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, WINDOW))
                                                      .alias("hash")))
    return _with(F.split(template, " "), cut)


def _real_values(words: str, place: Column) -> Column:
    """Hash of the words themselves in the window at ``place``."""
    return F.xxhash64(F.slice(words, place + 1, WINDOW))


def _short_copies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Texts that hold items of fewer than ``WINDOW`` words, in the columns of ``leaks``."""
    lengths = [n for n, in items.select(F.size("item")).distinct().collect()]  # fewer than WINDOW numbers
    if not lengths:
        return texts.sparkSession.createDataFrame([], FOUND)
    copies = items.select("item_id", F.size("item").alias("words"), F.array_join("item", " ").alias("copy"))

    def of_length(words: Column, n: int) -> Column:
        places = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.struct(
            i.alias("first_word"), F.array_join(F.slice(words, i + 1, n), " ").alias("copy")))
        return F.when(F.size(words) >= n if n >= SHORTEST else F.size(words) == n, places)

    def runs(words: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*[of_length(words, n) for n in lengths])))
    found = texts.select("doc_id", F.explode(_with(F.split(_plain(_marked(F.col("text"))), " "), runs)).alias("run"))
    return (found.select("doc_id", "run.*").join(copies, "copy").groupBy("doc_id", "item_id", "words")
            .agg(F.min("first_word").alias("first_word"))
            .select("doc_id", "item_id", "first_word", "words", F.col("words").alias("agreeing"), F.lit(1.0).alias("coverage"),
                    F.lit(0).alias("changed_slots")))


FOUND = "doc_id long, item_id long, first_word int, words int, agreeing int, coverage double, changed_slots int"


def _more_agreeing(a: Column, b: Column) -> Column:
    """Order of places: most agreeing words first, then by place in the document."""
    def rank(place: Column) -> Column:
        return F.struct(F.length(F.translate(place["same"], "12", "")), place["first_word"])
    return F.when(rank(a) < rank(b), -1).when(rank(a) > rank(b), 1).otherwise(0)


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, first_word, words, agreeing, coverage, changed_slots`` of every leak.

    One row per document and item: the place with most agreeing words, the first of equals.
    ``first_word`` is where the item begins or would begin, ``words`` the item's length, and
    ``changed_slots`` counts placeholders in agreeing stretches with another value than in the benchmark.  Items of
    fewer than ``WINDOW`` words match word for word, those of fewer than ``SHORTEST`` only texts that
    consist of them.  NULL texts and texts without words never match.  Rows with a NULL id are ignored; of rows that share an id each text is searched.  Other columns
    are ignored.
    """
    items = benchmark.filter("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), _marked(F.col("text")).alias("marked"))
    items = stage(items.select("item_id", F.split(_plain(F.col("marked")), " ").alias("item"),
                               F.split(_template(F.col("marked")), " ").alias("item_template"),
                               F.split(_template(F.col("marked"), starts=True), " ").alias("item_names"))
                  .filter(F.col("item")[0] != "").dropDuplicates(["item_id", "item"]), "benchmark-templates")
    short, items = items.filter(F.size("item") < WINDOW), items.filter(F.size("item") >= WINDOW)
    # A document may show that the first word of a sentence is a name where the item does not.
    bare = F.forall(F.slice("words", F.col("w.place") + 1, WINDOW), lambda w: w.isin(NUMBER, UNIT, NAME))
    known = stage(items.select("item_id", "item", F.explode(F.array("item_template", "item_names")).alias("words"))
                  .select("item_id", "item", "words", F.explode(_windows(F.array_join("words", " "))).alias("w"))
                  .select("item_id", F.col("w.place").alias("at"), F.col("w.hash").alias("hash"),
                          F.when(bare, _real_values("item", F.col("w.place"))).alias("real")).distinct(),
                  "benchmark-windows")
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = (texts.select("doc_id", _template(_marked(F.col("text"))).alias("template"))
               .select("doc_id", F.explode(_windows(F.col("template"))).alias("w"))
               .select("doc_id", F.col("w.place").alias("place"), F.col("w.hash").alias("hash")))
    hashes = known.groupBy("hash").agg(F.max(F.col("real").isNotNull()).alias("bare"))
    few = known.count() <= MOST_SENT
    # Nearly all windows end at this join, which moves none of them while the benchmark is small.
    met = stage(windows.join(F.broadcast(hashes) if few else hashes, "hash"), "leak-windows")
    # Written ids have a known size: few are sent to every task, many are joined by shuffling.
    bare_places = stage(met.filter("bare").groupBy("doc_id").agg(F.collect_set("place").alias("places")), "bare-places")
    places = (texts.join(bare_places, "doc_id")
              .select("doc_id", "places", F.split(_plain(_marked(F.col("text"))), " ").alias("doc"))
              .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                  p.alias("place"), _real_values("doc", p).alias("real")))).alias("w")).select("doc_id", "w.*"))
    offset = (F.col("place") - F.col("at")).alias("first_word")
    candidates = stage(met.filter("not bare").join(known, "hash").select("doc_id", "item_id", offset)
                       .union(places.join(known, "real").select("doc_id", "item_id", offset)).distinct(), "leak-candidates")
    found = (texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
             .select("doc_id", _marked(F.col("text")).alias("marked"))
             .select("doc_id", F.split(_plain(F.col("marked")), " ").alias("doc"),
                     F.split(_template(F.col("marked")), " ").alias("doc_template")))
    pairs = found.join(candidates, "doc_id").join(items, "item_id")

    def at(words: str, place: Column) -> Column:
        return F.get(F.col(words), place)

    def flags(doc: str, *item: str) -> Column:
        """A ``1`` for each word of the item that agrees in place, in any of its forms, else a ``0``."""
        return F.array_join(F.transform("places", lambda k: F.when(
            at(doc, F.col("first_word") + k).isin(*[at(form, k) for form in item]), "1").otherwise("0")), "")

    laid = (pairs.withColumn("places", F.sequence(F.lit(0), F.size("item") - 1))
            .select("doc_id", "item_id", F.xxhash64("doc").alias("text"), "item", "item_names", "places",
                    F.floor(100 * F.col("first_word") / F.size("item")).alias("percent"),
                    # Agreeing words in a stretch of at least WINDOW become a 2; others may agree by chance.
                    F.struct(F.regexp_replace(flags("doc_template", "item_template", "item_names"), IN_STRETCH, "2")
                             .alias("same"), "first_word",
                             flags("doc", "item").alias("unchanged"),
                             F.transform("places", lambda k: at("doc", F.col("first_word") + k)).alias("found"))
                    .alias("place")))
    near = F.collect_set("place").over(Window.partitionBy("doc_id", "item_id", "text").orderBy("percent")
                                       .rangeBetween(0, SHIFT))
    # An item is judged at each place alone and together with the places behind it.
    joint = (laid.withColumn("near", near)
             .withColumn("near", F.explode(F.array_distinct(F.array(F.array("place"), F.col("near")))))
             .withColumn("near", F.array_sort("near", _more_agreeing)))
    # Each word of the item belongs to the place with most agreeing words where it agrees itself.
    owned = F.filter(F.transform("places", lambda k: F.struct(k.alias("k"), F.get(F.filter(
        "near", lambda p: p["same"].substr(k + 1, F.lit(1)) != "0"), F.lit(0)).alias("place"))),
        lambda w: w["place"].isNotNull())
    slots = F.transform(
        F.filter("owned", lambda w: at("item_names", w["k"]).startswith("#")
                 & (w["place"]["same"].substr(w["k"] + 1, F.lit(1)) == "2")),
        lambda w: F.struct(at("item", w["k"]).alias("asked"), F.get(w["place"]["found"], w["k"]).alias("found")))
    judged = (joint.withColumn("owned", owned).withColumn("slots", slots)
              .filter(F.size(F.array_distinct("slots")) == F.size(F.array_distinct(F.col("slots.asked"))))
              .select("doc_id", "item_id", F.col("owned")[0]["place"]["first_word"].alias("first_word"),
                      F.size("item").alias("words"), F.size("owned").alias("agreeing"),
                      F.exists("near", lambda p: p["unchanged"].contains("1" * PASSAGE)).alias("passage"),
                      F.size(F.filter("slots", lambda s: s["asked"] != s["found"])).alias("changed_slots")))
    best = (judged.filter((F.col("agreeing") >= coverage * F.col("words")) | F.col("passage"))
            .groupBy("doc_id", "item_id")
            .agg(F.min(F.struct((-F.col("agreeing")).alias("rank"), "first_word", "words", "agreeing",
                                "changed_slots")).alias("b")))
    return best.select("doc_id", "item_id", "b.first_word", "b.words", "b.agreeing",
                       (F.col("b.agreeing") / F.col("b.words")).alias("coverage"), "b.changed_slots").union(_short_copies(texts, short))
