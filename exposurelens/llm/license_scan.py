"""Licence notices in texts, also with a few changed words.

All runs of ``GRAM`` words of the texts are hashed and joined with those of known notices. Where a
text quotes a notice, its hits lie on one diagonal: place in the text minus place in the notice is
the same. Added or missing words move the rest to a neighbouring diagonal, so neighbours are
merged. Places with enough hits are then compared with the notice itself, and of notices found at
one place only the most similar counts.

All of it is column expressions and joins. Texts are read twice: once for the hits, of which few
remain, and once to verify them. Notices are given by the caller and few, so they are broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposurelens.functions.stages import materialized
from exposurelens.llm.expressions import let
from exposurelens.llm.license_texts import NOTICES, PHRASES
from exposurelens.llm.links import stored

#: Between words stand all ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals at most so far apart belong together.
NEAR = 2
#: Share of a notice's runs of words that must be hit before its place is compared.
LEAST_HITS = 0.25
#: Least similarity of a place to the notice, by edited characters.
SIMILAR = 0.85
#: Texts whose places may be broadcast, about 50 MB.
BROADCAST_TEXTS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lowered."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), GAP), "")


def grams(words: Column) -> Column:
    """A hash for every run of ``GRAM`` words."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - GRAM),
                         lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(GRAM)]))
    return F.when(F.size(words) >= GRAM, hashed)


def phrase_places(text: Column, words: Column, phrases: dict[str, str]) -> Column:
    """Where the words of each phrase stand side by side: an array of (start, label)."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        same = lambda i: F.forall(F.array(*[F.get(words, i + j) == part for j, part in enumerate(parts)]),
                                  lambda equal: F.coalesce(equal, F.lit(False)))
        starts = F.filter(F.sequence(F.lit(0), F.size(words)), same)
        found = F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
        # Few texts hold a phrase, so only those are searched word by word.
        return F.when(text.rlike("(?i)" + GAP.join(parts)), found).otherwise(F.array().cast(found_type))

    found_type = "array<struct<start: int, label: string>>"
    return F.flatten(F.array(*[places(phrase, label) for phrase, label in phrases.items()]))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """notice (number), label and words of each notice."""
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), words_of(F.lit(text)).alias("words"))
            for i, (label, text) in enumerate(notices)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def likely_places(texts: DataFrame, notices: DataFrame) -> DataFrame:
    """Per text (id, digest) the places that may quote a notice: an array of (notice, start, end)."""
    known = (notices.select("notice", F.size("words").alias("length"), F.posexplode(grams(F.col("words"))).alias("at", "gram")))
    texts = materialized(texts.select("id", "digest", "text"), words_of(F.col("text")).alias("words"))
    hits = (texts.select("id", "digest", F.posexplode(grams(F.col("words"))).alias("place", "gram"))
            .join(F.broadcast(known), "gram")
            .select("id", "digest", "notice", "length", "place", (F.col("place") - F.col("at")).alias("diagonal"))
            .distinct())  # a text that is repeated under its id counts once
    one = ["id", "digest", "notice", "length"]
    diagonals = hits.groupBy(*one, "diagonal").agg(F.count("*").alias("hits"))
    in_order = Window.partitionBy(*one).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > NEAR, F.lit(True))
    merged = (diagonals.withColumn("apart", apart.cast("int"))
              .withColumn("band", F.sum("apart").over(in_order)).groupBy(*one, "band")
              .agg(F.sum("hits").alias("hits"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high")))
    return (merged.where(F.col("hits") >= LEAST_HITS * (F.col("length") - GRAM + 1))
            .groupBy("id", "digest")
            .agg(F.collect_list(F.struct("notice", F.greatest("low", F.lit(0)).alias("start"),
                                         (F.col("high") + F.col("length")).alias("end"))).alias("places")))


def verified(words: Column, places: Column, notices: list[tuple[str, str]]) -> Column:
    """The places similar to their notice, without those that overlap a more similar one."""
    texts = F.array(*[F.array_join(words_of(F.lit(text)), " ") for _, text in notices])
    labels = F.array(*[F.lit(label) for label, _ in notices])

    def compared(place: Column) -> Column:
        text = F.array_join(F.slice(words, place["start"] + 1, place["end"] - place["start"]), " ")
        alike = let(F.struct(text.alias("text"), F.get(texts, place["notice"]).alias("notice")), lambda both: (
            1 - F.levenshtein(both["text"], both["notice"])
            / F.greatest(F.length(both["text"]), F.length(both["notice"]))))
        return F.struct(place["start"].alias("start"), F.least(place["end"], F.size(words)).alias("end"),
                        F.get(labels, place["notice"]).alias("label"), alike.alias("similarity"))

    similar = F.filter(F.transform(places, compared), lambda place: place["similarity"] >= SIMILAR)
    better = lambda a, b: ((a["start"] < b["end"]) & (b["start"] < a["end"]) & (a["similarity"] > b["similarity"]))
    return let(similar, lambda found: F.filter(found, lambda b: ~F.exists(found, lambda a: better(a, b))))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_words, phrases and notices, one row for each row.

    ``phrases`` are the places where the words of a phrase stand side by side, as (start, label);
    ``notices`` those that quote a notice with few changes, as (start, end, label, similarity).
    Places count words from 0, ends are exclusive. Words are runs of letters, digits and other
    characters beyond ASCII; only A-Z are lowered. Null and empty texts hold nothing. Rows that
    repeat an id and rows without id are searched each. Other columns are ignored, and an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    # What is found depends on the text alone, so ids need not tell all rows apart.
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("digest"))
    places = stored(likely_places(texts, notice_table(spark, notices)))
    few = places.limit(BROADCAST_TEXTS + 1).count() <= BROADCAST_TEXTS
    joined = texts.join(F.broadcast(places) if few else places, ["id", "digest"], "left")
    found = materialized(joined, words_of(F.col("text")).alias("words"))
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        phrase_places(F.col("text"), F.col("words"), phrases).alias("phrases"),
                        F.coalesce(verified(F.col("words"), F.col("places"), notices), F.array()).alias("notices"))
