"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two similar sets differ in few shingles. Cut the range of shingle hashes into more parts than
they can differ in: then some parts hold the same shingles in both. A document posts the
content of each of its parts, and similar documents share several postings. A part holds a few
shingles, so a passage that many documents quote hardly ever fills one alone, and few documents
meet that are not similar. The number of parts depends on the size of the sets, so each document
posts for its own class of sizes and for the next larger one. Documents with unusually many empty
parts, which tell nothing, also post their first shingles in one order for all.

Documents that share postings are candidates, and every link is verified on the full sets. Each
document is first compared with one pivot: of the documents that share its postings, one that
shares many with others. Where a posting then still spans several groups, links across them are
looked for too: pair by pair if it has few documents, else by what each document changes in the
pivot. Two documents of which one does not link with the pivot can only link if they share such
changes, and are found by the rarest. Few of the thousands of variants of one text so meet, and no
link between groups is lost. Equal sets are one class from the start.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from exposurelens.llm.links import BROADCAST_IDS, components, written

#: Postings that similar sets share at least, unless one has fewer than SMALL_SET shingles.
SHARED_POSTINGS, SMALL_SET = 2, 32
LEAST_SIMILARITY = Fraction("0.7")
#: Documents of one posting that are compared pair by pair at most.
CROWD = 16
#: Documents that one task compares with their pivot at most, about.
GROUP = 1000
ODD = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(ODD)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle as a whole."""
    found = (text or "").encode().lower().split()  # bytes: only A-Z are lowered, only ASCII space splits
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, found)), ">u8").astype(np.uint64)
    size = min(words, len(found))
    shingles = len(found) - size + 1
    total = np.full(shingles, size, np.uint64)
    for i in range(size):
        total += hashes[i:shingles + i] * np.uint64(pow(ODD, i + 1, 1 << 64))
    total = mixed(total)
    total.sort()
    return total[np.r_[True, total[1:] != total[:-1]]]


def digest_of(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class SizeClasses:
    """Classes of set sizes, such that similar sets are in the same class or in neighbouring ones."""

    def __init__(self, share: Fraction):
        self.share = share
        self.less, self.more = share.denominator - share.numerator, share.denominator + share.numerator
        # Up to the first limit, only equal sets are similar. Later classes have (parts, empty parts allowed).
        self.limits, self.parts = [(self.more - 1) // (2 * self.less)], [(0, 0)]

    def number(self, size: int) -> int:
        """The class of sets of this size; it and the next one are then known."""
        while len(self.limits) < 2 or self.limits[-2] < size:
            self.add()
        return bisect_left(self.limits, size)

    def add(self) -> None:
        limit = max(self.limits[-1] + 1, self.limits[-1] * self.share.denominator // self.share.numerator)
        differ = 2 * limit * self.less // self.more  # most shingles that only one of two similar sets has
        parts = differ + (SHARED_POSTINGS if limit >= SMALL_SET else 1)
        smallest, empty = limit * float(self.share) ** 2, 0
        while empty < differ // 3:
            expected = (parts + empty) * np.exp(-smallest / (parts + empty))
            if expected + 3 * np.sqrt(expected) <= empty:
                break
            empty += 1
        self.limits.append(limit)
        self.parts.append((parts + empty, empty))


def postings(shingles: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, int]:
    """The postings of one set of sorted hashes, and how many of them a similar set that is not
    larger shares at least, if the shingles that only one of the two has are added."""
    n, share = len(shingles), classes.share
    if not n:
        return np.zeros(0, np.uint64), 0
    own, found, sparse = classes.number(n), [], False
    values = mixed(shingles)
    for number in (own, own + 1):
        parts, empty = classes.parts[number]
        if not parts:
            continue
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        found.append(mixed(np.add.reduceat(values, starts) + np.uint64(number)))
        sparse |= parts - len(starts) > empty
    if sparse:  # two such sets may share no part but empty ones
        found.append(shingles[:n - -(-share.numerator * n // share.denominator) + SHARED_POSTINGS])
    parts, empty = classes.parts[own]
    return np.concatenate(found) if found else np.zeros(0, np.uint64), 0 if sparse else parts - empty


def ngram_links(docs: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents link if the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``similarity`` (a decimal as text, compared exactly; from 0.7 to 1, since less similar sets would
    take more postings than they have shingles). ``component_id`` is the smallest doc_id
    reachable by links. Texts without words (null, empty, white space) have 0 shingles and link
    with nothing. Rows without doc_id are returned with a null component. Rows that repeat an id
    are returned each; all their links count. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    share = Fraction(similarity)
    if not LEAST_SIMILARITY <= share <= 1:
        raise ValueError(f"similarity must be from {float(LEAST_SIMILARITY)} to 1, not {similarity}")

    def sizes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's set size and digest."""
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int32()), pa.array(map(digest_of, sets), pa.binary())],
                names=["doc_id", "size", "digest"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's set size, digest and postings."""
        classes = SizeClasses(share) if share < 1 else None
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            sizes, digests, found, alike = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(digest_of(shingles))
                posted, most = postings(shingles, classes) if classes else (shingles[:0], 0)
                found.append(posted)
                alike.append(most)
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(alike, pa.int32()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).view(np.int64)))],
                names=["doc_id", "size", "digest", "alike", "postings"])

    # Postings take more room than the texts, so they are made where they are dealt out, and never kept.
    rows = written(docs.mapInArrow(sizes_of, "doc_id long, size int, digest binary"))
    sets = rows.where("doc_id is not null and digest is not null")
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last")
    copies = written(sets.join(first, "digest").where("a != doc_id")
                     .select("a", F.col("doc_id").alias("b"), "digest").distinct())
    # Of equal sets, the first one stands for all.
    others = copies.select(F.col("b").alias("doc_id"), "digest")
    others = F.broadcast(others) if copies.count() <= BROADCAST_IDS // 4 else others
    posted = (docs.where("doc_id is not null")
              .mapInArrow(describe, "doc_id long, size int, digest binary, alike int, postings array<long>")
              .join(others, ["doc_id", "digest"], "left_anti")
              .select(F.explode("postings").alias("posting"), "doc_id", "size", "alike"))
    same = Window.partitionBy("posting")
    shared = written(posted.select("*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"),
                                   F.count("*").over(same).alias("documents"))
                     .where("low != high").drop("low", "high"))

    able = (shared.groupBy("doc_id").agg(F.sum("documents").alias("met"), F.count("*").alias("times"), F.min("size").alias("size"))
            .where((F.col("times") >= SHARED_POSTINGS) | (F.col("size") < SMALL_SET)).select("doc_id", "met"))
    most_met = F.max(F.struct("met", "doc_id", "size", "alike")).over(same)
    shared = written(shared.join(able, "doc_id").withColumn("pivot", most_met).drop("met"))
    star = written(shared.where("doc_id != pivot.doc_id")
                   .groupBy(F.col("doc_id").alias("b"), F.col("pivot.doc_id").alias("a"))
                   .agg(F.count("*").alias("times"), enough("size", "alike", "pivot.size", "pivot.alike", share).alias("enough"))
                   .where("enough").groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("a")).select("a", "b"))
    links = verified(docs, star, words, share).union(copies.select("a", "b"))
    groups = written(components(links))

    # Postings that still span several groups: compare their documents across groups.
    member = (shared.withColumn("pivot", F.col("pivot.doc_id"))
              .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id"))
              .select("*", F.min("component").over(same).alias("low"), F.max("component").over(same).alias("high")))
    member = written(member.where("low != high").drop("low", "high"))
    few = member.where(F.col("documents") <= CROWD)
    across = (few.alias("l").join(few.alias("r"), F.expr("l.posting = r.posting and l.doc_id < r.doc_id "
                                                         "and l.component != r.component"))
              .where(near(F.col("l.size"), F.col("r.size"), share))
              .groupBy(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"))
              .agg(enough("l.size", "l.alike", "r.size", "r.alike", share).alias("enough"))
              .where("enough").select("a", "b"))
    # Any document can be the pivot of a crowd. The one that most were compared with serves many postings.
    followed = star.join(star.groupBy("a").agg(F.count("*").alias("followers")), "a").withColumnRenamed("b", "doc_id")
    crowd = member.where(F.col("documents") > CROWD).select("posting", "pivot", "doc_id", "component")
    hubs = (crowd.join(followed, "doc_id", "left").groupBy("posting")
            .agg(F.max(F.struct(F.coalesce("followers", F.lit(0)).alias("followers"), F.coalesce("a", "pivot").alias("a"))).alias("h"))
            .select("posting", F.col("h.a").alias("a")))
    crowded = written(crowd.join(hubs, "posting").where("doc_id != a")
                      .select("a", F.col("doc_id").alias("b"), "component").distinct())
    more = None
    if crowded.take(1):
        more, changed = sharing_changes(docs, crowded, words, share)
        across = across.union(changed).distinct()
    across = written(across.join(star.union(star.select("b", "a")), ["a", "b"], "left_anti"))
    found = verified(docs, across, words, share)
    more = found if more is None else found.union(more)
    if more.take(1):
        groups = components(links.union(more))
    return (rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def near(left: Column, right: Column, share: Fraction) -> Column:
    """Whether sets of these sizes can be similar."""
    return F.least(left, right) * share.denominator >= F.greatest(left, right) * share.numerator


def enough(size: str, alike: str, other_size: str, other_alike: str, share: Fraction) -> Column:
    """Whether the postings of a group, all shared by two sets, are as many as similar sets share.

    Where an id has several sets, the least that any of them needs counts.
    """
    left, right = F.struct(F.col(size).alias("size"), F.col(alike).alias("alike")), \
        F.struct(F.col(other_size).alias("size"), F.col(other_alike).alias("alike"))
    larger = F.when(F.col(size) == F.col(other_size), F.least(left, right)).otherwise(F.greatest(left, right))
    differ = F.floor((F.col(size) + F.col(other_size)) * (share.denominator - share.numerator)
                     / (share.denominator + share.numerator))
    least = F.when(F.least(size, other_size) < SMALL_SET, 1).otherwise(SHARED_POSTINGS)
    return F.count("*") >= F.min(F.greatest(least, larger["alike"] - differ))


def sharing_changes(docs: DataFrame, pairs: DataFrame, words: int, share: Fraction) -> tuple[DataFrame, DataFrame]:
    """For documents b that have pivot a: their links with it, and candidate pairs across their components.

    Let X and Y be what x and y change in the pivot p. They differ in |X| + |Y| - 2 |X and Y|
    shingles, and link if that is at most c (|x| + |y|), with c = (1 - share) / (1 + share). Unless
    both link with p, they so have to share a change. The rarest one that they share is
    then early in both X and Y, in one order for all, with as many places after it as they have to share.
    """
    less, more = share.denominator - share.numerator, share.denominator + share.numerator

    def changes(pivot: np.ndarray, other: np.ndarray) -> dict | None:
        changed = np.concatenate([other[~among(other, pivot)], pivot[~among(pivot, other)]])
        return {"size": len(other), "linked": len(changed) * more <= (len(pivot) + len(other)) * less,
                "changes": changed.view(np.int64).tolist()}

    found = written(beside_pivots(docs, pairs.select("a", "b"), words, changes,
                                  "size long, linked boolean, changes array<long>")
                    .select("*", F.size("changes").alias("n"), F.xxhash64("changes").alias("set")))
    each = found.join(pairs, ["a", "b"]).select("a", "b", "component", "size", "n", "set", F.explode("changes").alias("change"))
    each = each.withColumn("times", F.count("*").over(Window.partitionBy("a", "change"))).where("times > 1")
    # Changes of one document only are the rarest. They come first, and it is enough to count them.
    own = Window.partitionBy("a", "b", "set")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "change")) - 1
    # A similar set differs in so many shingles at most; the next change is shared.
    early = written(each.withColumn("before", place).where(F.col("before") * share.numerator <= F.col("size") * less))
    has_to_share = f"(l.n + r.n) * {more} - (l.size + r.size) * {less}"  # times 2 * more
    after = lambda side: F.expr(f"({side}.n - {side}.before) * {2 * more} >= {has_to_share}")
    candidates = (early.alias("l").join(early.alias("r"), F.expr("l.a = r.a and l.change = r.change and l.b < r.b "
                                                                 "and l.component != r.component")
                                        & near(F.col("l.size"), F.col("r.size"), share) & after("l") & after("r"))
                  .select(F.col("l.b").alias("a"), F.col("r.b").alias("b")).distinct())
    return found.where("linked").select("a", "b").distinct(), written(candidates)


def beside_pivots(docs: DataFrame, pairs: DataFrame, words: int,
                  compare: Callable[[np.ndarray, np.ndarray], dict | None], schema: str) -> DataFrame:
    """``compare(set of a, set of b)`` for each of the ``pairs`` (a, b, written), without those where it is None.

    Texts travel, not their sets, which take more room. Each pivot a is sent once to every group of
    its documents b, and its documents follow it one by one, so no task holds more than two sets.
    """
    size = pairs.groupBy("a").agg(F.count("*").alias("others"))
    grouped = (pairs.join(size, "a")
               .withColumn("part", F.pmod(F.xxhash64("b"), F.ceil(F.col("others") / GROUP))).select("a", "b", "part"))
    sent = written(grouped.select("a", "part", F.col("b").alias("doc_id"))
                  .union(grouped.select("a", "part", F.col("a").alias("doc_id"))).distinct())
    few = sent.count() <= BROADCAST_IDS // 2
    texts = (docs.join(F.broadcast(sent) if few else sent, "doc_id").select("a", "part", "doc_id", "text")
             .repartition("a", "part").sortWithinPartitions("a", "part", F.col("doc_id") != F.col("a"), "doc_id"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots: dict[int, list[np.ndarray]] = {}  # several sets where rows repeat the pivot's id
        open_group = None
        for batch in batches:
            rows = []
            for a, part, doc, text in zip(*[batch.column(i) for i in range(4)]):
                a, doc, group = a.as_py(), doc.as_py(), (a.as_py(), part.as_py())
                if group != open_group:
                    open_group, pivots = group, {a: []}
                shingles = shingle_set(text.as_py(), words)
                if doc == a:
                    pivots[a].append(shingles)
                    continue
                for pivot in pivots[a]:
                    result = compare(pivot, shingles)
                    if result is not None:
                        rows.append({"a": a, "b": doc, **result})
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    full = f"a long, b long, {schema}" if schema else "a long, b long"
    kind = to_arrow_schema(docs.sparkSession.createDataFrame([], full).schema)
    return texts.mapInArrow(compared, full)


def verified(docs: DataFrame, pairs: DataFrame, words: int, share: Fraction) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def similar(left: np.ndarray, right: np.ndarray) -> dict | None:
        both = int(among(right, left).sum())
        return {} if both * share.denominator >= (len(left) + len(right) - both) * share.numerator else None

    return written(beside_pivots(docs, pairs, words, similar, "").distinct())
