"""Document quality from the text, the site and the section of the site.

The text gives evidence: each of a few measures falls into a band, and labelled documents
say how much likelier good documents are in that band. A site's share of good documents is
then estimated from the evidence of all its documents, and that of each section likewise.
Sites with few documents lean on the share over all sites, sections on their site; how
strongly, the spread between them decides (empirical Bayes). A document's quality is its
evidence on top of the share in its section.

Sites enter as sums and counts, so a site with a third of all documents is one row.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.expressions import let
from exposurelens.llm.labelled import LEARN_DOCUMENTS, labelled_part
from exposurelens.llm.links import stored

#: Band limits of each measure.
MEASURES = {"symbols": (0.002, 0.01, 0.03, 0.08, 0.15), "variety": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75),
            "capitals": (0.02, 0.05, 0.1, 0.3, 0.6), "words": (4, 16, 64, 256, 1024, 4096)}
#: Documents of either label added to every band.
SMOOTHING = 2.0
BROADCAST_SECTIONS = 200_000


def bands(text: Column) -> dict[str, Column]:
    """The band of each measure of a text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.lower(text), " ")
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / length
    values = {"symbols": share(r"""[\p{L}\p{M}\p{N}\s.,;:'"?()-]+"""), "capitals": share(r"[^\p{Lu}]+"),
              "variety": F.size(F.array_distinct(words)) / F.size(words), "words": F.size(words)}
    band = lambda limits: lambda value: reduce(add, ((value >= limit).cast("int") for limit in limits))
    return {name: let(values[name], band(limits)) for name, limits in MEASURES.items()}


def learn_evidence(docs: DataFrame, labels: DataFrame, documents: int = LEARN_DOCUMENTS) -> tuple[dict, float]:
    """Log-odds of each band of each measure, and the share of good documents.

    Learnt from ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) cover. Without
    labels, all bands count alike and half of the documents are taken for good.
    """
    part = labelled_part(docs.select("doc_id", "text"), labels, "quality", documents)
    found = bands(F.col("text"))
    measured = part.select((F.col("quality") > 0).alias("good"), *(b.alias(m) for m, b in found.items()))
    rows = measured.groupBy("good", *MEASURES).count().collect()  # at most the number of band combinations
    total = [sum(r["count"] for r in rows if r["good"] == good) for good in (False, True)]
    odds = {}
    for measure, limits in MEASURES.items():
        size = len(limits) + 1
        for band in range(size):
            bad, good = ((sum(r["count"] for r in rows if r["good"] == g and r[measure] == band) + SMOOTHING)
                         / (total[g] + SMOOTHING * size) for g in (False, True))
            odds[measure, band] = math.log(good / bad)
    return odds, (total[1] + 1) / (sum(total) + 2)


def evidence(text: Column, odds: dict) -> Column:
    tables = {m: F.array(*(F.lit(odds[m, b]) for b in range(len(limits) + 1))) for m, limits in MEASURES.items()}
    return reduce(add, (F.get(tables[m], band) for m, band in bands(text).items()))


def prior_strength(groups: DataFrame, parent: Column) -> float:
    """Documents that the parent's share counts for, by the spread of the groups' shares around it."""
    row = groups.agg(F.count("*").alias("groups"), F.sum("documents").alias("documents"),
                     F.sum(F.pow(F.col("good") - F.col("documents") * parent, 2) / F.col("documents")).alias("spread"),
                     F.sum(parent * (1 - parent) * F.col("documents")).alias("noise")).first()
    if not row["documents"] or row["documents"] <= row["groups"]:
        return 100.0
    noise = row["noise"] / row["documents"]
    between = (row["spread"] - row["groups"] * noise) / (row["documents"] - row["groups"])
    return min(1e4, max(1.0, noise / between - 1)) if between > 0 else 1e4


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """Add ``quality`` (0 to 1, the probability that the document is good) to each row of ``docs``.

    ``site`` and ``section`` are columns of ``docs``, such as the host and the first part of the
    path. Null ones form a site and a section of their own. Null texts are empty texts. An
    existing column ``quality`` is replaced, all others stay.
    """
    odds, good = learn_evidence(docs, labels)
    own = [c for c in docs.columns if c.lower() not in ("quality", "site_key", "section_key", "text_evidence")]
    rows = docs.select(*own, F.xxhash64(F.coalesce(site.cast("string"), F.lit("\0"))).alias("site_key"),
                       F.xxhash64(F.coalesce(site.cast("string"), F.lit("\0")),
                                  F.coalesce(section.cast("string"), F.lit("\0"))).alias("section_key"),
                       evidence(F.col("text"), odds).alias("text_evidence"))
    logit = lambda p: F.log(p / (1 - p))
    probability = lambda z: 1 / (1 + F.exp(-z))
    sections = stored(rows.groupBy("site_key", "section_key")
                      .agg(F.sum(probability(F.col("text_evidence") + logit(F.lit(good)))).alias("good"),
                           F.count("*").alias("documents")))
    sites = sections.groupBy("site_key").agg(F.sum("good").alias("good"), F.sum("documents").alias("documents"))
    leaning = lambda parent, strength: (F.col("good") + strength * parent) / (F.col("documents") + strength)
    sites = sites.select("site_key", leaning(F.lit(good), prior_strength(sites, F.lit(good))).alias("site_share"))
    sections = stored(sections.join(sites, "site_key"))
    strength = prior_strength(sections, F.col("site_share"))
    shares = sections.select("section_key", leaning(F.col("site_share"), strength).alias("share"))
    few = shares.limit(BROADCAST_SECTIONS + 1).count() <= BROADCAST_SECTIONS
    return (rows.join(F.broadcast(shares) if few else shares, "section_key")
            .select(*own, probability(F.col("text_evidence") + logit(F.col("share"))).alias("quality")))
