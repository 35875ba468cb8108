"""Toxic passages and a calibrated toxicity score per document.

Learning. Each word gets the log-odds of occurring in a toxic rather than a clean
document. The odds are shrunk by a Dirichlet prior towards those of words with
the same stem (first letters), and these towards the overall rate. A new
inflection of a known insult therefore counts, and a rare word counts little.

Scanning. Words with high log-odds score positive, all others slightly negative.
One linear pass finds every maximal scoring segment, that is, every passage in
which toxic words lie close together.

Calibration. On clean documents, the number of segments that reach a score S in n
words is about K * n * exp(-L * S). K and L are estimated from clean labelled
documents that had no part in learning the words. A segment counts by how far it
exceeds what chance gives in a text of this length. The sum over a document's
segments becomes a probability by logistic regression on the same documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.labelled import LEARN_DOCUMENTS, labelled_part

WORD = re.compile(r"\w+")
STEM_LETTERS = 4
#: Pseudo-documents by which a word leans on its stem, and a stem on all words.
WORD_PRIOR, STEM_PRIOR = 5.0, 20.0
#: Words below the least log-odds score nothing; held-back documents decide which of these it is.
LEAST_LOG_ODDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)
#: Score of a word without toxic log-odds: a passage may hold some 50 of them between two insults.
OTHER_WORD = -0.1
SEGMENT = "array<struct<start: int, end: int, excess: double>>"


@dataclass
class ToxicityModel:
    """Log-odds by word and stem, the chance law of segments and the logistic curve."""

    words: dict[str, float]
    stems: dict[str, float]
    least: float = LEAST_LOG_ODDS[0]
    rate: float = 1e-3
    decay: float = 1.0
    intercept: float = -3.0
    slope: float = 1.0

    def hits(self, text: str) -> tuple[int, list[tuple[int, float, int]]]:
        """Number of words, and (position, log-odds, earlier repeats) of those with toxic log-odds."""
        words = WORD.findall(text.lower())
        stems, n = self.stems, STEM_LETTERS
        found, seen = [], Counter()
        for i, word in enumerate(words):
            if word[:n] in stems and (odds := self.words.get(word, stems[word[:n]])) >= self.least:
                found.append((i, odds, seen[word]))
                seen[word] += 1
        return len(words), found

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and each maximal scoring segment as (first word, end, score)."""
        length, hits = self.hits(text)
        return length, maximal_segments(scored(hits, self.least), OTHER_WORD)

    def evidence(self, length: int, segments: list[tuple[int, int, float]]) -> list[float]:
        chance = math.log(self.rate * max(length, 1))
        return [self.decay * score - chance for *_, score in segments]

    def probability(self, evidence: float) -> float:
        z = self.intercept + self.slope * math.log1p(evidence)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def scored(hits: list[tuple[int, float, int]], least: float) -> list[tuple[int, float]]:
    """Positions and scores of the words with log-odds from ``least``.

    Each repeat of a word counts half of the one before, so one odd word said a hundred
    times is no passage.
    """
    return [(i, odds * 0.5 ** min(repeats, 60)) for i, odds, repeats in hits if odds >= least]


def maximal_segments(hits: list[tuple[int, float]], between: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence that is ``between`` wherever no hit is.

    ``hits`` are (position, positive score) in order. Each segment found is kept with the
    running totals before and at its end; a new one joins those to its left that it improves.
    """
    kept: list[list[float]] = []  # first, end, total before, total at the end
    total, at = 0.0, 0
    for position, score in hits:
        total += between * (position - at)
        new = [position, position + 1, total, total + score]
        total, at = total + score, position + 1
        while True:
            lower = next((j for j in range(len(kept) - 1, -1, -1) if kept[j][2] < new[2]), -1)
            if lower < 0 or kept[lower][3] >= new[3]:
                break
            new[0], new[2] = kept[lower][0], kept[lower][2]
            del kept[lower:]
        kept.append(new)
    return [(int(a), int(b), after - before) for a, b, before, after in kept]


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   documents: int = LEARN_DOCUMENTS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    Without toxic labels the model calls nothing toxic. Labels of repeated ids count
    once, the highest.
    """
    part = labelled_part(docs.where("text is not null").select("doc_id", "text"), labels, "toxic", documents)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                counts[toxic.as_py() > 0].update(set(WORD.findall(text.as_py().lower())))
                counts[toxic.as_py() > 0][""] += 1
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                          "clean": pa.array([counts[0][w] for w in words], pa.int64()),
                                          "toxic": pa.array([counts[1][w] for w in words], pa.int64())})

    counted = (part.where("half = 0").select("text", "toxic")
               .mapInArrow(count_words, "word string, clean long, toxic long")
               .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where("toxic > 0").persist())
    overall = counted.where("word = ''").first()
    if overall is None:
        counted.unpersist()
        return ToxicityModel({}, {})
    rate = overall["toxic"] / (overall["toxic"] + overall["clean"] + 1)
    base = math.log(rate / (1 - rate))

    stem = (counted.where("word != ''").groupBy(F.substring("word", 1, STEM_LETTERS).alias("stem"))
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    lean = (F.col("toxic") + STEM_PRIOR * rate) / (F.col("toxic") + F.col("clean") + STEM_PRIOR)
    stem = stem.select("stem", lean.alias("lean"))
    own = ((F.col("toxic") + WORD_PRIOR * F.col("lean"))
           / (F.col("toxic") + F.col("clean") + WORD_PRIOR))
    odds = lambda p: F.log(p / (1 - p)) - base
    words = (counted.where("word != ''").withColumn("stem", F.substring("word", 1, STEM_LETTERS))
             .join(stem, "stem").select("word", "stem", odds(own).alias("odds"),
                                        odds(F.col("lean")).alias("stem_odds"))
             .where(F.greatest("odds", "stem_odds") >= LEAST_LOG_ODDS[0]))
    rows = words.toArrow().to_pylist()  # bounded: words of a bounded number of toxic documents
    counted.unpersist()
    model = ToxicityModel({r["word"]: r["odds"] for r in rows}, {r["stem"]: r["stem_odds"] for r in rows})
    return calibrated(model, part.where("half = 1"))


def calibrated(model: ToxicityModel, part: DataFrame) -> ToxicityModel:
    """Fit the chance law on clean documents and the logistic curve on all of ``part``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column(0), batch.column(1)):
                length, hits = model.hits(text.as_py())
                for least in LEAST_LOG_ODDS:
                    segments = maximal_segments(scored(hits, least), OTHER_WORD)
                    rows.append((least, int(toxic.as_py() > 0), length, [x for *_, x in segments]))
            kinds = (pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                names=["least", "toxic", "words", "scores"])

    rows = (part.select("text", "toxic")
            .mapInArrow(scan, "least double, toxic long, words long, scores array<double>")
            .groupBy("least", "toxic", "words", "scores").count().toArrow().to_pylist())
    fits = [fitted(model, least, [r for r in rows if r["least"] == least]) for least in LEAST_LOG_ODDS]
    return min(fits, key=lambda f: f[0])[1]


def fitted(model: ToxicityModel, least: float, rows: list[dict]) -> tuple[float, ToxicityModel]:
    """The loss on ``rows`` and the calibrated model if only log-odds from ``least`` count."""
    model = replace(model, least=least)
    clean = [r for r in rows if not r["toxic"]]
    above = [(s - least, r["count"]) for r in clean for s in r["scores"] if s >= least]
    segments = 1 + sum(n for _, n in above)
    model.decay = segments / (1 + sum(x * n for x, n in above))
    model.rate = segments / (1000 + sum(r["words"] * r["count"] for r in clean)) * math.exp(model.decay * least)
    points: Counter = Counter()
    for r in rows:
        excess = model.evidence(r["words"], [(0, 0, s) for s in r["scores"]])
        points[round(math.log1p(sum(max(0.0, e) for e in excess)), 2), r["toxic"]] += r["count"]
    loss, model.intercept, model.slope = logistic_fit(points)
    return loss, model


def logistic_fit(grouped: Counter, ridge: float = 0.01) -> tuple[float, float, float]:
    """Loss, intercept and slope for counts of (x, 0 or 1), by damped Newton steps; a small ridge keeps separable classes finite."""
    def loss(a: float, b: float) -> float:
        total = ridge * (a * a + b * b) / 2
        for (x, y), n in grouped.items():
            z = (a + b * x) * (1 - 2 * y)
            total += n * (z + math.log1p(math.exp(-z)) if z > 0 else math.log1p(math.exp(z)))
        return total

    a, b = 0.0, 0.0
    now = loss(a, b)
    for _ in range(100):
        ga, gb, haa, hab, hbb = ridge * a, ridge * b, ridge, 0.0, ridge
        for (x, y), n in grouped.items():
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, a + b * x))))
            v = n * p * (1 - p)
            ga, gb = ga + n * (p - y), gb + n * (p - y) * x
            haa, hab, hbb = haa + v, hab + v * x, hbb + v * x * x
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        step = 1.0
        while (then := loss(a - step * da, b - step * db)) > now and step > 1e-6:
            step /= 2
        a, b, gain, now = a - step * da, b - step * db, now - then, then
        if gain < 1e-9 * (1 + now):
            break
    return now, a, b


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add to each row of ``docs`` its toxicity (0 to 1) and its toxic passages.

    ``toxicity`` scores the whole ``text``; null and empty texts score as texts without
    toxic words. ``toxic_passages`` holds start, end (code points, end exclusive) and how
    far the passage exceeds chance. Existing columns of these names are replaced.
    """
    @F.arrow_udf(f"struct<toxicity: double, passages: {SEGMENT}>")
    def scan(texts: pa.Array) -> pa.Array:
        scores, passages = [], []
        for value in texts:
            text = value.as_py() or ""
            length, segments = model.segments(text)
            found = [(a, b, e) for (a, b, _), e in zip(segments, model.evidence(length, segments)) if e > 0]
            scores.append(model.probability(sum(e for *_, e in found)))
            spans = [m.span() for m in WORD.finditer(text)] if found else []
            spans = spans if len(spans) == length else [(0, len(text))] * length
            passages.append([{"start": spans[a][0], "end": spans[b - 1][1], "excess": e} for a, b, e in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("excess", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, kind)],
                                          names=["toxicity", "passages"])

    kept = [c for c in docs.columns if c.lower() not in ("toxicity", "toxic_passages", "toxic_scan")]
    return (docs.select(*kept, scan(F.col("text").cast("string")).alias("toxic_scan"))
            .select(*kept, F.col("toxic_scan.toxicity").alias("toxicity"),
                    F.col("toxic_scan.passages").alias("toxic_passages")))
