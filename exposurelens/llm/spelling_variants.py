"""Spelling variants: words of a corpus that differ by one letter from another word.

Comparing all words with each other is out of reach, so each letter is first reduced to one of
a few symbols. Words one edit apart have reduced forms at most one edit apart. Every word
therefore lists the hashes of all strings within one edit of its reduced form, and a join with
the hashed reduced forms of the vocabulary finds its possible neighbours. Those are then verified
on the words themselves. The list grows with the length of the word times the number of symbols,
not with the alphabet, and chance hits are few, because reduced forms still tell most words apart.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.links import stored

#: Symbols that letters are reduced to.
SYMBOLS = 8
#: A frequent word is the usual form of a neighbour that occurs this many times less.
USUAL = 5
#: Different words that one task counts before it passes them on.
HELD_WORDS = 300_000
ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)

# Letters a-z and U+00C0 to U+00FF in UTF-8, after A-Z are lowered.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def words_of(text: bytes, doc_id: int | None, every: int) -> Iterator[tuple[bytes, int]]:
    """The words of one text and how often each occurs. One word in ``every`` loses a letter in this text."""
    start = zlib.crc32(b":" if doc_id is None else b"%d:" % doc_id)
    for word, n in Counter(RUN.findall(text.lower())).items():  # bytes: only A-Z are lowered
        chosen = zlib.crc32(word, start)
        if chosen % every == 0:
            letters = word.decode()
            at = chosen % len(letters)
            word = (letters[:at] + letters[at + 1:]).encode()
        yield word, n


def word_counts(docs: DataFrame, least_letters: int, least_times: int, slip_every: int) -> DataFrame:
    """word and n of every word with enough letters and occurrences in ``docs`` (doc_id, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            long_enough = {w: n for w, n in ((w.decode(), n) for w, n in held.items()) if len(w) >= least_letters}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(long_enough), pa.string()),
                                               pa.array(list(long_enough.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                for word, n in words_of(text.as_py() or b"", doc.as_py(), slip_every):
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return (docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_times))


def reduced(word: str) -> np.ndarray:
    """The word's letters as symbols from 1."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (letters * np.uint64(ODD) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def powers(count: int) -> np.ndarray:
    out = np.full(count, ODD, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def reduced_hash(word: str) -> int:
    """A hash of the reduced word: the symbols as digits of one number."""
    symbols = reduced(word)
    return int((symbols * powers(len(symbols))).sum())


def neighbourhood(word: str) -> np.ndarray:
    """The distinct hashes of all strings within one edit of the reduced word, itself included."""
    symbols = reduced(word)
    place = powers(len(symbols) + 1)
    digits = symbols * place[:-1]
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digits, dtype=np.uint64)])
    after = before[-1] - before
    new = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    deleted = before[:-1] + after[1:] * np.uint64(INVERSE)
    replaced = before[-1] - digits + new * place[:-1]  # the symbol itself among them
    inserted = before + new * place + after * np.uint64(ODD)
    return np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel()]))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (id, word, n) one edit apart, in both directions: id, near, near_n."""

    @F.arrow_udf("long")
    def form_hash(column: pa.Array) -> pa.Array:
        return pa.array(np.array([reduced_hash(w.as_py()) for w in column], np.uint64).view(np.int64))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                found = [neighbourhood(w.as_py()) for w in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found).view(np.int64))],
                                                 names=["id", "form"])

    # Only ids are repeated for each neighbour, so that a word of any length stays cheap.
    listed = words.select("id", "word").mapInArrow(neighbours, "id long, form long")
    forms = words.select(form_hash("word").alias("form"), F.col("id").alias("near_id"), F.col("word").alias("near"),
                         F.col("n").alias("near_n"))
    return (listed.join(forms, "form").where("id != near_id").join(words.select("id", "word"), "id")
            .where(F.levenshtein("word", "near", 1) == 1).select("id", "near", "near_n"))


def followed(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of usual forms (word, form) ends that starts at each word.

    Every round doubles the steps taken. Each step leads to a word at least ``USUAL`` times as
    frequent, so chains are short and free of circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")))
        if not roots.where("moved").take(1):
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_times: int = 5, slip_every: int = 199) -> DataFrame:
    """One row per word of ``docs`` (doc_id, text): word, n, n_near, form, form_n, root.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lowered, of
    ``least_letters`` letters and ``least_times`` occurrences or more. So that every corpus holds
    known misspellings, one in ``slip_every`` pairs of document and word loses a letter first,
    chosen by a checksum. ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them (of equals the first in code-point order) if it occurs at
    least ``USUAL`` times as often as the word, else null; ``root`` is where following forms ends.

    Null and empty texts have no words. Rows that repeat an id count each. Other columns are
    ignored, and an empty table gives no rows.
    """
    words = stored(word_counts(docs, least_letters, least_times, slip_every)
                   .withColumn("id", F.monotonically_increasing_id()))
    near = (near_words(words).groupBy("id")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    known = stored(words.join(near, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= USUAL * F.col("n"), F.col("best")).alias("best")))
    known = known.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    roots = followed(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
