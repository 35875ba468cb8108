"""Secrets in texts: known forms, and strings too random to be words.

Keys and tokens are random draws from the alphabet of their encoding. Long strings are
therefore tested for what random draws look like: chi-squared for even use of the alphabet,
runs above and below its middle, and correlation between neighbours. Fisher's method combines
the three. Strings drawn at random have evenly spread p-values, all others pile up near zero.
So the p-values above one half tell how many random strings there are, and for each length
the least p-value is chosen that keeps the estimated share of others among the findings
low. Short strings, for which the tests are weak, need a higher one.

All of it is column expressions. Texts are read twice, once to count p-values and once to
report or mask what was found; only counts are gathered in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.expressions import let

#: Forms by kind, in the order in which spans at one place are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: An assigned value shorter than this is no secret.
LEAST_VALUE = 6

#: Encodings from the narrowest alphabet to the widest; a string has the first that holds all of it.
ENCODINGS = {"^[0-9]+$": "0123456789", "^[0-9a-f]+$": "0123456789abcdef", "^[0-9A-F]+$": "0123456789ABCDEF",
             "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "^[A-Za-z0-9+/]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "^[A-Za-z0-9_-]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"}
LENGTH_CLASSES = (20, 24, 32, 40, 64)
LEVELS = (0.001, 0.01, 0.05, 0.1, 0.2, 0.5)
FALSE_SHARE = 0.05

SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
#: Lists are built in parts of this size, because every append copies the part.
PART = 512


def parts_of(values: Column) -> Column:
    """The array ``values``, cut into arrays of at most PART."""
    last = lambda v: F.floor(F.greatest(F.size(v) - 1, F.lit(0)) / PART).cast("int")
    return let(values, lambda v: F.transform(F.sequence(F.lit(0), last(v)), lambda i: F.slice(v, i * PART + 1, PART)))


def running_spans(values: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All spans that ``step(number, value)`` returns beside the number for the next value, from 0."""
    empty = F.array().cast(SPANS)
    state = lambda number, out: F.struct(number.alias("number"), out.alias("out"))

    def add(before: Column, value: Column) -> Column:
        number, out = step(before["number"], value)
        return state(number, F.concat(before["out"], out))

    def add_part(before: Column, part: Column) -> Column:
        return let(F.aggregate(part, state(before["number"], empty), add),
                   lambda after: state(after["number"], F.concat(before["out"], F.array(after["out"]))))

    return F.aggregate(parts_of(values), state(F.lit(0), F.array().cast(f"array<{SPANS}>")), add_part,
                       lambda after: F.flatten(after["out"]))


def spans(text: Column, form: str, kind: int) -> Column:
    """Leftmost matches that do not overlap, with code-point positions, end exclusive."""
    between = F.split(text, form, -1)
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return end, F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                                     pair["match"].alias("value")))

    return F.when(text.rlike(form), running_spans(pairs, step)).otherwise(F.array().cast(SPANS))


def apart(strings: Column, known: Column) -> Column:
    """The spans among ``strings``, of the last kind and apart from each other, that overlap none ``known``.

    In one order by start, a known span that begins before a string reaches into it if the
    furthest end so far does; one that begins inside it comes right after it.
    """
    last = len(KINDS) - 1

    def step(reached: Column, pair: Column) -> tuple[Column, Column]:
        span, then = pair["span"], pair["then"]
        free = (span["kind"] == last) & (reached <= span["start"]) & (then.isNull() | (then["start"] >= span["end"]))
        return (F.when(span["kind"] == last, reached).otherwise(F.greatest(reached, span["end"])),
                F.when(free, F.array(span)).otherwise(F.array().cast(SPANS)))

    pairs = lambda spans: F.arrays_zip(spans.alias("span"), F.slice(spans, 2, F.size(spans)).alias("then"))
    return F.when(F.size(known) == 0, strings).otherwise(
        running_spans(let(F.array_sort(F.concat(known, strings)), pairs), step))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal exceeds ``z``, by a logistic approximation."""
    return let(F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z)),
               lambda z: 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def randomness(value: Column, alphabet: Column) -> Column:
    """p-value of the hypothesis that ``value`` is drawn evenly from ``alphabet``."""
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, alphabet).cast("double"))
    return let(F.struct(codes.alias("codes"), F.length(alphabet).cast("double").alias("size")), combined_tests)


def combined_tests(drawn: Column) -> Column:
    """The three tests of ``codes`` (from 1 to ``size``), combined by Fisher's method."""
    codes, size = drawn["codes"], drawn["size"]
    n, middle = F.size(codes).cast("double"), (size + 1) / 2
    total = lambda values, f: F.aggregate(values, F.lit(0.0), lambda s, x: s + f(x))
    squares = total(F.array_distinct(codes), lambda c: F.pow(F.size(F.array_remove(codes, c)) - n, F.lit(2.0)))
    spread = 2 / (9 * (size - 1))
    uniform = upper_tail((F.cbrt((squares * size / n - n) / (size - 1)) - (1 - spread)) / F.sqrt(spread))

    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
    sums = F.struct(
        F.size(F.filter(codes, lambda x: x > middle)).cast("double").alias("high"),
        total(codes, lambda x: (x - middle) * (x - middle)).alias("power"),
        total(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")).alias("changes"),
        total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)).alias("product"), n.alias("n"))

    def runs(s: Column) -> Column:
        return let(2 * s["high"] * (s["n"] - s["high"]) / s["n"] + 1, lambda mean: F.when(
            mean > 2, 2 * upper_tail(F.abs(s["changes"] + 1 - mean) / F.sqrt((mean - 1) * (mean - 2) / (s["n"] - 1))))
            .otherwise(0.0))

    serial = lambda s: 2 * upper_tail(F.abs(s["product"]) / F.greatest(s["power"], F.lit(1e-9)) * F.sqrt(s["n"]))
    tests = F.concat(F.array(uniform), let(sums, lambda s: F.array(runs(s), serial(s))))
    half = total(tests, lambda p: -F.log(F.greatest(p, F.lit(1e-12))))
    return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))


def least_p_value(above: list[int]) -> float:
    """The least of LEVELS that keeps other strings rare, given how many strings exceed each."""
    random_strings = above[-1] / (1 - LEVELS[-1])
    for level, count in zip(LEVELS, above):
        if count and 1 - random_strings * (1 - level) / count <= FALSE_SHARE:
            return level
    return 1.0


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add the column ``secrets`` to each row of ``docs``, found in its ``text``.

    It is an array of start, kind (a place in ``KINDS``), end and value, by start and kind.
    Positions count code points, end exclusive. Assigned values, access keys and hexadecimal
    strings are always found; random strings are added where they overlap none of these. Null and
    empty texts have none. An existing column of this name is replaced, all others stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value_length = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2))
    known = F.concat(F.filter(spans(text, ASSIGN, 0), lambda s: value_length(s) >= LEAST_VALUE),
                     spans(text, ACCESS, 1), spans(text, HEX, 2))
    kept = [c for c in docs.columns if c.lower() not in ("secrets", "found_secrets")]

    def tested(s: Column) -> Column:
        alphabet = F.coalesce(*(F.when(s["value"].rlike(form), F.lit(letters)) for form, letters in ENCODINGS.items()))
        length = F.length(s["value"])
        kind = sum((length >= least).cast("int") for least in LENGTH_CLASSES)
        return F.struct(s.alias("span"), kind.alias("length_class"),
                        F.coalesce(randomness(s["value"], alphabet), F.lit(0.0)).alias("p"))

    # One column, so that no later step finds the known spans anew for each string.
    found = let(known, lambda k: F.struct(k.alias("known"), F.transform(apart(spans(text, RANDOM, 3), k), tested).alias("strings")))
    rows = docs.select(*kept, found.alias("found_secrets"))
    # One row for each length class, whatever the number of strings.
    above = [F.count_if(F.col("s.p") > level).alias(f"above_{i}") for i, level in enumerate(LEVELS)]
    counts = rows.select(F.explode("found_secrets.strings").alias("s")).groupBy("s.length_class").agg(*above).collect()
    limits = {row["length_class"]: least_p_value([row[f"above_{i}"] for i in range(len(LEVELS))]) for row in counts}
    limits = F.array(*(F.lit(limits.get(kind, 1.0)) for kind in range(len(LENGTH_CLASSES) + 1)))
    likely = lambda strings: F.filter(strings, lambda s: s["p"] > F.get(limits, s["length_class"]))
    listed = let(F.col("found_secrets"), lambda found: F.array_sort(
        F.concat(found["known"], F.transform(likely(found["strings"]), lambda s: s["span"]))))
    return rows.select(*kept, listed.alias("secrets"))


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch that ``secrets`` cover replaced by ``mask``."""
    state = lambda at, pieces: F.struct(at.alias("at"), pieces.alias("pieces"))
    none = F.array().cast("array<string>")

    def add_part(before: Column, part: Column) -> Column:
        """Cut the stretch of text that a part of the spans needs out once: positions are counted from its start."""
        end = F.array_max(F.transform(part, lambda span: span["end"]))
        stretch = F.struct(F.substring(text, before["at"] + 1, end - before["at"]).alias("text"), before["at"].alias("start"))

        def pieces(stretch: Column) -> Column:
            def add(before: Column, span: Column) -> Column:
                piece = F.when(span["start"] < before["at"], F.lit("")).otherwise(F.concat(F.substring(
                    stretch["text"], before["at"] - stretch["start"] + 1, span["start"] - before["at"]), F.lit(mask)))
                return state(F.greatest(before["at"], span["end"]), F.concat(before["pieces"], F.array(piece)))
            return F.aggregate(part, state(stretch["start"], none), add)

        return let(let(stretch, pieces), lambda after: state(
            after["at"], F.concat(before["pieces"], F.array(F.array_join(after["pieces"], "")))))

    rest = lambda after: F.concat(F.array_join(after["pieces"], ""), F.substring(text, after["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) == 0, text).otherwise(
        F.aggregate(parts_of(secrets), state(F.lit(0), none), add_part, rest))
