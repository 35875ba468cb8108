"""Spelling variants, vector codes and licence notices against plain versions of the same rules.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from exposurelens.llm import queries
from exposurelens.llm.license_scan import find_licenses
from exposurelens.llm.spelling_variants import spelling_variants
from exposurelens.llm.vector_codes import compressed, with_label_error

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1:] == b[same + 1:]
    return len(a) + 1 == len(b) and a[same:] == b[same + 1:]


def plain_variants(texts: dict, slip_every: int) -> dict:
    counts = Counter()
    for doc, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            chosen = zlib.crc32(f"{doc}:{run}".encode())
            if chosen % slip_every == 0:
                run = run[:chosen % len(run)] + run[chosen % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (form, root, counts[word], len(near[word]), counts.get(form))
    return out


def test_variants_equal_brute_force(spark):
    draw = random.Random(11)
    stems = ["hillside", "Größere", "ÀÉmotion", "abcdef", "x" * 3000]
    texts: dict = {0: None, 1: "", 2: "12 ;; 日本"}
    for doc in range(3, 400):
        words = []
        for _ in range(12):
            word = draw.choices(stems, [60, 30, 20, 20, 1])[0]
            for _ in range(draw.choices([0, 1, 2], [80, 15, 3])[0]):
                at = draw.randrange(min(len(word), 4))
                word = word[:at] + draw.choice(["", "e", "é", word[at] + "e"]) + word[at + 1:]
            words.append(word)
        texts[doc] = draw.choice([" ", "-", "\n"]).join(words)
    expected = plain_variants(texts, slip_every=7)
    assert any(form and forms[0] != forms[1] for form, forms in ((v[0], v) for v in expected.values()))
    docs = spark.createDataFrame([(*row, "x") for row in texts.items()], "doc_id long, text string, word string")
    found = spelling_variants(docs, slip_every=7).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(expected)
    assert spelling_variants(docs.limit(0)).count() == 0


def plain_codes(vectors: list, rounds: int = 4):
    whole = [[math.floor(1024 * x) for x in v] for v in vectors]
    size = len(whole[0]) // 4
    parts = [[v[p * size:(p + 1) * size] for v in whole] for p in range(4)]
    books = [[list(v) for v in part[:256]] for part in parts]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda i: (apart(v, book[i]), i))
    for _ in range(rounds):
        for part, book in zip(parts, books):
            groups: dict = {}
            for v in part:
                groups.setdefault(nearest(v, book), []).append(v)
            for i, group in groups.items():
                book[i] = [sum(column) // len(group) for column in zip(*group)]
    rows = []
    for number in range(len(whole)):
        codes = [nearest(part[number], book) for part, book in zip(parts, books)]
        rows.append(("".join(f"{c:02x}" for c in codes),
                     sum(apart(part[number], book[c]) for part, book, c in zip(parts, books, codes))))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return rows, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_arithmetic(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(330, 8)).round(2).tolist()
    data[7] = data[3]
    data[300] = [0.0] * 8
    data[301] = [-30_000.0, 30_000.0] * 4
    rows = [(i, v, None if i % 3 == 0 else i % 2, "x") for i, v in enumerate(data)]
    odd = [(1000, None, 1, "x"), (1001, [math.nan] * 8, 1, "x"), (1002, [None] + [1.0] * 7, 1, "x"), (1003, [math.inf] * 8, 0, "x")]
    table = spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<double>, label int, code string")
    expected, digest = plain_codes(data)
    found = {r["vec_id"]: r for r in with_label_error(compressed(table)).collect()}
    assert [(found[i]["code"], found[i]["error"]) for i in range(len(data))] == expected and len(found) == len(data)
    assert {r["codebooks_sha256"] for r in found.values()} == {digest}
    for i in (0, 1, 2):
        assert found[i]["label_error"] == sum(r["error"] for r in found.values() if r["label"] == found[i]["label"])


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert with_label_error(compressed(spark.createDataFrame([], schema))).count() == 0
    uneven = [(1, [0.5] * 6, 0), (1, [0.5] * 6, 0), (2, [0.5], 0), (3, [], 0), (None, [0.1] * 6, None)]
    found = compressed(spark.createDataFrame(uneven, schema)).collect()
    assert len(found) == 5 and all(r["error"] == 0 for r in found)


LICENSED = {
    1: "Some words. Licensed under CC BY-NC 4.0.\nAll rights reserved!",
    2: "This work is licensed under the GNU General Public License, version 3. all Rights  reserved all rights reserved",
    3: "we say: Permission is hereby granted, free of charge, to every person who gets a copy of this software and its "
       "associated documentation files (the Software), to deal in the Software without restriction. Thanks",
    4: "A licence to kill, all rights were reserved under the terms of a treaty in general, public and private",
    5: None, 6: "", 7: "cc", 8: "cc by", 9: "released under the MIT License " * 40, 10: "é£日 1a",
}


def test_licences_by_phrase_and_by_notice(spark, tmp_path):
    rows = [(*row, "x") for row in LICENSED.items()] + [(1, LICENSED[1], "x"), (None, "cc by", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.license_labels(spark, str(tmp_path)).collect()
    assert len(rows) == len(LICENSED) + 2
    found = {r["doc_id"]: r for r in rows}
    assert found[1][1:] == (12, 2, 4, 9, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0)
    assert found[2][1:] == (18, 3, 7, 15, "gpl,reserved", "gpl,gpl-3.0,reserved", 1.0)
    assert (found[3]["n_base"], found[3]["labels"]) == (0, "mit") and 0.85 <= found[3]["score"] < 1
    assert found[4][2:] == (0, None, None, "", "", 0.0)
    assert [found[i]["n_words"] for i in (5, 6, 7, 8, 10)] == [0, 0, 1, 2, 2]
    assert found[None]["labels"] == found[8]["labels"] == "cc-by"
    places = find_licenses(docs).where("doc_id = 9").first()["notices"]
    assert [(p["start"], p["end"], p["label"]) for p in sorted(places)] == [(5 * i, 5 * i + 5, "mit") for i in range(40)]
    assert find_licenses(docs.limit(0)).count() == 0
