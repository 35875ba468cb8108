"""Encoding and decoding with a byte-level byte-pair vocabulary.

Encoding takes the longest vocabulary entry at each position and backtracks
where that cannot be what merging gives. One Aho-Corasick pass over a word lists
every vocabulary entry in it, by start and length. A token may follow another
only if merging their joined bytes gives back exactly these two; the answers are
kept in a pair table. A sequence in which all neighbours are compatible is the
one that merging gives. What was tried at a position is never tried there again,
so the work is linear in the length of the word.

Decoding looks up each identifier in an offset table over the joined bytes of the
vocabulary.

Words repeat across texts, so each worker remembers what they encode to. The
memory is emptied when full, which changes speed only.
"""

from __future__ import annotations

import json
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelens.llm.tokenizer_files import once_per_worker, tokenizer_path

REMEMBERED = 700_000
LONGEST_REMEMBERED = 64
#: White space and the word behind it: no token reaches from one such stretch into the next.
STRETCH = re.compile(r"\s*\S+|\s+")
#: How byte-level vocabularies split text into words.
WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Below it, all Unicode versions agree on what is a letter, a number or white space.
SETTLED = "\u0500"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary(dict):
    """Maps a stretch of text to its identifiers as little-endian 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import pre_tokenizers

        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, words = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or words.get("type") != "ByteLevel" or spec["normalizer"]
                or words.get("add_prefix_space") or not words.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.words = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()
                         if token not in self.special}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(model["vocab"][a], model["vocab"][b]): (order, model["vocab"][a + b])
                     for order, (a, b) in enumerate(pairs)}
        self.matches = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            self.matches.add_word(token.decode("latin-1"), (len(token), i))
        self.matches.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        every = self.bytes_of | {i: s.encode() for s, i in self.special.items()}
        size = max(every) + 1
        self.joined = np.frombuffer(b"".join(every.get(i, b"") for i in range(size)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(every.get(i, b"")) for i in range(size)])])

    def __missing__(self, stretch: str) -> bytes:
        ids = np.array(self.identifiers(stretch), "<u4").tobytes()
        if len(stretch) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids

    def identifiers(self, stretch: str) -> list[int]:
        if max(stretch) < SETTLED:
            words = WORD.findall(stretch)
        else:  # split by the tokenizer library, whose Unicode version counts
            words = [stretch[a:b] for _, (a, b) in self.words.pre_tokenize_str(stretch)]
        return [i for word in words for i in self.encode_word(word.encode())]

    def merged(self, data: bytes) -> list[int]:
        """Plain merging, lowest rank first, for the bytes of one or two tokens."""
        ids = [self.id_of[data[i:i + 1]] for i in range(len(data))]
        while len(ids) > 1:
            (_, whole), at = min((self.rank.get(pair, (len(self.rank), -1)), i)
                                 for i, pair in enumerate(zip(ids, ids[1:])))
            if whole < 0:
                break
            ids[at:at + 2] = [whole]
        return ids

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging gives ``left`` then ``right``; a ``left`` of -1 is the word's start."""
        if (known := self.pairs.get((left, right))) is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            data = self.bytes_of[right]
            known = (self.merged(data) == [right] if left < 0
                     else self.merged(self.bytes_of[left] + data) == [left, right])
            self.pairs[left, right] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        if (whole := self.id_of.get(word)) is not None and self.compatible(-1, whole):
            return [whole]
        size, known = len(word), self.pairs.get
        to_try: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, match in self.matches.iter(word.decode("latin-1")):
            to_try[end + 1 - match[0]].append(match)  # shorter matches end earlier
        ids, ends, at, last = [], [0], 0, -1
        while at < size:
            here = to_try[at]
            while here:
                length, token = here.pop()
                fits = known((last, token))
                if fits or fits is None and self.compatible(last, token):
                    at, last = at + length, token
                    ids.append(token)
                    ends.append(at)
                    break
            else:  # nothing is left to try here, also for those who come back
                ids.pop()
                ends.pop()
                at, last = ends[-1], ids[-1] if ids else -1
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.split_special and any(s in text for s in self.special):
            return b"".join(np.uint32(self.special[part]).astype("<u4").tobytes()
                            if part in self.special else self.encode_plain(part)
                            for part in self.split_special.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, STRETCH.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.joined[take].tobytes().decode("utf-8", "replace")


def encoded(text: Column, vocabulary_path: str | None = None) -> Column:
    """The identifiers of each whole text as ``array<int>``, as the tokenizers library gives them.

    No begin or end tokens are added; the strings of special tokens inside a text
    become those tokens. Null and empty texts give an empty array.
    ``vocabulary_path`` is a byte-level ``.json`` file that every worker can read;
    the default is ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_path("byte_bpe_50k.json", vocabulary_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = once_per_worker(ByteVocabulary, path)
        found = [vocabulary.encode(t.as_py()) for t in texts]
        offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(text)


def decoded(ids: Column, vocabulary_path: str | None = None) -> Column:
    """The text of each identifier array, special tokens included; null gives an empty text.

    Bytes that are not UTF-8, as cut sequences have, become replacement characters.
    """
    path = tokenizer_path("byte_bpe_50k.json", vocabulary_path)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        vocabulary = once_per_worker(ByteVocabulary, path)
        return pa.array([vocabulary.decode(a.values.to_numpy()) if a.is_valid else ""
                         for a in arrays], pa.string())

    return decode(ids)
