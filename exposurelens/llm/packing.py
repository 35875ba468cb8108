"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups, and each group is packed on its own.
A document longer than a sequence first gives full sequences; what is left of it
is packed with the other documents of its group by first-fit decreasing. A
tournament tree over the free room of the open sequences finds the first that
has room in logarithmic time. First-fit leaves some room, so the emptiest
sequences are then taken apart and their pieces cut to fill the others. What
still remains of a group, less than one sequence, is cut at powers of two, where
no padding is needed.

A group holds a bounded number of documents in memory, whatever the size of the
corpus, and no sequence number depends on another group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.byte_bpe import ByteVocabulary
from exposurelens.llm.tokenizer_files import once_per_worker, tokenizer_path

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 8192
#: Sequence numbers of one task; tasks are numbered above them.
TASK_SHIFT = 36
ROWS_OUT = 4096

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECE_DDL = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
             "sequence_id long, offset long")


class RankedVocabulary(ByteVocabulary):
    """The same identifiers from a compiled encoder: packing needs them fast, not explained."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__(path)
        if [whole for _, whole in self.rank.values()] != sorted(whole for _, whole in self.rank.values()):
            raise ValueError(f"{path} does not number its tokens in the order of their merges")
        self.compiled = tiktoken.Encoding("ranked", pat_str=r".+", mergeable_ranks=self.id_of,
                                          special_tokens={})

    def encode_word(self, word: bytes) -> list[int]:
        return self.compiled._core_bpe.encode_single_piece(word)


class Tournament:
    """Free room of the open sequences; each inner node holds the most room below it."""

    def __init__(self, leaves: int, room: int):
        self.size = 1 << max(0, leaves - 1).bit_length()
        self.most = [room] * (2 * self.size)

    def place(self, length: int) -> int:
        """The first sequence with room for ``length`` tokens, which takes them."""
        most, node = self.most, 1
        while node < self.size:
            node *= 2
            if most[node] < length:
                node += 1
        found = node - self.size
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(lengths: list[int], room: int) -> list[list[int]]:
    """The items of each sequence, by their position in ``lengths``."""
    tree = Tournament(len(lengths), room)
    packed: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = tree.place(lengths[item])
        if at == len(packed):
            packed.append([])
        packed[at].append(item)
    return packed


def filled(lengths: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length): first-fit decreasing, then gaps filled by cut pieces."""
    packed = [[(i, 0, lengths[i]) for i in items] for items in first_fit_decreasing(lengths, room)]
    packed.sort(key=lambda s: -sum(length for *_, length in s))
    used = [sum(length for *_, length in s) for s in packed]
    first, last = 0, len(packed) - 1
    while first < last:
        gap = room - used[first]
        if not gap:
            first += 1
            continue
        item, start, length = packed[last].pop()
        moved = min(gap, length)
        packed[first].append((item, start, moved))
        used[first] += moved
        if moved < length:
            packed[last].append((item, start + moved, length - moved))
        used[last] -= moved
        if not packed[last]:
            packed.pop()
            last -= 1
    if packed and used[last] < room:
        packed[last:] = cut_at_powers_of_two(packed[last], used[last])
    return packed


def cut_at_powers_of_two(pieces: list[tuple[int, int, int]],
                         total: int) -> Iterator[list[tuple[int, int, int]]]:
    rest = list(reversed(pieces))
    while total:
        size = 1 << total.bit_length() - 1
        total -= size
        sequence = []
        while size:
            item, start, length = rest.pop()
            taken = min(size, length)
            sequence.append((item, start, taken))
            size -= taken
            if taken < length:
                rest.append((item, start + taken, length - taken))
        yield sequence


def pack(docs: DataFrame, vocabulary_path: str | None = None, room: int = SEQUENCE_TOKENS,
         group_documents: int = GROUP_DOCUMENTS, end_id: int = 0) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into sequences of ``room`` tokens.

    A document is its identifiers by the vocabulary, then ``end_id``; a null or
    empty text is ``end_id`` alone. One row per piece: doc_id, start and length
    (its place in the document), token_ids (little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset (its place in the sequence).
    Every token is in exactly one piece, and the pieces of a sequence follow each
    other without a gap. Repeated rows and ids are packed once each. Other
    columns are ignored.
    """
    path = tokenizer_path("byte_bpe_50k.json", vocabulary_path)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = once_per_worker(RankedVocabulary, path)
        end = np.uint32(end_id).astype("<u4").tobytes()
        number = TaskContext.get().partitionId() << TASK_SHIFT
        rows: list[tuple] = []
        rests: list[tuple] = []

        def groups_packed() -> None:
            nonlocal number
            for sequence in filled([len(ids) // 4 for _, _, ids, _ in rests], room):
                offset = 0
                for item, start, length in sequence:
                    doc, before, ids, total = rests[item]
                    rows.append((doc, before + start, length, ids[4 * start:4 * (start + length)],
                                 total, number, offset))
                    offset += length
                number += 1
            rests.clear()

        def rows_out(least: int) -> Iterator[pa.RecordBatch]:
            while len(rows) >= least and rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*rows[:ROWS_OUT]), PIECE)], schema=PIECE)
                del rows[:ROWS_OUT]

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), vocabulary.encode(text.as_py()) + end
                total = len(ids) // 4
                whole = total // room * room
                for start in range(0, whole, room):
                    rows.append((doc, start, room, ids[4 * start:4 * (start + room)], total, number, 0))
                    number += 1
                if whole < total:
                    rests.append((doc, whole, ids[4 * whole:], total))
                    if len(rests) == group_documents:
                        groups_packed()
                yield from rows_out(ROWS_OUT)
        groups_packed()
        yield from rows_out(1)

    # Dealt by a hash of the content: a repeated task deals the same way, and copies spread by their ids.
    dealt = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .repartition(F.xxhash64("doc_id", "text")))
    return dealt.mapInArrow(pack_task, PIECE_DDL)
