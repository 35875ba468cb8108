"""Token counts of a byte-pair vocabulary, without producing token identifiers.

A text falls into stretches that no merge can cross (a run of spaces and the
word behind it). For each stretch, a heap holds the adjacent symbol pairs that
the vocabulary can merge. The best pair is merged first, its neighbours in the
linked list of symbols form new pairs, and the count is the number of initial
symbols minus the number of merges. The work for a stretch of n characters is
O(n log n), so a megabyte without a space is no special case.

Stretches repeat across texts, so each worker remembers their counts. The memory
is emptied when full, which changes speed only.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelens.llm.tokenizer_files import once_per_worker, tokenizer_path

SPACE = "▁"
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


class MergeCounter(dict):
    """Maps what follows the first space mark of a stretch to its token count."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as model_format

        super().__init__()
        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, model_format.ModelProto.SentencePiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        inside = re.compile(f"[^{SPACE}]{SPACE}")
        if (model.trainer_spec.model_type != model_format.TrainerSpec.BPE
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) or inside.search(p.piece)
                       for p in model.pieces)):
            raise ValueError(f"{path} is not a plain byte-pair model with leading space marks")
        self.byte_fallback = model.trainer_spec.byte_fallback
        self.rank = {pieces.id_to_piece(i): -pieces.get_score(i)
                     for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}

    def __missing__(self, rest: str) -> int:
        count = self.merged(SPACE + rest)
        if len(rest) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[rest] = count
        return count

    def merged(self, stretch: str) -> int:
        """Symbols of one stretch minus merges; unknown characters count their bytes."""
        rank, n = self.rank, len(stretch)
        length = [1] * n + [0]
        before = list(range(-1, n))
        heap = [(r, i, i + 1, 2) for i in range(n - 1)
                if (r := rank.get(stretch[i:i + 2])) is not None]
        heapify(heap)
        symbols = n
        while heap:
            _, left, right, size = heappop(heap)
            # A symbol that was merged since this pair was pushed has another length.
            if not length[left] or not length[right] or length[left] + length[right] != size:
                continue
            length[left], length[right] = size, 0
            symbols -= 1
            after = left + size
            before[after] = left
            if after < n:
                wider = size + length[after]
                if (r := rank.get(stretch[left:left + wider])) is not None:
                    heappush(heap, (r, left, after, wider))
            if (first := before[left]) >= 0:
                wider = length[first] + size
                if (r := rank.get(stretch[first:first + wider])) is not None:
                    heappush(heap, (r, first, left, wider))
        if self.byte_fallback and not stretch.isascii():
            symbols += sum(len(stretch[i].encode()) - 1 for i in range(n)
                           if length[i] == 1 and stretch[i] not in rank)
        return symbols

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        if SPACE * 2 in marked or marked[0] == SPACE or marked[-1] == SPACE:
            stretches = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + marked)
            return sum(self[s[1:]] for s in stretches)
        return sum(map(self.__getitem__, marked.split(SPACE)))


def token_count(text: Column, model_path: str | None = None) -> Column:
    """Tokens of each whole text, as the sentencepiece library counts them.

    No begin or end tokens are counted, and control strings inside a text are
    plain text. Null and empty texts have 0 tokens. ``model_path`` is a
    byte-pair ``.model`` file that every worker can read; the default is
    ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    path = tokenizer_path("piece_bpe_32k.model", model_path)

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = once_per_worker(MergeCounter, path)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return counts(text)
