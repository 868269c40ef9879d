"""Packing of tokenised documents into sequences of a fixed length.

Documents become pieces of at most ``CAPACITY`` tokens; only longer documents
are cut.  The pieces are packed by a linear grouping scheme:

1. A histogram of lengths, at most ``CAPACITY`` numbers, is all the planner sees.
2. Pieces above ``SMALL`` tokens are sorted and dealt into groups of equal
   cardinality, and each length is rounded up to the longest of its group.
3. Configurations of these few sizes are chosen one after another: the longest
   size left, with the sizes that fill the rest of a sequence best, as often as
   the counts allow.
4. The real pieces take the places of the rounded ones, which leaves more room.
5. Small pieces go where they fit best, the longest first.

The plan says where the r-th piece of each length goes.  Spark numbers the
pieces of each length and looks their places up.
"""

from __future__ import annotations

import json
import os
import struct
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.storage import saved
from reelframe.sources.tables import load

CAPACITY = 1024
SMALL = CAPACITY // 8
GROUPS = 256
END_ID = 2
# Pieces of one length are numbered in this many parts, so that a common length is no single task.
PARTS = 64


@dataclass
class Bins:
    """Sequences that hold pieces of the same lengths."""

    count: int
    used: int = 0
    # (length, rank of the first piece, pieces in each sequence, offset)
    content: list[tuple[int, int, int, int]] = field(default_factory=list)

    def split(self, n: int) -> Bins:
        """Cut off all but the first ``n`` sequences and return them."""
        rest = Bins(self.count - n, self.used, [(s, r + n * each, each, at) for s, r, each, at in self.content])
        self.count = n
        return rest

    def add(self, length: int, rank: int, each: int = 1) -> None:
        self.content.append((length, rank, each, self.used))
        self.used += length * each


def _configuration(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[int]:
    """The longest size left and those that fill its sequence best, as indexes; sizes descend."""
    first = int(np.flatnonzero(left)[0])
    room = capacity - int(sizes[first])
    via = np.full(room + 1, -1)
    via[0] = len(sizes)
    for i in np.flatnonzero(left):
        for _ in range(min(3, room // int(sizes[i]), int(left[i]) - (i == first))):
            s = int(sizes[i])
            reached = (via[:room + 1 - s] >= 0) & (via[s:] < 0)
            via[s:][reached] = i
        if via[room] >= 0:
            break
    at, chosen = int(np.flatnonzero(via >= 0)[-1]), [first]
    while at:
        chosen.append(int(via[at]))
        at -= int(sizes[via[at]])
    return chosen


def plan(histogram: dict[int, int], capacity: int = CAPACITY, small: int = SMALL, groups: int = GROUPS) -> list[Bins]:
    """Sequences for ``histogram[length]`` pieces of each length."""
    large = sorted((s for s in histogram if s > small), reverse=True)
    total = sum(histogram[s] for s in large)
    # Runs of equal real length in each group: [length, first rank, count].
    size = max(1, -(-total // groups))
    runs: list[list[list[int]]] = []
    room = 0
    for s in large:
        rank = 0
        while rank < histogram[s]:
            if room == 0:
                runs.append([])
                room = size
            n = min(room, histogram[s] - rank)
            runs[-1].append([s, rank, n])
            rank, room = rank + n, room - n
    sizes = np.array([g[0][0] for g in runs], np.int64)
    left = np.array([sum(r[2] for r in g) for g in runs], np.int64)
    bins: list[Bins] = []
    while left.any():
        chosen = _configuration(sizes, left, capacity)
        uses = np.bincount(chosen, minlength=len(sizes))
        times = int((left[uses > 0] // uses[uses > 0]).min())
        left -= uses * times
        parts = [Bins(times)]
        for group in chosen:
            at, need = 0, times
            while need:
                run = runs[group][0]
                n = min(run[2], parts[at].count)
                if n < parts[at].count:
                    parts.insert(at + 1, parts[at].split(n))
                parts[at].add(run[0], run[1])
                run[1], run[2] = run[1] + n, run[2] - n
                if not run[2]:
                    runs[group].pop(0)
                at, need = at + 1, need - n
        bins += parts
    by_room: dict[int, list[Bins]] = defaultdict(list)
    for b in bins:
        by_room[capacity - b.used].append(b)
    rooms, done = sorted(by_room), []
    for s in sorted((s for s in histogram if s <= small), reverse=True):
        rank, n = 0, histogram[s]
        while n:
            at = bisect_left(rooms, s)
            if at == len(rooms):
                free, b = capacity, Bins(-(-n // (capacity // s)))
            else:
                free = rooms[at]
                b = by_room[free].pop()
                if not by_room[free]:
                    rooms.pop(at)
            each = min(free // s, n)
            full = min(b.count, n // each)
            rest = [b.split(full)] if full < b.count else []
            b.add(s, rank, each)
            rank, n = rank + full * each, n - full * each
            for x in [b, *rest]:
                free = capacity - x.used
                if not by_room[free]:
                    insort(rooms, free)
                by_room[free].append(x)
    return done + [b for group in by_room.values() for b in group]


class Places:
    """Looks up where the r-th piece of a length goes."""

    def __init__(self, bins: list[Bins]):
        rows, base = [], 0
        for b in bins:
            rows += [(length, rank, each, at, base) for length, rank, each, at in b.content]
            base += b.count
        self.rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = (self.rows[:, 0] << 48) + self.rows[:, 1]

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, first, each, at, base = self.rows[np.searchsorted(self.keys, (length << 48) + rank, "right") - 1].T
        return base + (rank - first) // each, at + (rank - first) % each * size


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``length``, from 1 to ``capacity``.

    All columns of ``pieces`` pass through.  Equal rows take different places.
    ``pieces`` is read twice and must give the same rows both times.
    """
    columns = pieces.columns
    row = pieces.select(F.struct(*columns).alias("row"), F.col("length").cast("long").alias("size"),
                        F.pmod(F.xxhash64(*columns), F.lit(PARTS)).alias("part"))
    counts = row.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = saved(counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))), "ranks")
    histogram = {r["size"]: r["n"] for r in before.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan(histogram, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value(size.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    number = F.row_number().over(Window.partitionBy("size", "part").orderBy(F.xxhash64("row"), "row"))
    # At most ``capacity`` x ``PARTS`` rows.
    return (row.withColumn("number", number).join(F.broadcast(before.drop("n")), ["size", "part"])
            .select("row", place("size", F.coalesce("before", F.lit(0)) + F.col("number") - 1).alias("place"))
            .select("row.*", "place.*"))


# How the byte-level vocabulary cuts text into pieces before merging.
PIECE_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes; byte-level files write bytes without a visible character as 256, 257, ..."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class WordIds(dict):
    """Token ids of texts under a byte-level BPE vocabulary, as ``tokenizers`` gives them.

    Pieces never cross from a word into the single space before the next, so
    each spaced word is encoded once and remembered.  A word next to other
    white space maps to None, and its text is encoded whole.  Texts that
    hold the string of a special token are left to ``tokenizers``.
    """

    LIMIT = 400_000

    def __init__(self, tokenizer_json: str):
        import tiktoken

        super().__init__()
        facts = json.loads(tokenizer_json)
        self.special = [t["content"] for t in facts["added_tokens"]]
        self.source, self.tokenizer = tokenizer_json, None
        vocabulary = {t: i for t, i in facts["model"]["vocab"].items() if t not in self.special}
        self.ids = tiktoken.Encoding("words", pat_str=PIECE_PATTERN, mergeable_ranks=_byte_ranks(vocabulary),
                                     special_tokens={}).encode_ordinary

    def exact(self):
        from tokenizers import Tokenizer

        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.source)
        return self.tokenizer

    def __missing__(self, word: str) -> bytes | None:
        found = None if not word or word[0].isspace() or word[-1].isspace() else self._packed(" " + word)
        self[word] = found
        return found

    def _packed(self, text: str) -> bytes:
        ids = self.ids(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > self.LIMIT:
            self.clear()
        return [np.frombuffer(self._encoded(t), "<u4") for t in texts]

    def _encoded(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.exact().encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        if words and first[-1:].strip():
            parts = list(map(self.__getitem__, words))
            if None not in parts:
                return self._packed(first) + b"".join(parts)
        return self._packed(text)


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The encoder of this process; later tasks go on with the words it knows."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids) of ``docs`` (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit token ids; ``END_ID`` ends
    each document.  A document above ``capacity`` tokens is cut into full
    pieces after a first one that takes the remainder.  A null text counts
    as empty.  The tokenizer is read on the driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        encoder = word_ids(tokenizer.value)
        for pdf in batches:
            texts, at = pdf.text.fillna("").tolist(), 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (size < 1 << 20 or end == at):
                    size, end = size + len(texts[end]), end + 1
                rows = []
                for doc_id, ids in zip(pdf.doc_id.iloc[at:end], encoder.encode(texts[at:end])):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    first = (len(ids) - 1) % capacity + 1
                    for piece, start in enumerate(chain((0,), range(first, len(ids), capacity))):
                        part = ids[start:first if piece == 0 else start + capacity]
                        rows.append((doc_id, piece, start, len(part), part.tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                at = end

    # Ids travel as text, since a batch with a null would turn longs into floats.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(saved(pieces, "pieces"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, tokenised by ``byte_bpe_50k.json`` of the folder in ``TOKENIZER_DIR``."""
    return packed_documents(load(spark, folder, "documents"), default_tokenizer())
