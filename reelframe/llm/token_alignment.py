"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and the tokens since the last link form a group.  How
often the corpus links a pair of ids says which ids stand for each other, for
instance to carry embeddings from one vocabulary to another.

Two tokens that end together are equal, or one ends with the other.  So the
vocabularies alone give all pairs that can be linked: at most one for each
byte of a token, whatever the corpus.  A minimal perfect hash numbers them.

1. Each task counts its links in a dense vector, indexed by the hash.  The
   vectors are summed along a tree of tasks.
2. A second pass aligns the documents again and looks their links' counts up.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from reelframe.llm.packing import PIECE_PATTERN
from reelframe.llm.perfect_hash import PerfectHash
from reelframe.llm.slices import add_columns, text_slices
from reelframe.sources.tables import load

# Neither tokenizer has a token that goes on from a word into the white space behind it.  So a text falls into
# words with the white space before them; only a space or a line feed starts a new one.
WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
# A Python process remembers at least so many words, and at most twice as many.
WORD_LIMIT = 300_000


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id; these files write bytes without a visible character as 256, 257, ..."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    facts = json.loads(tokenizer_json)
    special = {t["id"] for t in facts["added_tokens"]}
    tokens = {i: b"" if i in special else bytes(byte[c] for c in token) for token, i in facts["model"]["vocab"].items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model; control ids have none."""
    def content(i: int) -> bytes:
        if processor.is_control(i) or processor.is_unknown(i):
            return b""
        piece = processor.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
    return [content(i) for i in range(processor.get_piece_size())]


def linkable_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys of all (first id, second id) of which one ends with the other."""
    def ids(tokens):
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            found.setdefault(token, []).append(i)
        return found

    a_ids, b_ids = ids(first), ids(second)
    pairs = {(a, b) for a, token in enumerate(first) for k in range(len(token)) for b in b_ids.get(token[k:], ())}
    pairs |= {(a, b) for b, token in enumerate(second) for k in range(len(token)) for a in a_ids.get(token[k:], ())}
    return pair_keys(*np.array(sorted(pairs), np.int64).reshape(-1, 2).T)


def pair_keys(a, b) -> np.ndarray:
    return (np.asarray(a, np.uint64) << np.uint64(32)) | np.asarray(b, np.uint64)


# The alignment of one word with the space before it: tokens of the first and of the second tokenizer, numbers of the
# linked pairs as little-endian 32-bit integers, and the groups of ids as text.  Plain values keep a process that
# remembers many words small.
Word = tuple[int, int, bytes, str | None]


class Aligner:
    """Alignments of words, remembered because most of a text are known words.

    Only with ``spelled`` do they hold their groups of ids as text.
    """

    def __init__(self, first_json: str, second_model: bytes, pairs: PerfectHash, spelled: bool):
        self.second = SentencePieceProcessor(model_proto=second_model)
        self.a_tokens, self.b_tokens = byte_level_tokens(first_json), piece_tokens(self.second)
        # Without special tokens, their strings in a text are ordinary text.
        self.first = Encoding("first", pat_str=PIECE_PATTERN, special_tokens={},
                              mergeable_ranks={token: i for i, token in enumerate(self.a_tokens) if token})
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_tokens, self.b_tokens))
        self.pairs, self.spelled = pairs, spelled
        self.words: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}

    def align(self, words: list[str]) -> list[Word | None]:
        """Alignments of words that follow each other; None for one whose bytes a tokenizer changes."""
        # The full stop is a word of its own, so that the first word may start with a line feed.
        text = "." + "".join(words)
        a = np.array(self.first.encode_ordinary(" " + text))
        b = np.array(self.second.encode(text))
        exact = [w.encode("utf-8", "replace") for w in (" .", *words)]
        whole = b"".join(exact)
        a_ids, b_ids = a.tolist(), b.tolist()
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        is_end = np.zeros(len(whole) + 1, bool)
        is_end[a_ends[a_ends <= len(whole)]] = True
        links = b_ends[is_end[np.minimum(b_ends, len(whole))]]
        ends = np.cumsum([len(w) for w in exact])
        at = np.searchsorted(links, ends)
        if (at[-1] == len(links) or (links[at] != ends).any() or b"".join(map(self.a_tokens.__getitem__, a_ids)) != whole
                or b"".join(map(self.b_tokens.__getitem__, b_ids)) != whole):
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:]) if half else [None]

        i, j = np.searchsorted(a_ends, links), np.searchsorted(b_ends, links)
        numbers = self.pairs.lookup(pair_keys(a[i], b[j])).astype("<i4").tobytes()
        sizes = zip(np.diff(i[at]).tolist(), np.diff(j[at]).tolist())
        at = (at + 1).tolist()
        if not self.spelled:
            return [(*size, numbers[4 * start:4 * end], None) for size, start, end in zip(sizes, at, at[1:])]
        a_text, b_text, i, j = list(map(str, a_ids)), list(map(str, b_ids)), (i + 1).tolist(), (j + 1).tolist()
        groups = [(a_text[k - 1] if k - h == 1 else ",".join(a_text[h:k])) + "|"
                  + (b_text[n - 1] if n - m == 1 else ",".join(b_text[m:n]))
                  for h, k, m, n in zip([0, *i], i, [0, *j], j)]
        return [(*size, numbers[4 * start:4 * end], ";".join(groups[start:end])) for size, start, end in zip(sizes, at, at[1:])]

    def learn(self, words: set[str]) -> None:
        """Aligns the words not known yet: those that end in white space alone, the others together."""
        if len(self.words) > WORD_LIMIT:
            self.older, self.words = self.words, {}
        unseen = [w for w in words if w not in self.words]
        new = [w for w in unseen if w not in self.older]
        self.words.update((w, self.older[w]) for w in unseen if w in self.older)
        spaced = [w for w in new if w[-1].isspace()]
        joined = [w for w in new if not w[-1].isspace()]
        for some in [[w] for w in spaced] + ([joined] if joined else []):
            self.words.update(zip(some, self.align(some)))

    def texts(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all known; none for a text that a tokenizer doesn't keep exactly."""
        cut = [WORD.findall(" " + t) if t else [] for t in texts]
        distinct = set().union(*cut)
        self.learn(distinct)
        changed = {w for w in distinct if self.words[w] is None}
        return [[] if changed and not changed.isdisjoint(words) else words for words in cut]


@lru_cache(maxsize=1)
def _aligner(first_json: str, second_model: bytes, pairs: PerfectHash, spelled: bool) -> Aligner:
    """The aligner of this process; later tasks go on with the words it knows."""
    return Aligner(first_json, second_model, pairs, spelled)


COLUMNS = pa.schema([(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
                    + [("groups_sha256", pa.string())])


class Alignment:
    """Two tokenizers, by their files: a byte-level BPE (JSON) and a sentencepiece model."""

    def __init__(self, spark: SparkSession, first_path: str, second_path: str):
        with open(first_path, encoding="utf-8") as f, open(second_path, "rb") as g:
            first, second = f.read(), g.read()
        pieces = SentencePieceProcessor(model_proto=second)
        self.pairs = PerfectHash(linkable_pairs(byte_level_tokens(first), piece_tokens(pieces)))
        # At most one pair for each byte of the vocabularies, so its size is bounded.
        self.files = spark.sparkContext.broadcast((first, second, self.pairs))

    def link_counts(self, docs: DataFrame) -> np.ndarray:
        """How often ``docs`` link each pair of ``self.pairs``."""
        files, size = self.files, len(self.pairs)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner, counts = _aligner(*files.value, spelled=False), np.zeros(size, np.int64)
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for start, end in text_slices(texts):
                    seen = Counter(chain.from_iterable(aligner.texts(texts[start:end])))
                    links = [aligner.words[w][2] for w in seen]
                    times = np.repeat(np.fromiter(seen.values(), np.int64, len(seen)), [len(x) // 4 for x in links])
                    np.add.at(counts, np.frombuffer(b"".join(links), "<i4"), times)
            yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

        vectors = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
        return vectors.treeAggregate(np.zeros(size, np.int64), np.add, np.add)

    def pair_table(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first id, second id, whether no pair of this second id has a higher count), by pair number."""
        a, b = (self.pairs.keys >> np.uint64(32)).astype(np.int64), (self.pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        highest = np.zeros(b.max() + 1, np.int64)
        np.maximum.at(highest, b, counts)
        return a, b, counts == highest[b]

    def measured(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` with the size of each document's alignment and the corpus counts of its links.

        Null and empty texts, and texts that one of the tokenizers doesn't
        keep byte by byte, have no tokens: zeros and ''.  Every row gives one
        row, repeated and null ids included; other columns play no part.
        """
        counts = self.link_counts(docs)
        shared = docs.sparkSession.sparkContext.broadcast((counts, self.pair_table(counts)[2]))
        files = self.files

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner, (counts, best) = _aligner(*files.value, spelled=True), shared.value

            def columns(texts: list[str]) -> dict[str, list]:
                texts = aligner.texts(texts)
                known = {w: i for i, w in enumerate(set().union(*texts))}
                a, b, links, groups = zip(*[aligner.words[w] for w in known]) if known else ((), (), (), ())
                ends = np.cumsum([0] + [len(x) // 4 for x in links])
                pairs = np.frombuffer(b"".join(links), "<i4")
                sums = [np.diff(np.concatenate(([0], np.cumsum(x[pairs])))[ends]) for x in (best.astype(np.int64), counts)]
                facts = np.array([a, b, np.diff(ends), np.diff(ends), *sums], np.int64)
                # The words of all texts in a row; each text's totals are differences of running sums.
                words = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64)
                running = np.zeros((len(facts), len(words) + 1), np.int64)
                np.cumsum(facts[:, words], axis=1, out=running[:, 1:])
                text_ends = np.cumsum([0] + [len(t) for t in texts])
                totals = np.diff(running[:, text_ends], axis=1).tolist()
                at = words.tolist()
                spelled = [sha256(";".join([groups[i] for i in at[start:end]]).encode()).hexdigest() if end > start else ""
                           for start, end in zip(text_ends.tolist(), text_ends[1:].tolist())]
                return dict(zip(COLUMNS.names, [*totals, spelled]))

            yield from add_columns(batches, "text", columns, COLUMNS)

        id_type = docs.schema["doc_id"].dataType.simpleString()
        types = ", ".join(f"{name} long" for name in COLUMNS.names[:-1])
        return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, {types}, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned between the two vocabularies of the folder in ``TOKENIZER_DIR``."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    alignment = Alignment(spark, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return alignment.measured(load(spark, folder, "documents"))
