"""Stupid-backoff scores of documents against the rest of the corpus.

S(w | context) is count(context w) / count(context) where other documents hold
the n-gram, and 0.4 times the score for a context one token shorter where none
does.  A document's own occurrences are left out of all counts.

Tokens are ids of a public subword vocabulary below 2 ** 16, so an n-gram of up
to three fits exactly into a long.

1. Documents are tokenised into blocks, saved once.
2. Each block explodes into its distinct n-grams with their counts, dealt into
   tables by the n-gram's hash.  What goes to one table is one row: the sorted
   n-grams as compressed differences, a few bytes for each.
3. Each table sums its counts over all blocks and answers every row with the
   totals alone, in the order of the row's n-grams.
4. Each block joins the totals to its n-grams, which it lists once more, and sums
   its documents' scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.packing import default_tokenizer, word_ids
from reelframe.llm.slices import text_slices
from reelframe.llm.storage import saved
from reelframe.llm.texthash import mix
from reelframe.sources.tables import load

ORDER = 3
BACKOFF = 0.4
BLOCK_CHARS = 1 << 22
SLICE_TOKENS = 1 << 17
# N-grams of all blocks that a count table holds at most, on average.
TABLE_NGRAMS = 1 << 22


def ngrams(tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that ends at each token as a long, with n in the top bits; -1 where the text is shorter."""
    key = np.full(len(tokens), n, np.int64)
    for back in range(n - 1, -1, -1):
        key[back:] = (key[back:] << 16) | tokens[:len(tokens) - back]
        key[:back] = -1
    if n > 1:
        key[n - 1:][owner[n - 1:] != owner[:len(owner) - n + 1]] = -1
    return key


def packed(values: np.ndarray) -> bytes:
    """Non-negative numbers below 2 ** 63, compressed byte by byte, so that small ones take little room."""
    planes = values.astype("<u8").view(np.uint8).reshape(len(values), 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, len(planes) // 8).T).view("<i8").ravel()


def _blocked(tokenizer):
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("tokens", pa.binary())])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made = word_ids(tokenizer.value), 0
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        size = 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "block": (TaskContext.get().partitionId() << 32) + made, "doc_ids": ids,
                "lengths": [len(x) for x in tokens], "tokens": packed(np.concatenate(tokens))}], schema=schema)

        for batch in batches:
            texts, doc_ids = [t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id").to_pylist()
            for start, end in text_slices(texts):
                ids += doc_ids[start:end]
                tokens += [x.astype(np.uint16) for x in encoder.encode(texts[start:end])]
                size += sum(map(len, texts[start:end]))
                if size >= BLOCK_CHARS:
                    yield row()
                    ids, tokens, size, made = [], [], 0, made + 1
        if ids:
            yield row()
    return block


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The block's tokens and the document of each."""
    return unpacked(row["tokens"]), np.repeat(np.arange(len(row["lengths"])), row["lengths"])


def dealt_ngrams(tokens: np.ndarray, owner: np.ndarray, order: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct n-grams and their counts, by table and n-gram, and where each table's begin."""
    every = np.concatenate([ngrams(tokens, owner, n) for n in range(1, order + 1)])
    key, count = np.unique(every[every >= 0], return_counts=True)
    table = (mix(key.astype(np.uint64)) % np.uint64(tables)).astype(np.int64)
    by_table = np.argsort(table, kind="stable")
    return key[by_table], count[by_table], np.searchsorted(table[by_table], np.arange(tables + 1))


def _exploded(order: int, tables: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                key, count, starts = dealt_ngrams(*_tokens(row), order, tables)
                for table in np.flatnonzero(np.diff(starts)).tolist():
                    part = slice(starts[table], starts[table + 1])
                    yield pa.RecordBatch.from_pydict({
                        "table": pa.array([table], pa.int64()), "block": [row["block"]],
                        "ngrams": [packed(np.diff(key[part], prepend=0))], "counts": [packed(count[part])]})
    return explode


def _totals(rows: pa.Table) -> pa.Table:
    """For each block's n-grams in one table, their counts over all blocks."""
    keys = [np.cumsum(unpacked(x)) for x in rows["ngrams"].to_pylist()]
    counts = np.concatenate([unpacked(x) for x in rows["counts"].to_pylist()])
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(number, counts)[number].astype(np.int64)
    parts = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"table": rows["table"], "block": rows["block"], "totals": [packed(x) for x in parts]})


def _others(key: np.ndarray, owner: np.ndarray, known: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How often other documents hold the n-gram at each token; never, if it is not among ``known``."""
    if not len(known):
        return np.zeros(len(key))
    order = np.lexsort((owner, key))
    new = np.ones(len(key), bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(owner[order]) != 0)
    start = np.flatnonzero(new)
    own = np.diff(np.append(start, len(key)))
    out = np.zeros(len(key))
    found = key[order][start]
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    out[order] = np.repeat(np.where(known[at] == found, total[at] - own, 0), own)
    return out


def backoff_scores(tokens: np.ndarray, owner: np.ndarray, lengths: np.ndarray, known: np.ndarray, total: np.ndarray,
                   corpus_tokens: int, order: int) -> np.ndarray:
    """log S of each token, from the counts ``total`` of the sorted n-grams ``known``."""
    rest = np.maximum(corpus_tokens - lengths, 1)[owner]
    counts = [rest] + [_others(ngrams(tokens, owner, n), owner, known, total) for n in range(1, order + 1)]
    # A token that no other document has counts as half an occurrence.
    score = np.log(np.maximum(counts[1], 0.5) / rest)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for n in range(2, order + 1):
        context = np.zeros(len(tokens))
        context[1:] = counts[n - 1][:-1]
        seen = np.log(np.maximum(counts[n], 1) / np.maximum(context, 1))
        score = np.where(place < n - 1, score, np.where(counts[n] > 0, seen, np.log(BACKOFF) + score))
    return score


def language_model_scores(docs: DataFrame, tokenizer_path: str, order: int = ORDER) -> DataFrame:
    """(doc_id, n_tokens, log_score) for each row of ``docs`` (doc_id, text).

    ``log_score`` is the sum of the natural logarithms of the tokens' scores;
    a null or empty text has no tokens and a score of 0.  Repeated rows count
    as documents of their own.  ``order`` is the longest n-gram, up to 3.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    blocks = saved(docs.select("doc_id", "text").mapInArrow(
        _blocked(tokenizer), "block long, doc_ids array<long>, lengths array<long>, tokens binary"), "tokens")
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    corpus = blocks.agg(F.sum(length)).first()[0] or 0
    tables = -(-corpus * order // TABLE_NGRAMS) or 1
    totals = (blocks.mapInArrow(_exploded(order, tables), "table long, block long, ngrams binary, counts binary")
              .groupBy("table").applyInArrow(_totals, "table long, block long, totals binary"))

    def score(texts: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        tokens, owner = _tokens(row)
        known = dealt_ngrams(tokens, owner, order, tables)[0]
        answers = ngram_totals.sort_by("table")["totals"].to_pylist()
        total = np.concatenate([unpacked(x) for x in answers]) if answers else np.zeros(0, np.int64)
        by_ngram = np.argsort(known)
        known, total = known[by_ngram], total[by_ngram]

        lengths = np.asarray(row["lengths"], np.int64)
        ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
        scores, first = np.zeros(len(lengths)), 0
        while first < len(lengths):
            # Some documents at a time, so that memory follows the longest one.
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_TOKENS, "right")) - 1)
            part = slice(ends[first], ends[last])
            if ends[last] > ends[first]:
                value = backoff_scores(tokens[part], owner[part] - first, lengths[first:last], known, total, corpus, order)
                scores[first:last] = np.bincount(owner[part] - first, value, last - first)
            first = last
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": lengths, "log_score": scores})

    return (blocks.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, log_score double"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's score against all others, in total and per token."""
    scores = language_model_scores(load(spark, folder, "documents"), default_tokenizer())
    return scores.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_tokens", F.lit(0)))
