"""Line-first cleaning of documents.

Each line is judged by itself.  It goes if it is navigation (fields between
bars or arrows, or a short line of menu words), boilerplate (a notice of a
site, not of its text), mostly symbols, or a longer line that no punctuation
ends.  A document that loses too large a share of its words with these lines
is rejected.  Measures of repetition in the whole text reject a document too.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.slices import add_columns
from reelframe.sources.tables import load

SPACE = " \t\n\v\f\r"       # words are runs of all other characters
SYMBOLS = "#*$%&|<>"
WINDOW = 8                   # words in a run that may repeat
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 40        # of a document's words, with the lines that go

# A line of this many words or more has to end like a sentence, or with a figure.
SENTENCE_WORDS = 12
SENTENCE_END = re.compile(r"""(?:[.!?:;…。！？؟।][\W_]*|\d)$""")
# Symbols on more than a third of a line's words.
MAX_SYMBOLS_A_WORD = 1 / 3
FIELD_BREAKS = re.compile(r"[|›»→•·](?!\S)")
# Words of menus; a line of up to six words that holds nothing else is navigation.
MENU_WORDS = frozenset("""about account back blog careers cart categories contact faq help home login logout
menu more news next previous privacy register search share shop signup sitemap skip subscribe support terms top""".split())
# Notices that belong to a site; they count in lines of up to thirty words.
NOTICE = re.compile(r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:uses?|accept) cookies"
                    r"|enable javascript|lorem ipsum|click here|sign up for our|subscribe to our|powered by \w+$")


def line_fault(line: str) -> str | None:
    """Why ``line`` goes: 'navigation', 'boilerplate', 'symbols' or 'punctuation'; None if it stays."""
    words = line.split()
    if not words:
        return None
    if len(FIELD_BREAKS.findall(line)) * 5 > len(words):
        return "navigation"
    if len(words) <= 6 and all(w.strip(".,:").lower() in MENU_WORDS for w in words):
        return "navigation"
    if len(words) <= 30 and NOTICE.search(line):
        return "boilerplate"
    if sum(map(line.count, SYMBOLS)) > MAX_SYMBOLS_A_WORD * len(words):
        return "symbols"
    if len(words) >= SENTENCE_WORDS and not SENTENCE_END.search(line[-40:]):
        return "punctuation"
    return None


def repeated_words(texts: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """For each text, its words inside runs of ``window`` words found twice or more in it.

    Runs get exact numbers by doubling: a run of two words is a pair of
    word numbers, one of four a pair of those, and so on.
    """
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if len(owner) < window:
        return np.zeros(len(texts), np.int64)
    run = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    length = 1
    while length < window:
        run = pd.factorize(run[:-length] * (run.max() + 1) + run[length:])[0].astype(np.int64)
        length *= 2
    inside = np.flatnonzero(owner[:len(run)] == owner[window - 1:])
    found = pd.factorize(run[inside] * len(texts) + owner[inside])[0]
    twice = inside[np.bincount(found)[found] > 1] if len(found) else inside
    edges = np.bincount(twice, minlength=len(owner) + 1) - np.bincount(twice + window, minlength=len(owner) + 1)
    return np.bincount(owner, weights=np.cumsum(edges[:-1]) > 0, minlength=len(texts)).astype(np.int64)


def measures(texts: list[str]) -> dict[str, list]:
    """The columns of ``cleaned_lines`` for some texts."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    out: dict[str, list] = {name: [] for name in MEASURES.names}
    out["n_words"] = [len(w) for w in words]
    out["n_repeat_words"] = repeated_words(words).tolist()
    for text in texts:
        out["word_chars"].append(len(text) - sum(map(text.count, SPACE)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        lines = text.split("\n")
        held = [line for line in lines if line.strip(SPACE)]
        out["n_dup_lines"].append(len(held) - len(set(held)))
        faulty = {line for line in set(held) if line_fault(line)}
        out["cleaned_text"].append("\n".join(line for line in lines if line not in faulty) if faulty else text)
        out["n_lost_words"].append(sum(len(line.split()) for line in held if line in faulty))
    return out


MEASURES = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("n_lost_words", pa.int64()),
                      ("cleaned_text", pa.string())])


def cleaned_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, measures of the whole text, the text without faulty lines, and the verdict.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with
    more than ``MAX_REPEATED_PERCENT`` of them in repeated runs.  ``kept``
    also needs a loss of at most ``MAX_LOST_PERCENT`` of the words.  A null
    text counts as empty, so it fails.  Every row gives one row, repeated
    and null ids included; other columns of ``docs`` play no part.
    """
    rows = docs.select("doc_id", "text")
    types = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long"
    id_type = rows.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(lambda batches: add_columns(batches, "text", measures, MEASURES),
                               f"doc_id {id_type}, {types}, cleaned_text string")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.col("n_lost_words") <= MAX_LOST_PERCENT * F.col("n_words"))))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the line rules, with the measures of their texts."""
    return cleaned_lines(load(spark, folder, "documents")).drop("cleaned_text")
