"""Line rules and text measures, the measures against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelframe.llm.line_cleaning import cleaned_lines, line_fault

SCHEMA = "doc_id long, text string, kept string, n_words int"
PROSE = "The river rose in spring, and the old mill at its bend stood empty for most of the year."


@pytest.mark.parametrize("line, fault", [
    (PROSE, None), ("", None), ("Chapter 4", None), ("It rained.", None), ("“Is that so?”", None),
    ("Home | News | Contact | About", "navigation"), ("Home News Login", "navigation"),
    ("© 2020 Mill Museum. All rights reserved.", "boilerplate"), ("Please enable JavaScript to read on.", "boilerplate"),
    ("buy### now$$$ best*** deal&&&", "symbols"), (PROSE[:-1], "punctuation"), (PROSE[:-1] + " 1923", None)])
def test_faults_of_lines(line, fault):
    assert line_fault(line) == fault


def direct_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, repeated = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            repeated.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_direct_count(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a ", "b ", "c ", "é ", "|", "\n", "\t", "a b c\n", "\0 "]) for _ in range(rng.randint(0, 90)))
             for _ in range(200)] + ["a b c " * 4000, "", None, None, "same same", "same same"]
    rows = [(2**60 + i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    out = cleaned_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out]
    assert sorted(got, key=str) == sorted([(i, *direct_measures(t or "")) for i, t, *_ in rows], key=str)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in out)


def test_verdict_follows_the_share_of_words_lost(spark):
    prose = [PROSE, "Nobody knew who had left the lamp burning in the upper window that night."]
    menu = "Home | News | Contact | About | Login | Help"
    texts = {1: "\n".join(prose), 2: "\n".join([menu, *prose]), 3: "\n".join([menu, prose[1], *[menu + " | x" * i for i in range(4)]]),
             4: "Too short."}
    rows = {r.doc_id: r for r in cleaned_lines(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: True, 2: True, 3: False, 4: False}
    assert rows[1].cleaned_text == texts[1] and rows[2].cleaned_text == "\n".join(prose)
    assert cleaned_lines(spark.createDataFrame([], SCHEMA)).count() == 0
