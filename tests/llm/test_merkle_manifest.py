"""The Merkle manifest against a plain tree built level by level."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from reelframe.llm import merkle_manifest
from reelframe.llm.merkle_manifest import append_log, digest, fold, log_position, siblings, tamper_test

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, number int, tree string"


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 11, 16, 37])
def test_log_holds_every_node_at_its_position(n):
    leaves = [digest(str(i)) for i in range(n)]
    levels = levels_of(leaves)
    log = append_log(leaves, len(levels) - 1)
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for level, nodes in enumerate(levels):
        assert [log[log_position(level, i, n)] for i in range(len(nodes))] == nodes
    for i, leaf in enumerate(leaves):
        assert fold(leaf, siblings("".join(log), i, n, len(levels) - 1)) == log[-1]


def expected(rows, share=7):
    """(doc_id, leaf, subroot, root, proof digest, folded root) of every row."""
    def leaf(row, more=0):
        values = [row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4]]
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    def ways(nodes):
        out = [[] for _ in nodes]
        for level, below in enumerate(levels_of(nodes)[:-1]):
            for i in range(len(nodes)):
                other = (i >> level) ^ 1
                out[i].append((other & 1, below[other]) if other < len(below) else None)
        return out

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs]
    subroots = [levels_of([leaf(r) for r in g])[-1][0] for g in groups]
    root, out = levels_of(subroots)[-1][0] if rows else None, []
    for group, subroot, upper in zip(groups, subroots, ways(subroots)):
        for row, lower in zip(group, ways([leaf(r) for r in group])):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % share == 0
            node = leaf(row, 1 if changed else 0)
            for step in lower + upper:
                node = digest(node) if step is None else digest(node, step[1]) if step[0] else digest(step[1], node)
            proof = sha256("".join(s[1] for s in lower + upper if s).encode()).hexdigest()
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("segment_levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, segment_levels):
    monkeypatch.setattr(merkle_manifest, "SEGMENT_LEVELS", segment_levels)
    rows = [(i, f"s{i % 3}", "en" if i % 3 else None, i, "tëxt " * (i % 5)) for i in range(70)]
    rows += [(2**60 + 1, "s", "de", 4, "four"), (None, "s", "de", 4, "four"), (None, None, "de", None, None),
             (500, "s", "zü", None, ""), (501, "s", "", 10**6, "x" * 10**6), (502, "s", "fr", 1, "a"), (502, "s", "fr", 1, "a")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    got = tamper_test(docs.repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert not all(r.verified for r in got) and sum(r.verified for r in got) > len(got) // 2


def test_manifest_of_no_rows(spark):
    assert tamper_test(spark.createDataFrame([], SCHEMA)).count() == 0
