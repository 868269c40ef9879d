"""Catalog feed parsing, quarantine and upserts on made-up feed lines."""

from __future__ import annotations

from reelframe.operators.merge import record_history, upsert_catalog
from reelframe.sources import feed

from tests import fixture_tables as fx

# Made-up feed lines; several are malformed on purpose, one per rejection reason.
LINES = [
    (1, "movieId,title,genres"),
    (2, '10,"Say ""Hi"", Bob (2001)",Comedy'),
    (3, ""),
    (4, "   "),
    (5, '11,"Open (2010),Horror'),
    (6, "12,Two fields"),
    (7, "13,a,b,c"),
    (8, "x1,Bad (1999),Drama"),
    (9, ",Empty id,Drama"),
    (10, "1,New Alpha (1995),"),
    (11, "1,Newer Alpha (1995),Drama"),
    (12, "movieId,title,genres"),
    (13, '14," padded ",War'),
]


def _feed(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_parse_and_reject_reasons(spark):
    parsed = feed.parse_lines(_feed(spark))
    rejects = {r.line_no: r.reason for r in feed.rejects(parsed).collect()}
    assert rejects == {1: "header", 3: "blank", 4: "blank", 5: "unclosed_quote", 6: "field_count",
                       7: "field_count", 8: "bad_id", 9: "bad_id", 12: "header"}
    records = {r.line_no: (r.movieId, r.title, r.genres) for r in feed.records(parsed).collect()}
    assert records == {2: (10, 'Say "Hi", Bob (2001)', "Comedy"), 10: (1, "New Alpha (1995)", None),
                       11: (1, "Newer Alpha (1995)", "Drama"), 13: (14, " padded ", "War")}


def test_parse_and_reject_cover_every_line_once(spark):
    parsed = feed.parse_lines(_feed(spark))
    ids = [r.line_no for r in feed.records(parsed).collect()] + [r.line_no for r in feed.rejects(parsed).collect()]
    assert sorted(ids) == [n for n, _ in LINES]


def test_upsert_last_record_wins_and_is_idempotent(spark):
    records = feed.records(feed.parse_lines(_feed(spark)))
    merged = upsert_catalog(fx.movies(spark), records)
    got = {r.movieId: (r.title, r.source) for r in merged.collect()}
    assert got[1] == ("Newer Alpha (1995)", "feed")
    assert got[2] == ("Beta (2001)", "catalog")
    assert got[10][1] == "feed" and got[14] == (" padded ", "feed")
    again = upsert_catalog(merged, records)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_apply_feed_twice_leaves_the_table_unchanged(spark, tmp_path):
    from reelframe.plans import catalog_feed
    from reelframe.sources import snapshots
    root = str(tmp_path / "catalog")
    catalog_feed.seed_catalog(fx.movies(spark), root)
    first = catalog_feed.apply_feed(spark, root, _feed(spark), str(tmp_path / "q1"))
    second = catalog_feed.apply_feed(spark, root, _feed(spark), str(tmp_path / "q2"))
    a = snapshots.read_version(spark, root, first)
    b = snapshots.read_version(spark, root, second)
    assert second == first + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert spark.read.parquet(str(tmp_path / "q1")).count() == 9


def test_record_history_matches_brute_force_across_blocks(spark):
    import random

    rng = random.Random(7)
    # One hot key holds a third of the records; others repeat a few times or once.
    rows = []
    for line_no in range(1, 301):
        key = 1 if line_no % 3 == 0 else rng.choice([2, 3, 4, 5, 6, 7, 8, 9, None])
        rows.append((line_no, key, f"t{line_no}"))
    records = spark.createDataFrame(rows, "line_no bigint, movieId bigint, title string")
    want = {}
    for line_no, key, _ in rows:
        later = [n for n, k, _ in rows if k == key and n > line_no] if key is not None else \
            [n for n, k, _ in rows if k is None and n > line_no]
        want[line_no] = min(later) if later else None
    for block_size in (1, 4, 7, 1 << 16):
        got = {x.line_no: x.replaced_by for x in record_history(records, "movieId", "line_no", block_size).collect()}
        assert got == want, block_size


def test_feed_history_marks_the_applied_record(spark):
    records = feed.records(feed.parse_lines(_feed(spark)))
    got = {x.line_no: x.replaced_by for x in record_history(records, "movieId", "line_no").collect()}
    assert got == {2: None, 10: 11, 11: None, 13: None}


def test_very_long_lines_parse(spark):
    """Made-up lines far longer than a stack could hold step by step."""
    title = "long " * 40_000
    lines = [(1, f'7,"{title}",Drama'), (2, "," * 100_000), (3, '"' + '""' * 50_000 + '",x,y')]
    parsed = {r.line_no: r for r in feed.parse_lines(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert parsed[1].reason is None and parsed[1].title == title
    assert parsed[2].reason == "field_count" and parsed[3].reason == "bad_id"


def test_failed_merge_can_be_repeated_and_source_stays(spark, tmp_path):
    """Made-up feeds: a half-written version is written again, and a later feed leaves earlier sources alone."""
    from reelframe.plans.catalog_feed import apply_feed, seed_catalog

    root, rejected = str(tmp_path / "catalog"), str(tmp_path / "rejected")
    seed_catalog(spark.createDataFrame([(1, "A", "Drama"), (2, "B", "Drama")], "movieId long, title string, genres string"), root)
    for folder in ("catalog/v=000000001", "rejected/v=000000001"):
        (tmp_path / folder).mkdir(parents=True)
    lines = "line_no long, line string"
    assert apply_feed(spark, root, spark.createDataFrame([(1, "1,A2,Drama")], lines), rejected) == 1
    assert apply_feed(spark, root, spark.createDataFrame([(1, "2,B2,Drama")], lines), rejected) == 2
    rows = spark.read.parquet(root + "/v=000000002").collect()
    assert {(r.movieId, r.title, r.source) for r in rows} == {(1, "A2", "feed"), (2, "B2", "feed")}


def test_quoted_fields_keep_line_end_characters(spark):
    lines = [(1, '7,"Split\rtitle (2001)","Drama\u0085War"'), (2, '8,"Ends\r","\u0085"'), (3, '"9\r",a,b'), (4, "10,a,b\r")]
    parsed = feed.parse_lines(spark.createDataFrame(lines, "line_no bigint, line string"))
    assert [tuple(r) for r in feed.records(parsed).orderBy("line_no").collect()] == [
        (1, 7, "Split\rtitle (2001)", "Drama\u0085War"), (2, 8, "Ends\r", "\u0085"), (4, 10, "a", "b\r")]
    assert [r.reason for r in feed.rejects(parsed).collect()] == ["bad_id"]
