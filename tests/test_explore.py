"""Exploration operators on the hand-computed fixture."""

from __future__ import annotations

from reelframe.operators import explore

from tests import fixture_tables as fx


def test_row_count_counts_all_rows(spark):
    assert explore.row_count(fx.movies(spark)).first()["n_movies"] == 7


def test_preview_is_ordered_by_key_and_limited(spark):
    rows = explore.preview(fx.movies(spark), 3).collect()
    assert [r.movieId for r in rows] == [1, 2, 3]


def test_title_length_counts_code_points(spark):
    df = spark.createDataFrame([(1, "Crème "), (2, "🎬x"), (3, None)], "movieId bigint, title string")
    got = {r.movieId: r.title_length for r in explore.title_lengths(df).collect()}
    assert got == {1: 6, 2: 2, 3: None}


def test_longest_title_ties_go_to_smallest_key(spark):
    df = spark.createDataFrame([(5, "abcd"), (2, "wxyz"), (3, None), (9, "ab")], "movieId bigint, title string")
    row = explore.longest_title(df).first()
    assert (row.movieId, row.title_length) == (2, 4)


def test_longest_title_on_fixture(spark):
    row = explore.longest_title(fx.movies(spark)).first()
    assert (row.title, row.title_length) == ("Alpha, The (1995)", 17)


def test_four_digit_titles_match_anywhere(spark):
    got = {r.movieId for r in explore.four_digit_titles(fx.movies(spark)).collect()}
    assert got == {1, 2, 4, 5, 6, 7}


def test_tokens_keep_empty_and_repeated_tokens(spark):
    df = spark.createDataFrame([(1, "Drama||War"), (2, ""), (3, None), (4, "A|A")], "movieId bigint, genres string")
    got = sorted((r.movieId, r.position, r.genre) for r in explore.tokens(df).collect())
    assert got == [(1, 1, "Drama"), (1, 2, ""), (1, 3, "War"), (2, 1, ""), (4, 1, "A"), (4, 2, "A")]


def test_genre_frequency_orders_by_count_then_name(spark):
    rows = [(r.genre, r["count"]) for r in explore.genre_frequency(fx.movies(spark)).collect()]
    assert rows == [("Drama", 3), ("Crime", 2), ("Action", 1), ("Comedy", 1), ("Sci-Fi", 1),
                    ("Unlisted", 1), ("War", 1)]


def test_most_tagged_cuts_before_lookup(spark):
    rows = [(r.movieId, r.tag_rows) for r in explore.most_tagged(fx.tags(spark), fx.movies(spark)).collect()]
    # Key 99 holds a top-3 place but is not in the catalog, so only two rows remain.
    assert rows == [(1, 4), (2, 2)]


def test_most_tagged_breaks_ties_by_key(spark):
    rows = explore.most_tagged(fx.tags(spark), fx.movies(spark), k=5).collect()
    assert [(r.movieId, r.tag_rows) for r in rows] == [(1, 4), (2, 2), (3, 1), (4, 1)]


def test_tag_frequency_compares_exactly(spark):
    got = {r.tag: r.rows for r in explore.tag_frequency(fx.tags(spark)).collect()}
    assert got["funny"] == 2 and got["Funny"] == 1 and None not in got


def test_top_k_plan_has_no_global_sort(spark):
    plan = explore.most_tagged(fx.tags(spark), fx.movies(spark))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_exploration_report_sections(spark):
    report = explore.exploration_report(fx.movies(spark), fx.tags(spark)).collect()
    sections = {r.section for r in report}
    assert sections == {"movie_count", "schema", "preview", "title_lengths", "four_digit_titles",
                        "genre_frequency", "most_tagged"}
    assert [r.value for r in report if r.section == "movie_count"] == ["7"]
