"""Streaming jobs: results after a stop and restart equal the batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelframe.operators import explore, features, labeling
from reelframe.sources import changes, snapshots
from reelframe.streaming import jobs

from tests import fixture_tables as fx


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(df, folder, parts):
    """Writes ``df`` in ``parts`` separate deliveries of files under ``folder``."""
    chunks = df.withColumn("_p", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        chunks.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _more_ratings(spark):
    rows = fx.RATINGS + [(1, 3.5), (4, 5.0), (99, 2.0), (3, 0.0), (2, 1.5)]
    t0 = dt.datetime(2019, 12, 30)
    # The last row is late: an old timestamp in a later delivery.
    data = [(300 + i, m, r, t0 + dt.timedelta(days=40 * i)) for i, (m, r) in enumerate(rows)]
    data.append((999, 1, 4.0, dt.datetime(1997, 5, 5)))
    return spark.createDataFrame(data, "userId bigint, movieId bigint, rating double, timestamp timestamp")


def test_rating_stats_and_labels_survive_restart(spark, tmp_path):
    ratings = _more_ratings(spark)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first, second = ratings.randomSplit([0.5, 0.5], seed=3)
    _deliver(first, src, 2)
    jobs.run_quadrant_labels(spark, src, out, ck)
    _deliver(second, src, 2)
    jobs.run_quadrant_labels(spark, src, out, ck)
    jobs.run_quadrant_labels(spark, src, out, ck)  # nothing new: no change
    assert _same(changes.read_table(spark, f"{out}/stats", ["movieId"]), labeling.rating_stats(ratings))
    assert _same(changes.read_table(spark, f"{out}/labels", ["movieId"]), labeling.quadrant_labels(ratings))


def _forget_last_commit(checkpoint):
    """Leaves the checkpoint as a crash between the last table write and the stream's own commit would."""
    commits = [p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


TAG_JOBS = {
    "tag_sets": lambda spark, src, out, ck: jobs.run_tag_sets(spark, src, out, ck),
    "most_tagged": lambda spark, src, out, ck: jobs.run_most_tagged(spark, src, fx.movies(spark), out, ck),
}


@pytest.mark.parametrize("name", TAG_JOBS)
def test_tag_streams_survive_a_stop_and_a_crash(spark, tmp_path, name):
    tags = fx.tags(spark)
    src, out, checkpoint = str(tmp_path / "src"), str(tmp_path / "out"), tmp_path / "ck"
    _deliver(tags.where("userId % 2 = 0"), src, 1)
    TAG_JOBS[name](spark, src, out, str(checkpoint))
    _forget_last_commit(checkpoint)
    _deliver(tags.where("userId % 2 = 1"), src, 1)
    TAG_JOBS[name](spark, src, out, str(checkpoint))
    if name == "tag_sets":
        assert _same(changes.read_table(spark, f"{out}/sets", ["movieId"]), features.movie_tag_sets(tags))
    else:
        assert _same(snapshots.read_latest(spark, f"{out}/top"), explore.most_tagged(tags, fx.movies(spark)))


def test_feature_stream_survives_a_stop_and_a_crash(spark, tmp_path):
    tags, ratings, movies = fx.tags(spark), _more_ratings(spark), fx.movies(spark)
    t, r, out, checkpoint = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "out"), tmp_path / "ck"
    for part in (0, 1):
        _deliver(tags.where(f"userId % 2 = {part}"), t, 1)
        _deliver(ratings.where(f"userId % 2 = {part}"), r, 1)
        jobs.run_feature_table(spark, t, r, movies, out, str(checkpoint))
        if part == 0:
            _forget_last_commit(checkpoint)
    assert _same(changes.read_table(spark, f"{out}/features", ["movieId"]), features.feature_table(movies, tags, ratings))


def test_catalog_stream_survives_a_stop_and_a_crash(spark, tmp_path):
    from reelframe.operators.merge import upsert_catalog
    from reelframe.sources import feed
    from tests.test_feed import LINES

    lines = spark.createDataFrame(LINES, "line_no bigint, line string")
    src, out, checkpoint = str(tmp_path / "src"), str(tmp_path / "out"), tmp_path / "ck"
    jobs.seed_feed_catalog(fx.movies(spark), out)
    _deliver(lines.where("line_no <= 10"), src, 1)
    jobs.run_catalog_upsert(spark, src, out, str(checkpoint))
    _forget_last_commit(checkpoint)
    _deliver(lines.where("line_no > 10"), src, 1)
    jobs.run_catalog_upsert(spark, src, out, str(checkpoint))
    got = jobs.read_catalog(spark, out)
    assert _same(got, upsert_catalog(fx.movies(spark), feed.records(feed.parse_lines(lines))))
    assert _same(spark.read.parquet(f"{out}/quarantine").drop("batch"), feed.rejects(feed.parse_lines(lines)))


def test_tag_sets_and_most_tagged(spark, tmp_path):
    tags = fx.tags(spark)
    src = str(tmp_path / "tags")
    _deliver(tags, src, 3)
    jobs.run_tag_sets(spark, src, str(tmp_path / "sets"), str(tmp_path / "ck1"))
    assert _same(changes.read_table(spark, str(tmp_path / "sets/sets"), ["movieId"]), features.movie_tag_sets(tags))
    jobs.run_most_tagged(spark, src, fx.movies(spark), str(tmp_path / "top"), str(tmp_path / "ck2"))
    assert _same(snapshots.read_latest(spark, str(tmp_path / "top/top")), explore.most_tagged(tags, fx.movies(spark)))


def test_monthly_counts_include_late_rows(spark, tmp_path):
    ratings = _more_ratings(spark)
    src = str(tmp_path / "src")
    _deliver(ratings, src, 3)
    jobs.run_monthly_rating_counts(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = changes.read_table(spark, str(tmp_path / "out"), ["month_start"])
    expected = ratings.groupBy(jobs.utc_month_start(F.col("timestamp")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    assert _same(got, expected)
    assert got.where(F.col("month_start") == F.lit(dt.datetime(1997, 5, 1))).count() == 1


def test_feature_table_stream_equals_batch(spark, tmp_path):
    tags, ratings, movies = fx.tags(spark), _more_ratings(spark), fx.movies(spark)
    _deliver(tags, str(tmp_path / "t"), 2)
    _deliver(ratings, str(tmp_path / "r"), 3)
    jobs.run_feature_table(spark, str(tmp_path / "t"), str(tmp_path / "r"), movies, str(tmp_path / "out"),
                           str(tmp_path / "ck"))
    got = changes.read_table(spark, str(tmp_path / "out/features"), ["movieId"])
    assert _same(got, features.feature_table(movies, tags, ratings))


def test_catalog_stream_order_independent(spark, tmp_path):
    from reelframe.operators.merge import upsert_catalog
    from reelframe.sources import feed
    from tests.test_feed import LINES
    lines = spark.createDataFrame(LINES, "line_no bigint, line string")
    src = str(tmp_path / "src")
    # Later lines are delivered first.
    lines.where("line_no > 10").coalesce(1).write.parquet(src)
    lines.where("line_no <= 10").coalesce(1).write.mode("append").parquet(src)
    jobs.seed_feed_catalog(fx.movies(spark), str(tmp_path / "out"))
    jobs.run_catalog_upsert(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = jobs.read_catalog(spark, str(tmp_path / "out"))
    expected = upsert_catalog(fx.movies(spark), feed.records(feed.parse_lines(lines)))
    assert _same(got, expected)
    rejects = spark.read.parquet(str(tmp_path / "out/quarantine")).drop("batch")
    assert _same(rejects, feed.rejects(feed.parse_lines(lines)))
