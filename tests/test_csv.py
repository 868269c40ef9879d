"""CSV round trips, schema discovery and exports in fresh folders."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from reelframe.plans import exports
from reelframe.sources import csv as csv_io

# Made-up titles with commas, doubled quotes, accents and surrounding spaces.
MOVIES = [
    (1, 'Say "Hi", Bob (2001)', "Comedy"),
    (2, "Alpha, The (1995)", "Drama|Comedy"),
    (3, "Crème brûlée ", ""),
    (4, " Lead space", None),
    (5, "Plain", "War"),
]


def _movies(spark):
    return spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")


def test_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    folder = str(tmp_path / "movies")
    csv_io.write_csv(_movies(spark), folder, files=2)
    back = csv_io.read_csv(spark, folder)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "string", "string"]
    got = {r.movieId: (r.title, r.genres) for r in back.collect()}
    # An empty string reads back as null.
    assert got == {m: (t, g or None) for m, t, g in MOVIES}


def test_second_write_fails_and_keeps_first(spark, tmp_path):
    folder = str(tmp_path / "export")
    exports.export_movies(_movies(spark), folder)
    files = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(files) == 1
    before = open(files[0], encoding="utf-8").read()
    with pytest.raises(Exception):
        exports.export_movies(_movies(spark), folder)
    assert open(files[0], encoding="utf-8").read() == before
    text = exports.read_as_text(spark, folder)
    assert {r.movieId for r in text.collect()} == {str(m) for m, _, _ in MOVIES}


def test_schema_discovery(spark, tmp_path):
    folder = str(tmp_path / "schema")
    csv_io.write_csv(_movies(spark), folder)
    rows = [tuple(r) for r in csv_io.discover_schema(spark, folder).collect()]
    assert rows == [(1, "movieId", "int", True), (2, "title", "string", True), (3, "genres", "string", True)]


def test_declared_schema_scans_with_epoch_seconds(spark, tmp_path):
    # Made-up tags: commas, quotes, emoji, padding, the empty tag and a null tag.
    t = dt.datetime(2001, 2, 3, 4, 5, 6)
    rows = [(1, 2, 'a, "b"', t), (1, 2, " 🎬 ", t), (3, 4, "", t), (3, 4, None, t)]
    tags = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp timestamp")
    folder = str(tmp_path / "tags")
    csv_io.write_csv(csv_io.with_epoch_seconds(tags), folder, files=2)
    back = csv_io.read_tags_csv(spark, folder)
    assert back.exceptAll(tags).count() == 0 and tags.exceptAll(back).count() == 0
