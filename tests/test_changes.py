"""Keyed tables kept as changes: reads, folding and the size of updates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.sources import changes, snapshots

SCHEMA = "id bigint, at bigint, name string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fold_versions", [1, 2, 256])
def test_newest_rows_win_whether_folded_or_not(spark, tmp_path, monkeypatch, fold_versions):
    monkeypatch.setattr(changes, "FOLD_VERSIONS", fold_versions)
    root = str(tmp_path / "t")
    assert changes.read_table(spark, root, ["id"]) is None
    updates = [[(1, 5, "a"), (2, 5, "b"), (None, 5, "n"), (4, None, "d"), (4, None, "d")], [(1, 3, "old"), (3, 1, None)],
               [(None, 6, "m"), (2, 5, "tie")], []]
    for version, rows in enumerate(updates):
        changes.write_changes(spark.createDataFrame(rows, SCHEMA), root, version, ["id"], ["at"])
    # Equal rows of one update all stay; a smaller "at" never replaces a larger one.
    assert _rows(changes.read_table(spark, root, ["id"], ["at"])) == sorted(
        [(1, 5, "a"), (2, 5, "tie"), (3, 1, None), (4, None, "d"), (4, None, "d"), (None, 6, "m")], key=repr)
    assert (snapshots.latest_version(spark, f"{root}/whole") is not None) == (fold_versions < 4)


def test_an_update_writes_its_changes_only(spark, tmp_path):
    root = str(tmp_path / "t")
    table = spark.range(50_000).selectExpr("id", "id * 7 AS at", "sha2(string(id), 256) AS name")
    changes.write_difference(table, root, 1, ["id"])
    changed = table.selectExpr("id", "at", "if(id = 77, 'new', name) AS name")
    changes.write_difference(changed, root, 2, ["id"])
    assert _rows(snapshots.read_version(spark, root, 2)) == [(77, 539, "new")]
    one, two = (snapshots.folder_bytes(spark, snapshots.version_path(root, v)) for v in (1, 2))
    assert two * 50 < one
    changes.write_difference(changed, root, 2, ["id"])  # a repeated update changes nothing
    assert changes.read_table(spark, root, ["id"]).exceptAll(changed).count() == 0
    assert changes.read_table(spark, root, ["id"]).count() == 50_000


def test_an_updated_table_is_computed_once(spark, tmp_path):
    root, computed = str(tmp_path / "t"), spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        computed.add(1)
        return value

    changes.write_difference(spark.range(100).selectExpr("id", "id AS at"), root, 1, ["id"])
    table = spark.range(100).select("id", counted(F.col("id") + F.when(F.col("id") == 7, 1).otherwise(0)).alias("at"))
    changes.write_difference(table, root, 2, ["id"])
    assert _rows(snapshots.read_version(spark, root, 2)) == [(7, 8)]
    assert computed.value == 100
