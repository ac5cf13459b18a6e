"""Tests for writer round trips and table recovery after interrupted writes."""

import csv
from contextlib import ExitStack
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aerosift.operators import joins
from aerosift.session import scoped_settings, run_concurrently
from aerosift.sinks.files import write_csv_files, write_files
from aerosift.sinks.tables import write_table, write_two_header_csv
from aerosift.sources.files import read_files, with_file_bodies
from aerosift.storage import filesystem, scratch
from aerosift.storage.versioned import KeyedTable, VersionedTable
from tests.support import at, make_df, collect_rows, count_shuffled_rows

EDGE_CASE_STRINGS = [
    "",
    None,
    " padded ",
    'Kiln "B", east',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash",
    "#1",
    "観測点",
]


def read_csv_parts(directory):
    return [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(Path(directory).glob("part-*"))
    ]


def inject_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter(
        F.raise_error(
            F.concat(F.lit("stopped at "), F.col(df.columns[0]).cast("string"))
        ).isNull()
    )


@pytest.mark.parametrize("table_format", ["csv", "parquet"])
def test_table_round_trip_is_lossless(spark, out_dir, table_format):
    rows = [
        (i, text, 0.1 * 10**i, at(i + 0.001), [True, False, None][i % 3])
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = make_df(
        spark, "id int, name string, value double, time timestamp, flag boolean", rows
    )
    assert (
        collect_rows(
            write_table(df, out_dir, table_format, labels={"value": "PM2.5 (ug/m3)"})
        )
        == rows
    )


def test_csv_parts_have_labelled_headers_and_are_globally_sorted(
    spark, many_partitions, out_dir
):
    df = make_df(
        spark,
        "id int, time timestamp, flag boolean",
        [(i, at(i), True) for i in reversed(range(50))],
    )
    write_table(df, out_dir, "csv", order_by=["id"], labels={"time": "Timestamp (UTC)"})
    parts = read_csv_parts(out_dir)
    assert len(parts) > 1 and all(
        part[0] == ["id", "Timestamp (UTC)", "flag"] for part in parts
    )
    expected = [[str(i), f"2024-01-01 00:{i:02}:00", "True"] for i in range(50)]
    assert [row for part in parts for row in part[1:]] == expected


def test_write_table_overwrites_only_previous_outputs(spark, tmp_path, out_dir):
    for size in (5, 2):
        assert write_table(spark.range(size), out_dir).count() == size
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_two_header_csv_writes_both_headers_to_every_part(spark, out_dir):
    df = make_df(
        spark, "a int, b int, c int", [(i, i, i) for i in range(9)]
    ).repartition(3)
    write_two_header_csv(
        df, out_dir, {"a": ("A", "um"), "b": ("B", "Unnamed: 1"), "c": ("C", None)}
    )
    parts = read_csv_parts(out_dir)
    assert [part[:2] for part in parts] == [[["A", "B", "C"], ["um", "", ""]]] * 3
    assert sum(len(part) - 2 for part in parts) == 9


def test_writes_one_sorted_csv_per_source_file_regardless_of_partitioning(
    spark, many_partitions, tmp_path
):
    df = spark.range(0, 30_000, 1, 7).selectExpr(
        "if(id % 3 = 0, 'a', 'b') AS source_file", "-id AS row_idx", "id"
    )
    files_df = make_df(
        spark, "source_file string", [("a",), ("b",), ("b",), ("empty",)]
    )
    write_csv_files(
        df.withColumn("x, y", F.lit("1\n2")), files_df, str(tmp_path), ["id", "x, y"]
    )
    actual = {
        path.name: list(csv.reader(path.read_text().splitlines(keepends=True)))
        for path in tmp_path.iterdir()
    }
    descending_rows = [[str(i), "1\n2"] for i in reversed(range(30_000))]
    expected = {
        "a": descending_rows[2::3],
        "b": [row for row in descending_rows if int(row[0]) % 3],
        "empty": [],
    }
    assert actual == {name: [["id", "x, y"], *rows] for name, rows in expected.items()}


def test_file_round_trip_preserves_names_and_bytes_without_path_traversal(
    spark, tmp_path
):
    names = [
        "a/b.json",
        "../up",
        "/root",
        "x//y/",
        "_hidden/.too",
        "c:d*[1]?.gz",
        "50% + more",
        "%41",
        "k=v/é",
    ]
    names += ["観" * 100 + ".json", "_" * 481 + "/" + "x" * 240]
    rows = sorted((name, bytes([255, 0, i])) for i, name in enumerate(names))
    files_df = make_df(spark, "source_file string, body binary", rows)
    target_dir = tmp_path / "in side"
    write_files(files_df, str(target_dir))
    assert collect_rows(read_files(spark, str(target_dir))) == [
        (name, 3, body) for name, body in rows
    ]
    assert (
        collect_rows(
            with_file_bodies(files_df.drop("body"), str(target_dir), "source_file")
        )
        == rows
    )
    assert (
        list(tmp_path.iterdir()) == [target_dir]
        and (target_dir / "a" / "b.json").is_file()
    )


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped at"):
        table.replace(spark.range(2, 4).union(inject_failure(spark.range(4, 6))))
    assert collect_rows(VersionedTable(spark, out_dir).read()) == [(0,), (1,)]

    table.replace(table.read().union(spark.range(9, 10)))
    assert (
        collect_rows(table.read()),
        table.last_version(),
        len(table.superseded()),
    ) == ([(0,), (1,), (9,)], 1, 1)


def test_append_ignores_duplicate_and_stale_versions(spark, out_dir):
    table = VersionedTable(spark, out_dir, partition_by=["part"])
    for version, size in [(0, 0), (1, 1), (1, 5), (3, 2), (2, 5)]:
        table.append(spark.range(size).withColumn("part", F.lit(version)), version)
    assert collect_rows(table.read(as_of=0)) == []
    table.compact()
    assert collect_rows(table.read()) == [(0, 1), (0, 3), (1, 3)]
    assert collect_rows(table.added_by(3)) == [(0, 3), (1, 3)]


def test_appends_are_compacted_and_old_versions_are_not_listed(
    spark, out_dir, monkeypatch
):
    table = VersionedTable(spark, out_dir, compact_after=3)
    for version in range(13):
        table.append(spark.range(version, version + 1, 1, 1), version)
    assert collect_rows(table.read()) == [(version,) for version in range(13)]
    assert (collect_rows(table.added_by(8)), table.read(as_of=4).count()) == ([(8,)], 5)

    exists_calls = []
    original_exists = filesystem.exists
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(filesystem, "find")
    assert (len(table.read().inputFiles()), len(exists_calls)) == (3, 1)
    assert (
        VersionedTable(spark, out_dir).last_version() == 12 and len(exists_calls) < 16
    )


def test_workspace_deletes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with scratch.Workspace(spark) as workspace:
        first_df = workspace.store(spark.range(1))
        second_df = workspace.store(spark.range(2))
        result_df = scratch.materialize(second_df)
        workspace.discard(first_df, result_df)
        assert [exists_on_disk(df) for df in (first_df, second_df, result_df)] == [
            False,
            True,
            True,
        ]
    assert [exists_on_disk(df) for df in (second_df, result_df)] == [False, True]


def test_settings_are_restored_when_scopes_exit_out_of_order(spark):
    key = "spark.aerosift.example"
    first_scope = scoped_settings(spark, {key: 1})
    second_scope = scoped_settings(spark, {key: 2})
    with ExitStack() as stack:
        with first_scope:
            stack.enter_context(second_scope)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None


def test_jobs_run_concurrently_and_all_finish_before_error_is_raised(spark, out_dir):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: write_table(spark.range(3), out_dir)
        )
    assert spark.read.parquet(out_dir).count() == 3


def test_upserts_and_deletes_across_compactions(spark, out_dir):
    table, expected = KeyedTable(spark, out_dir, ["id"], compact_after=3), {}
    for changes in [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "d"},
        {2: "e", 9: None},
        {3: None},
        {3: "f", 1: None},
    ]:
        table.upsert(
            make_df(spark, "id int, value string", changes.items()),
            delete_if=F.isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_rows(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_read_shuffles_only_possibly_changed_rows_and_handles_hash_collisions(
    spark, many_partitions, out_dir, monkeypatch
):
    table = KeyedTable(spark, out_dir, ["id"])
    table.replace(spark.range(5000).withColumn("value", F.lit("old")))
    changes_df = make_df(
        spark, "id int, value string", [(0, None), (1, "new"), (-1, "new")]
    )
    table.upsert(changes_df, delete_if=F.isnull("value"))
    expected = [(-1, "new"), (1, "new"), *((key, "old") for key in range(2, 5000))]
    with count_shuffled_rows(spark) as shuffled_rows:
        assert collect_rows(table.read()) == expected
    assert 0 < shuffled_rows.total < 50

    monkeypatch.setattr(joins, "_SIEVE_BITS", 128)
    assert collect_rows(table.read()) == expected
