"""Tests for atomic, versioned table writes."""

import pytest

from tests.support.faults import stopping_before
from tests.support.rows import at, make_df, values
from tickloom.sources.table import Table

SCHEMA = "ts timestamp, note string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, dated_by="ts")


def notes(spark, **days):
    return make_df(
        spark, SCHEMA, [(at("00:30", day), note) for note, day in days.items()]
    )


def held(df):
    return "".join(values(df, "note", by="note"))


def test_nonexistent_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().columns == ["ts", "note"]
    assert held(table.read()) == ""


def test_reads_reflect_appends_partition_overwrites_and_full_overwrites(spark, table):
    table.append(notes(spark, a=5, b=6))
    table.append(notes(spark, c=6))
    assert held(table.read()) == "abc"
    table.replace_partitions(notes(spark, d=6, e=7))
    table.append(notes(spark, f=6))
    assert held(table.read()) == "adef"
    assert held(table.read(before=2)) == "abc"
    assert held(table.read_version(2)) == "de"
    assert held(table.read_appended()) == "f"
    assert held(table.read_around(notes(spark, x=6))) == "df"
    table.replace(table.read().where("note > 'd'"))
    assert held(table.read()) == "ef"


def test_compaction_reduces_file_count_and_preserves_rows(spark, table):
    table.replace(notes(spark, a=4, b=5))
    for note in "cd":
        table.append(notes(spark, **{note: 5}))
    table.compact(appends=3)
    assert len(table.read().inputFiles()) == 4
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert held(table.read()) == "abcd"


def test_write_to_an_existing_version_is_ignored(spark, table):
    table.append(notes(spark, a=5), version=0)
    table.append(notes(spark, b=5), version=0)
    table.replace_partitions(notes(spark, c=5), version=0)
    assert held(table.read()) == "a"


def test_accumulate_compacts_to_one_file_per_date_partition_including_null(
    spark, table, frequent_compaction
):
    for batch_id, note in enumerate("abcdef"):
        table.accumulate(
            notes(spark, **{note: 5 + batch_id // 4}).union(
                make_df(spark, SCHEMA, [(None, "-")])
            ),
            batch_id,
        )
    assert held(table.read()) == "------abcdef"
    assert len(table.read().inputFiles()) == 3


def test_failed_write_preserves_existing_rows_and_leaves_no_temp_files(
    spark, table, tmp_path
):
    table.replace(notes(spark, a=5))
    with stopping_before("version="):
        table.replace(notes(spark, b=5))
    assert held(table.read()) == "a"
    assert len(list(tmp_path.iterdir())) == 1


def test_writer_deletes_only_its_own_superseded_versions(spark, table, tmp_path):
    Table(spark, str(tmp_path), SCHEMA, dated_by="ts").replace(notes(spark, a=5))
    for note in "bcde":
        table.replace(notes(spark, **{note: 5}))
    assert sorted(int(path.name[8:18]) for path in tmp_path.iterdir()) == [0, 3, 4]
    assert held(table.read()) == "e"


def test_version_count_stays_bounded_with_empty_batches(
    spark, table, tmp_path, frequent_compaction
):
    for batch_id in range(12):
        table.accumulate(notes(spark), batch_id)
    assert len(list(tmp_path.iterdir())) == 3
