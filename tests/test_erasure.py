"""Erasing users from every stored table; all values made up for the tests."""

import os

from fixtures import archive_df, as_set, at

from meterline import schemas as S
from meterline.plans import rewrite
from meterline.plans.rewrite import StoredTable, rewrite_partitions
from meterline.sinks import files

H = 3600
MAIL, APP = S.MAIL_TOTAL, S.APP_TOTAL


def stored_files(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_interrupted_rewrite_is_finished_from_its_staging_folder(spark, scratch_dir, monkeypatch):
    path, staging = f"{scratch_dir}/archive", f"{scratch_dir}/staging"
    files.append_partitioned(archive_df(spark, [(0, "u1", "A", "X", 1), (H, "u1", "A", "X", 2), (H, "u2", "A", "X", 3)]), path, S.PARTITION_COLUMNS)
    table = StoredTable(path, S.ARCHIVE_SCHEMA, tuple(S.PARTITION_COLUMNS))
    run = lambda: rewrite_partitions(spark, table, staging, lambda rows: rows.where("id = 'u1'"), lambda rows: rows.where("id <> 'u1'"))
    write = files.overwrite_partitions

    def stops_at_the_table(df, target, columns):
        if target == path:
            raise OSError("made up for the test")
        write(df, target, columns)

    monkeypatch.setattr(files, "overwrite_partitions", stops_at_the_table)
    try:
        run()
    except OSError:
        pass
    assert files.read_history(spark, path).count() == 3
    monkeypatch.undo()
    run()
    assert as_set(files.read_history(spark, path), ["id", "bytes"]) == {("u2", 3)}


def test_only_touched_folders_are_read_in_full(spark, scratch_dir):
    path, plans = f"{scratch_dir}/archive", []
    files.append_partitioned(archive_df(spark), path, S.PARTITION_COLUMNS)

    def change(rows):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return rows

    table = StoredTable(path, S.ARCHIVE_SCHEMA, tuple(S.PARTITION_COLUMNS))
    rewrite_partitions(spark, table, f"{scratch_dir}/staging", lambda rows: rows.where("hour = 19"), change)
    filters = plans[0].split("PartitionFilters: [", 1)[1]
    assert filters.startswith("(concat_ws(/") or filters.startswith("concat_ws(/")


def test_staged_partitions_are_copied_without_another_exchange(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/archive"
    files.append_partitioned(archive_df(spark, [(s, "u1", "A", "X", 1) for s in (0, 1, 3600)]), path, S.PARTITION_COLUMNS)
    exchanged, by_partition = [], files.by_partition
    monkeypatch.setattr(files, "by_partition", lambda df, cols: exchanged.append(cols) or by_partition(df, cols))
    table = StoredTable(path, S.ARCHIVE_SCHEMA, tuple(S.PARTITION_COLUMNS))
    rewrite_partitions(spark, table, f"{scratch_dir}/staging", lambda rows: rows, lambda rows: rows.where("timestamp > TIMESTAMP_SECONDS(0)"))
    assert len(exchanged) == 1
    assert table.read(spark).count() == table.read(spark).distinct().count()


def test_rewritten_partitions_are_named_without_reading_their_rows_again(spark, scratch_dir, monkeypatch):
    path, staging, scanned, folders = f"{scratch_dir}/table", f"{scratch_dir}/staging", [], rewrite._folders
    # Partition values that are escaped in folder names, a missing one, and one that loses all its rows.
    rows = [(1, "a:b"), (2, "50 %"), (3, None), (1, None), (1, "emptied"), (4, "untouched"), (4, "untouched")]
    table = StoredTable(path, spark.createDataFrame([], "n int, part string").schema, ("part",))
    spark.createDataFrame(rows, table.schema).write.partitionBy("part").parquet(path)
    monkeypatch.setattr(rewrite, "_folders", lambda df, columns: scanned.append(df.inputFiles()) or folders(df, columns))
    rewrite_partitions(spark, table, staging, lambda df: df.where("n < 4"), lambda df: df.where("n <> 1 OR part = 'a:b'"))
    assert scanned and not [f for files_read in scanned for f in files_read if staging in f]
    assert sorted(map(tuple, table.read(spark).collect()), key=str) == sorted([(1, "a:b"), (2, "50 %"), (3, None), (4, "untouched"), (4, "untouched")], key=str)
