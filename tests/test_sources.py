"""Tests for file readers, file writers and versioned tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from screentide.schemas import ACTIVITY_SCHEMA, CATEGORIES_SCHEMA, CSV_LINES_SCHEMA
from screentide.sources.csv_files import read_csv, read_csv_inferred, write_csv
from screentide.sources.csv_lines import restore_files
from screentide.sources.filesystem import Folder
from screentide.sources.parquet import read_parquet_tree, save_parquet
from screentide.sources.tables import read_files
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.workspace import materialize, scratch, get_shared_folder
from tests.comparing import assert_rows, make_df, use

ROWS = [
    use("2021-01-01 00:00", 1, "Male 25-34", "App1", 30, (2, 1, 1)),
    use("2021-01-02 00:00", 2**40, " 31 -H ", 'Café, "le vrai" 🎈', None, (3, 2, 2)),
]
MONDAY = date(2023, 10, 2)
TUESDAY = date(2023, 10, 3)
DAILY_SCHEMA = "day date, key string, amount bigint"


def test_csv_round_trip_preserves_activity(spark, tmp_path):
    write_csv(make_df(spark, ROWS), f"{tmp_path}/csv")
    result_df = read_csv(spark, f"{tmp_path}/csv", ACTIVITY_SCHEMA)
    assert result_df.schema == ACTIVITY_SCHEMA
    assert_rows(result_df, ROWS)


def test_read_csv_maps_fields_by_position_and_reads_duplicate_paths(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(
        "category,application\r\nApp1,Category1\r\nApp2\r\nApp3,Category3,more\r\n"
    )
    expected = [("App1", "Category1"), ("App2", None), ("App3", "Category3")]
    assert_rows(read_csv(spark, [str(path)] * 2, CATEGORIES_SCHEMA), expected * 2)
    assert_rows(
        read_csv(spark, str(path), CATEGORIES_SCHEMA, mode="DROPMALFORMED"),
        expected[:1],
    )
    with pytest.raises(SparkRuntimeException, match="Malformed line: App2"):
        read_csv(spark, str(path), CATEGORIES_SCHEMA, mode="FAILFAST").collect()


def test_csv_and_parquet_inputs_can_be_mixed(spark, tmp_path):
    df = make_df(spark, ROWS)
    write_csv(df, f"{tmp_path}/one")
    save_parquet(df, f"{tmp_path}/two")
    save_parquet(df.limit(0), f"{tmp_path}/three")
    paths = [f"{tmp_path}/{name}" for name in ("one", "two", "three")]
    assert_rows(read_files(spark, paths, ACTIVITY_SCHEMA), ROWS * 2)


def test_reads_mixed_format_folder_with_arbitrary_file_names(spark, tmp_path):
    df = make_df(spark, ROWS)
    write_csv(df, f"{tmp_path}/text")
    pq.write_table(df.toArrow(), tmp_path / "export [1] 100%")
    assert_rows(read_files(spark, str(tmp_path), ACTIVITY_SCHEMA), ROWS * 2)


def test_strict_modes_reject_bad_values_but_not_control_characters(spark, tmp_path):
    # The second line is intentionally malformed.
    path = tmp_path / "export.csv"
    path.write_text("header\nsoon,abc,30-F,A,ten,1,1,1\n,1,30-F,A\x01B,10,1,0,0\n")
    valid_row = use(None, app="A\x01B")
    malformed_row = use(None, None, time=None, counters=(1, 1, 1))
    assert_rows(read_csv(spark, str(path), ACTIVITY_SCHEMA), [valid_row, malformed_row])
    assert_rows(
        read_csv(spark, str(path), ACTIVITY_SCHEMA, mode="DROPMALFORMED"), [valid_row]
    )
    with pytest.raises(SparkRuntimeException, match="Malformed line: soon"):
        read_csv(spark, str(path), ACTIVITY_SCHEMA, mode="FAILFAST").collect()


def test_infers_csv_schema(spark, tmp_path):
    (tmp_path / "new.csv").write_text(
        "seen,id,share,name\n2023-10-02 10:00:00,1,0.5,x\n"
    )
    expected = [
        ("seen", "timestamp"),
        ("id", "int"),
        ("share", "double"),
        ("name", "string"),
    ]
    assert read_csv_inferred(spark, str(tmp_path)).dtypes == expected


def test_restore_splits_large_file_into_parts_with_headers(spark, tmp_path):
    lines = [
        (7, line_number, f"line {line_number}") for line_number in range(8, 1, -1)
    ] + [(7, 1, "head")]
    restore_files(
        make_df(spark, lines, CSV_LINES_SCHEMA), f"{tmp_path}/out", lines_per_part=5
    )
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert parts == [
        ["head", "line 2", "line 3", "line 4"],
        ["head", "line 5", "line 6", "line 7", "line 8"],
    ]


def test_blank_header_does_not_drop_first_data_row(spark, tmp_path):
    lines = [
        (file_id, line_number, line)
        for file_id, header in enumerate(["", " ", "\t", "\ufeff"])
        for line_number, line in enumerate([header, "A,jeux"], 1)
    ]
    restore_files(make_df(spark, lines, CSV_LINES_SCHEMA), f"{tmp_path}/out")
    assert_rows(
        read_csv(spark, f"{tmp_path}/out", CATEGORIES_SCHEMA), [("A", "jeux")] * 4
    )


def test_parquet_write_rejects_existing_path_and_read_is_recursive(spark, tmp_path):
    save_parquet(make_df(spark, ROWS[:1]), f"{tmp_path}/a")
    save_parquet(make_df(spark, ROWS[1:]), f"{tmp_path}/b/x=1/deep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_parquet(make_df(spark, ROWS), f"{tmp_path}/a")
    assert_rows(read_parquet_tree(spark, str(tmp_path)), ROWS)


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_cleans_up_only_its_own_files(spark):
    with scratch(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        result_df = materialize(temp_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in temp_df.inputFiles()
    )
    assert result_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def _sum_by_day_and_key(rows):
    return rows.groupBy("day", "key").sum("amount").toDF("day", "key", "amount")


def test_replace_overwrites_only_affected_day_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DAILY_SCHEMA)
    assert_rows(table.read(), [])
    initial_rows = [(MONDAY, "a", 1), (TUESDAY, "a", 2), (None, "a", 3)]
    table.replace(make_df(spark, initial_rows, DAILY_SCHEMA))
    snapshot_df = table.read()
    table.replace(make_df(spark, [(MONDAY, "b", 4)], DAILY_SCHEMA), days=[TUESDAY])
    assert_rows(table.read(), [(MONDAY, "b", 4), (None, "a", 3)])
    assert_rows(table.read([None]), [(None, "a", 3)])
    assert_rows(snapshot_df, initial_rows)
    assert table.days(changed_after=1) == [str(MONDAY)]


def test_append_is_idempotent_merges_by_key_and_compacts_files(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(
            spark,
            str(tmp_path),
            DAILY_SCHEMA,
            merge=_sum_by_day_and_key,
            writes_per_fold=2,
        )

    file_counts = []
    for batch_id in (0, 1, 1, 0, 2, 3, 4):
        open_table().append(
            make_df(spark, [(MONDAY, "a", 10**batch_id)], DAILY_SCHEMA),
            TransactionId("feed", batch_id),
        )
        file_counts.append(len(open_table().read().inputFiles()))
    table = open_table()
    assert_rows(table.read(), [(MONDAY, "a", 11111)])
    assert (table.version, table.steps) == (5, {"feed": 4})
    assert file_counts == [1, 1, 1, 1, 2, 1, 2]
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 6
    with pytest.raises(ValueError, match="only its own job can merge"):
        read_files(spark, str(tmp_path), table.read().schema)
    assert not any(
        folder in path
        for folder in unused_folders
        for path in table.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DAILY_SCHEMA)
    initial_df = make_df(spark, [(MONDAY, "a", 1), (TUESDAY, "a", 2)], DAILY_SCHEMA)
    table.replace(initial_df)
    stored_df = table.read()
    failing_df = stored_df.selectExpr(
        "day", "key", "if(amount = 2, raise_error('x'), 9L) AS amount"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert_rows(table.read(), initial_df)


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("note", "été".encode())
    with pytest.raises(FileExistsError):
        folder.publish("note", b"hiver")
    assert folder.read_text("note") == "été"
