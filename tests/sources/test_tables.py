import shutil

import pytest

from tests.builders import day, make_df, to_epoch_seconds
from tests.checking import (
    list_data_files,
    sort_rows,
    to_sorted_rows,
    count_shuffled_rows,
)
from wardcast.schema import SchemaMismatch
from wardcast.sources.logs import AppendLog
from wardcast.sources.tables import BUCKETS_CONF_KEY, JsonLines, Table

DDL = "report_date date, region string, value bigint"
KEY_COLUMNS = ["report_date", "region"]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    partitioned_table = Table(spark, str(tmp_path), DDL, "report_date").create()
    partitioned_table.replace(
        make_df(DDL, [(day(1), "a", 1), (day(2), "a", 2), (day(2), "b", 3)])
    )
    return partitioned_table


@pytest.fixture
def log(spark, tmp_path) -> AppendLog:
    return AppendLog(spark, str(tmp_path), "id bigint").create()


def ids(*values: int):
    return make_df("id bigint", zip(values))


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path / "new"), DDL, "report_date").create().read()
    assert (df.dtypes, df.count()) == (
        [("report_date", "date"), ("region", "string"), ("value", "bigint")],
        0,
    )


def test_create_preserves_existing_rows(table):
    assert table.create().read().count() == 3


def test_create_rejects_mismatched_schema(spark, table, tmp_path):
    with pytest.raises(SchemaMismatch):
        Table(
            spark, str(tmp_path), DDL.replace("bigint", "int"), "report_date"
        ).create()


def test_rejects_non_table_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "notes.txt").write_text("keep me")
    invalid_table = Table(spark, str(tmp_path), DDL)
    with pytest.raises(SchemaMismatch):
        invalid_table.create()
    with pytest.raises(SchemaMismatch):
        invalid_table.replace(make_df(DDL, []))
    assert (tmp_path / "data" / "notes.txt").read_text() == "keep me"


def test_replace_rejects_missing_column(table):
    with pytest.raises(SchemaMismatch, match="value"):
        table.replace(table.read().drop("value"))


def test_replace_drops_stale_partitions(table):
    table.replace(make_df(DDL, [(day(5), "c", None)]))
    assert to_sorted_rows(table.read()) == [(day(5), "c", None)]


def test_upsert_rewrites_only_affected_partitions(table, tmp_path):
    unaffected_files = list_data_files(tmp_path / "data" / f"report_date={day(1)}")
    table.upsert(make_df(DDL, [(day(2), "a", None), (day(3), "a", 9)]), KEY_COLUMNS)
    assert to_sorted_rows(table.read()) == [
        (day(1), "a", 1),
        (day(2), "a", None),
        (day(2), "b", 3),
        (day(3), "a", 9),
    ]
    assert unaffected_files and unaffected_files < list_data_files(tmp_path)
    assert not list(tmp_path.glob("_change*"))


def test_next_writer_recovers_upsert_interrupted_during_partition_swap(
    table, tmp_path, monkeypatch
):
    def fail_between_delete_and_rename(_, df, mode):
        df.write.partitionBy("report_date").parquet(f"{tmp_path}/data/.spark-staging-1")
        shutil.rmtree(tmp_path / "data" / f"report_date={day(2)}")
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "_write", fail_between_delete_and_rename)
        table.upsert(make_df(DDL, [(day(2), "a", 7)]), KEY_COLUMNS)
    assert to_sorted_rows(table.create().read()) == [
        (day(1), "a", 1),
        (day(2), "a", 7),
        (day(2), "b", 3),
    ]

    table.upsert(make_df(DDL, [(day(2), "a", 8)]), KEY_COLUMNS)
    assert (day(2), "a", 8) in to_sorted_rows(table.create().read())


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, 'new', raise_error('lost')) AS document"
    )
    for target in (
        Table(spark, f"{tmp_path}/table", "document string"),
        JsonLines(spark, f"{tmp_path}/lines"),
    ):
        target.create().replace(make_df("document string", [("old",)]))
        with pytest.raises(Exception, match="lost"):
            target.replace(failing_df)
        assert to_sorted_rows(target.create().read()) == [("old",)]


@pytest.mark.parametrize("buckets", [1, 4])
def test_upsert_clears_replaced_partitions_even_without_new_rows(
    spark, tmp_path, setting, buckets
):
    setting(BUCKETS_CONF_KEY, buckets)
    partitioned_table = Table(
        spark, str(tmp_path), DDL, "report_date", cluster_by="region"
    ).create()
    partitioned_table.replace(
        make_df(
            DDL,
            [
                (day(day_num), region, day_num)
                for day_num in (1, 2, 3)
                for region in "ad"
            ],
        )
    )
    partitioned_table.upsert(
        make_df(DDL, [(day(2), "a", 9)]),
        KEY_COLUMNS,
        replacing=[day(2), day(3), day(4)],
    )
    assert to_sorted_rows(partitioned_table.read()) == [
        (day(1), "a", 1),
        (day(1), "d", 1),
        (day(2), "a", 9),
    ]
    assert to_sorted_rows(partitioned_table.read(["d"])) == [(day(1), "d", 1)]


def test_append_is_idempotent_and_preserves_existing_files(log, tmp_path):
    log.append(ids(1, 1), "z")
    first_load_files = list_data_files(tmp_path)
    for token, df in [("z", ids(1, 1)), ("empty", ids()), ("a", ids(1, 2))]:
        log.append(df, token)
    assert to_sorted_rows(log.read()) == [(1, 0), (1, 0), (1, 1), (2, 1)]
    assert first_load_files < list_data_files(tmp_path)


def test_failed_append_commits_no_rows(spark, log):
    with pytest.raises(Exception, match="lost"):
        log.append(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            "batch",
        )
    assert log.is_new() and not log.holds("batch")


def test_append_missing_skips_existing_keys(log):
    for df in (ids(2, 4), ids(3, 4, 5), ids(2, 5), ids()):
        log.append_missing(df, ["id"])
    assert to_sorted_rows(log.read()) == [(2, 0), (3, 1), (4, 0), (5, 1)]


def test_read_since_scans_only_loads_with_recent_dates(spark, tmp_path):
    def open_log() -> AppendLog:
        return AppendLog(
            spark, str(tmp_path), "report_date date", day="report_date"
        ).create()

    for batch_id, day_num in enumerate([1, 9000, 2, 3, 20, 4, 5, 21, 6]):
        open_log().append(
            make_df("report_date date", [(day(day_num),)]), f"batch-{batch_id}"
        )
    recent_df = open_log().read_since(to_epoch_seconds(day(20)) // 86_400)
    assert sorted(to_sorted_rows(recent_df)) == [
        (day(20), 4),
        (day(21), 7),
        (day(9000), 1),
    ]
    assert len({file.split("/")[-2] for file in recent_df.inputFiles()}) == 3
    assert open_log().holds("batch-0") and not open_log().holds("batch-9")


@pytest.mark.parametrize("buckets", [1, 2])
def test_non_broadcast_upsert_shuffles_few_existing_rows(
    spark, tmp_path, setting, no_broadcasts, buckets
):
    setting(BUCKETS_CONF_KEY, buckets)
    existing_rows = [
        (day(day_num), str(region), 0) for day_num in (1, 2) for region in range(2000)
    ] + [(day(1), None, 0)]
    partitioned_table = Table(
        spark,
        str(tmp_path),
        DDL,
        "report_date",
        cluster_by="region" if buckets > 1 else None,
    ).create()
    partitioned_table.replace(make_df(DDL, existing_rows))
    changes = [
        (day(day_num), str(region), 1)
        for day_num in (1, 2, 3)
        for region in range(1990, 2010)
    ] + [(day(1), "1999", 2)]
    assert (
        count_shuffled_rows(
            spark, lambda: partitioned_table.upsert(make_df(DDL, changes), KEY_COLUMNS)
        )
        < len(existing_rows) / 4
    )

    changed_keys = {row[:2] for row in changes}
    assert to_sorted_rows(partitioned_table.read()) == sort_rows(
        [row for row in existing_rows if row[:2] not in changed_keys] + changes
    )


def test_large_upserts_keep_file_count_bounded(spark, tmp_path, no_broadcasts):
    partitioned_table = Table(spark, str(tmp_path), DDL, "report_date").create()
    for i in range(6):
        partitioned_table.upsert(make_df(DDL, [(day(1), str(i), i)]), KEY_COLUMNS)
    assert partitioned_table.read().count() == 6
    assert len(list_data_files(tmp_path)) <= 4
