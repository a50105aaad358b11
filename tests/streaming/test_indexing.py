import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import day, make_df, make_report_line, make_history_row
from tests.checking import to_sorted_rows
from wardcast.plans import store as jobs
from wardcast.sources import stores
from wardcast.sources.folders import Folder
from wardcast.sources.search_index import DocumentFolder
from wardcast.streaming.indexing import start_indexing

HISTORY = [
    make_history_row(day_num, "01", day_num, count)
    for day_num, count in [(1, 10), (2, 20), (3, 60)]
]


@pytest.fixture
def send(spark, tmp_path):
    """Sync a store to the index and return the ID and hospitalization trend of every document sent so far."""

    def sync_index(store) -> list[tuple]:
        index = DocumentFolder(Folder(spark, f"{tmp_path}/index"))
        quarantine_path = f"{tmp_path}/rejected"
        start_indexing(
            store,
            index,
            stores.index_quarantine(spark, quarantine_path),
            f"{tmp_path}/sent",
        ).awaitTermination()
        return to_sorted_rows(
            index.read().select("document_id", "predicted_hospitalized")
        )

    return sync_index


@pytest.mark.parametrize(
    ("load", "trends"),
    [(jobs.import_history, [10, 20, 55]), (jobs.append_history, [None] * 3)],
)
def test_indexes_history_with_or_without_trend_values(
    spark, tmp_path, send, load, trends
):
    store = stores.fitted_log(spark, f"{tmp_path}/store")
    load(make_df("stats_history", HISTORY), store)
    assert send(store) == [
        (f"history/{row_id}/0/0", trend) for row_id, trend in enumerate(trends, 1)
    ]


def test_correction_reuses_document_id_for_region_and_date(spark, tmp_path, send):
    store = stores.fitted_table(spark, f"{tmp_path}/store")
    jobs.rebuild(make_df("stats_history", HISTORY), store)
    initial_documents = send(store)
    assert initial_documents == [
        (f"01/{day(day_num)}", trend) for day_num, trend in enumerate([10, 20, 55], 1)
    ]
    correction_df = make_df("report_lines", [make_report_line(1, "1", 3, 90)])
    jobs.repair(correction_df, store, stores.line_quarantine(spark, f"{tmp_path}/bad"))
    assert send(store) == [*initial_documents, (f"01/{day(3)}", 80)]


def test_retried_batch_does_not_duplicate_documents(spark, tmp_path, send, monkeypatch):
    store = stores.fitted_log(spark, f"{tmp_path}/store")
    original_send = DocumentFolder.send
    jobs.append_history(make_df("stats_history", HISTORY), store)

    def send_then_fail(*args):
        original_send(*args)
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(DocumentFolder, "send", send_then_fail)
        send(store)
    assert len(send(store)) == 3
