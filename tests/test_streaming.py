"""Test that streaming results match batch results regardless of arrival order, micro-batching and failures."""

from collections import Counter
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from hoopworth.catalog import JOBS
from hoopworth.schemas import INPUT_SCHEMAS
from hoopworth.session import run_in_parallel
from hoopworth.sources.pages import PAGE_STATUSES
from hoopworth.sources.warehouse import Table
from hoopworth.streaming.runner import TriggerConfig
from tests.support import by_hand
from tests.support.by_hand import PAGE_KEYS, group_rows, select_fields
from tests.support.odd_data import generate_edge_case_tables
from tests.support.tables import add_file, assert_same_rows, run_sql


def fetch_health(data_dir):
    dated_pages = (
        page | {"fetch_day": page["fetched_at"].date()}
        for page in by_hand.pages(data_dir)
    )
    for pages in group_rows(dated_pages, "fetch_day", "kind").values():
        status_counts = Counter(page["status"] for page in pages)
        yield select_fields(pages[0], "fetch_day", "kind") | {"n_pages": len(pages)} | {
            f"n_{status}": status_counts[status] for status in PAGE_STATUSES
        }


def page_changes(data_dir):
    for pages in group_rows(
        (page for page in by_hand.pages(data_dir) if page["html"] is not None),
        *PAGE_KEYS,
    ).values():
        changes = pages[:1] + [
            page
            for previous, page in pairwise(pages)
            if page["html"] != previous["html"]
        ]
        timestamps = {
            "last_fetched_at": pages[-1]["fetched_at"],
            "last_changed_at": changes[-1]["fetched_at"],
        }
        yield select_fields(pages[0], *PAGE_KEYS) | {
            "n_fetches": len(pages),
            "n_changes": len(changes),
        } | timestamps


EXPECTED_FROM_PAGES = {
    "stream_ingest_box_stats": lambda data_dir: by_hand.box_stats(
        by_hand.pages(data_dir)
    ),
    "stream_refresh_metrics": lambda data_dir: by_hand.compute_metrics_from_pages(
        by_hand.pages(data_dir)
    ),
    "stream_fetch_health": fetch_health,
    "stream_page_changes": page_changes,
}
# Stream name -> (source tables, output table whose first load is followed by an injected failure).
STREAMS = {
    "stream_ingest_box_stats": (["stat_pages"], "box_stats"),
    "stream_refresh_metrics": (["stat_pages"], "player_metrics_pages"),
    "stream_fetch_health": (["stat_pages"], "fetch_health"),
    "stream_page_changes": (["stat_pages"], "page_digests"),
    "stream_unmatched_names": (["raw_advanced", "raw_contracts"], "open_names"),
    "stream_card_requests": (["card_requests"], "live_answers"),
    "stream_hourly_player_demand": (["card_requests"], "hourly_demand"),
}


def test_page_streams_run_concurrently_on_shared_warehouse(spark, sample_dir, tmp_path):
    results = run_in_parallel(
        spark,
        *(
            partial(JOBS[name], spark, sample_dir, str(tmp_path))
            for name in EXPECTED_FROM_PAGES
        ),
    )
    for result_df, compute_expected in zip(results, EXPECTED_FROM_PAGES.values()):
        assert_same_rows(result_df, compute_expected(sample_dir))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    source_tables, failing_table = STREAMS[name]
    data_dir = str(tmp_path / "data")
    warehouse_dir = tmp_path / "warehouse"
    tables = generate_edge_case_tables()
    for table in INPUT_SCHEMAS:
        for rows in (
            [tables[table][0::3], tables[table][1::3]]
            if table in source_tables
            else [tables[table]]
        ):
            add_file(data_dir, table, rows)

    def publish_then_fail(table, next_manifest, publish=Table._publish):
        publish(table, next_manifest)
        if table._spec.name == failing_table and next_manifest["version"] == 1:
            raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Table, "_publish", publish_then_fail)
        JOBS[name](
            spark, data_dir, str(warehouse_dir), TriggerConfig(files_per_batch=1)
        )
    for table in source_tables:
        add_file(
            data_dir,
            table,
            tables[table][2::3]
            + (tables[table][:20] if len(source_tables) == 1 else []),
        )

    expected = (
        EXPECTED_FROM_PAGES[name](odd_dir)
        if name in EXPECTED_FROM_PAGES
        else run_sql(name, odd_dir).to_pylist()
    )
    assert_same_rows(
        JOBS[name](
            spark, data_dir, str(warehouse_dir), TriggerConfig(files_per_batch=1)
        ),
        expected,
    )
