"""Test the batch jobs on fetched pages against row-by-row reference implementations."""

import re
from collections import Counter
from itertools import groupby, pairwise

import pytest

from hoopworth.catalog import JOBS
from hoopworth.plans import cards, history, ingest, ledger, pages, refresh
from hoopworth.schemas import RANKING_KINDS
from hoopworth.sources.inputs import STORED_SOURCES, read_input
from hoopworth.sources.pages import parse_pages
from hoopworth.sources.stored import read_stored_table
from hoopworth.sources.tables import (
    PLAYER_METRICS,
    QUARANTINED_PAGES,
    SALARIES,
    UNMATCHED_NAMES,
)
from hoopworth.sources.warehouse import Warehouse
from tests.support import by_hand
from tests.support.by_hand import (
    PAGE_KEYS,
    LEAGUE_SEASON_KEYS,
    group_rows,
    select_fields,
)
from tests.support.tables import (
    add_file,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)


def count_rows_by_league_season(rows):
    return Counter((row["league_id"], row["season"]) for row in rows)


def get_best_ranks(metrics):
    return {
        key: min(row["overall_value_rank"] for row in rows)
        for key, rows in group_rows(metrics, *LEAGUE_SEASON_KEYS, "player").items()
    }


def test_large_pages_are_fully_parsed_in_small_arrow_batches(
    spark, tmp_path, monkeypatch
):
    # Synthetic pages with a long cell containing characters of every UTF-8 byte length.
    cell = "aé€\N{BASKETBALL AND HOOP}z" * 300
    html = f"<!--{'filler ' * 100_000}\r\n--><table><tr><th>Player</th></tr>\n<tr><td>{cell}</td></tr></table>"
    texts = [None, "", *[html] * 40]
    page_rows = [
        {"page_id": page_id, "kind": "per_game", "html": text}
        for page_id, text in enumerate(texts)
    ]
    pages_df = read_input(
        spark, write_tables(tmp_path, stat_pages=page_rows), "stat_pages"
    )
    n_oversized = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(pages_df).mapInArrow

    def count_if_oversized(batch):
        n_oversized.add(batch.nbytes > 10_000_000)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(pages_df), "mapInArrow", spy_map_in_arrow)
    parsed = sorted(
        parse_pages(pages_df).select("page_id", "has_html", "header_rows").collect()
    )
    assert parsed == [
        (page_id, text is not None, [[cell]] if text else None)
        for page_id, text in enumerate(texts)
    ]
    assert n_oversized.value == 0


def test_extract_attribute_cells(spark, data_dir):
    expected = [
        {"page_id": page["page_id"], "row_no": row_no, "stat": stat, **cell}
        for page in by_hand.pages(data_dir)
        if page["kind"] == "advanced"
        for row_no, cells in enumerate(page["rows"] or [], 1)
        for stat, cell in cells.items()
    ]
    assert_same_rows(pages.extract_attribute_cells(spark, data_dir), expected)


def test_extract_header_cells(spark, data_dir):
    expected = [
        {
            "page_id": page["page_id"],
            "row_no": row_no,
            "col_no": col_no,
            "header": header,
            "cell_text": text,
        }
        for page in by_hand.pages(data_dir)
        if page["headers"]
        for row_no, row in enumerate(page["rows"], 1)
        for col_no, (header, text) in enumerate(zip(page["headers"], row), 1)
    ]
    assert_same_rows(pages.extract_header_cells(spark, data_dir), expected)


def test_page_status_and_quarantine(spark, data_dir, tmp_path):
    expected = [
        select_fields(page, "page_id", *LEAGUE_SEASON_KEYS, "kind", "status")
        | {"n_rows": None if page["rows"] is None else len(page["rows"])}
        for page in by_hand.pages(data_dir)
    ]
    assert_same_rows(pages.page_status(spark, data_dir, str(tmp_path)), expected)
    quarantined_df = (
        Warehouse(spark, str(tmp_path))[QUARANTINED_PAGES]
        .read()
        .select("page_id", "status")
    )
    assert_same_rows(
        quarantined_df,
        [
            select_fields(page, "page_id", "status")
            for page in expected
            if page["status"] != "ok"
        ],
    )


def test_current_pages(spark, data_dir):
    expected = [
        select_fields(page, *PAGE_KEYS, "page_id", "fetched_at")
        | {
            "n_fetches": len(fetches),
            "n_failed_since": len(fetches) - fetches.index(page) - 1,
        }
        for fetches in group_rows(by_hand.pages(data_dir), *PAGE_KEYS).values()
        for page in by_hand.current(fetches)
    ]
    assert_same_rows(pages.current_pages(spark, data_dir), expected)


def check_header_drift(spark, data_dir):
    pages_with_table = (
        page for page in by_hand.pages(data_dir) if page["headers"] is not None
    )
    expected = [
        select_fields(page, "page_id", "url", "fetched_at")
        | {
            "previous_page_id": previous["page_id"],
            "header": header,
            "change": "added" if header in page["headers"] else "removed",
        }
        for fetches in group_rows(pages_with_table, *PAGE_KEYS).values()
        for previous, page in pairwise(fetches)
        for header in (set(page["headers"]) ^ set(previous["headers"])) - {None}
    ]
    assert_same_rows(pages.header_drift(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    check_header_drift(spark, data_dir)


def test_header_drift_with_skewed_page_key(spark, odd_dir, tiny_group_limit):
    check_header_drift(spark, odd_dir)


@pytest.mark.parametrize(
    "table", ["advanced_stats", "salaries", "minutes", "box_stats"]
)
def test_ingest_single_table(spark, data_dir, table):
    expected = getattr(by_hand, table)(by_hand.pages(data_dir))
    assert expected
    assert_same_rows(getattr(ingest, f"ingest_{table}")(spark, data_dir), expected)


def test_ingest_box_stats_filters_and_validates_modes(spark, odd_dir):
    expected = [
        row
        for row in by_hand.box_stats(by_hand.pages(odd_dir))
        if row["mode"] == "per_36"
    ]
    assert_same_rows(
        ingest.ingest_box_stats(spark, odd_dir, modes=["per_36"]), expected
    )
    with pytest.raises(ValueError, match="per_48"):
        ingest.ingest_box_stats(spark, odd_dir, modes=["per_game", "per_48"])


def test_ingest_all_tables(spark, data_dir):
    expected = []
    for name in by_hand.LOADS:
        stored_rows, replaced_keys, loaded_rows = by_hand.load(data_dir, name)
        counts_before = count_rows_by_league_season(stored_rows)
        counts_after = count_rows_by_league_season(loaded_rows)
        for key in counts_before.keys() | replaced_keys:
            summary = {
                "replaced": key in replaced_keys,
                "rows_before": counts_before[key],
                "rows_after": counts_after[key],
            }
            expected.append(
                {"load_name": name, **dict(zip(LEAGUE_SEASON_KEYS, key)), **summary}
            )
    assert_same_rows(ingest.ingest_all_tables(spark, data_dir), expected)


def test_daily_refresh(spark, sample_dir):
    assert_same_rows(
        refresh.daily_refresh(spark, sample_dir),
        by_hand.compute_refreshed_metrics(sample_dir),
    )


def test_refresh_is_idempotent_and_does_not_reparse_pages(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    expected = by_hand.compute_refreshed_metrics(odd_dir)
    rows_written = refresh.refresh(warehouse, odd_dir)
    assert rows_written["player_metrics"] == len(expected)
    assert rows_written["salaries"] == len(by_hand.salaries(by_hand.pages(odd_dir)))
    assert (
        rows_written["unmatched_names"] == warehouse[UNMATCHED_NAMES].read().count() > 0
    )
    with monkeypatch.context() as patch:
        patch.delattr(ledger, "parse_pages")
        assert refresh.refresh(warehouse, odd_dir) == dict.fromkeys(rows_written, 0)
    assert_same_rows(warehouse[PLAYER_METRICS].read().drop("updated_at"), expected)

    warehouse[PLAYER_METRICS].overwrite(warehouse[PLAYER_METRICS].read().limit(1))
    assert_same_rows(refresh.daily_refresh(spark, odd_dir, str(tmp_path)), expected)


def test_incremental_refresh_ingests_only_new_pages(spark, sample_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name in STORED_SOURCES:
        add_file(data_dir, name, read_rows(sample_dir, name))
    all_pages = read_rows(sample_dir, "stat_pages")
    late_pages = [
        page
        for page in all_pages
        if page["league_id"] == all_pages[0]["league_id"] and page["page_id"] % 2
    ]
    add_file(
        data_dir, "stat_pages", [page for page in all_pages if page not in late_pages]
    )
    first_counts = refresh.refresh(warehouse, data_dir)

    # Null out the HTML of already processed pages so that reparsing them would corrupt the result.
    processed_pages = [
        page | {"html": None} for page in all_pages if page not in late_pages
    ]
    add_file(data_dir, "stat_pages", late_pages + processed_pages)
    second_counts = refresh.refresh(warehouse, data_dir)
    assert 0 < second_counts["player_metrics"] < first_counts[
        "player_metrics"
    ] and second_counts["quarantined_pages"] <= len(late_pages)
    assert_same_rows(
        warehouse[PLAYER_METRICS].read().drop("updated_at"),
        by_hand.compute_refreshed_metrics(sample_dir),
    )
    report_df = warehouse[UNMATCHED_NAMES].read().drop("updated_at")
    assert_same_rows(
        report_df,
        collect_rows(
            JOBS["unmatched_names_report"](spark, data_dir, warehouse.location)
        ),
    )


def test_single_table_loads_before_refresh_preserve_stored_rows(
    spark, sample_dir, tmp_path
):
    ingest.ingest_salaries(spark, sample_dir, str(tmp_path))
    ingest.ingest_minutes(spark, sample_dir, str(tmp_path))
    salaries_df = read_stored_table(spark, sample_dir, str(tmp_path), SALARIES)
    assert salaries_df.count() == len(by_hand.load(sample_dir, "salaries")[2])
    assert_same_rows(
        refresh.daily_refresh(spark, sample_dir, str(tmp_path)),
        by_hand.compute_refreshed_metrics(sample_dir),
    )


def test_new_deployment_serves_cards_from_warehouse(spark, odd_dir, tmp_path):
    pages_only_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    add_file(pages_only_dir, "stat_pages", read_rows(odd_dir, "stat_pages"))
    refresh.daily_refresh(spark, pages_only_dir, warehouse_dir)

    expected = get_best_ranks(
        by_hand.compute_metrics_from_pages(by_hand.pages(odd_dir))
    )
    assert (
        get_best_ranks(
            collect_rows(cards.leaderboard(spark, pages_only_dir, warehouse_dir))
        )
        == expected
    )
    per_game_cards = collect_rows(
        cards.box_card(spark, pages_only_dir, warehouse_dir).filter(
            "mode = 'per_game' AND has_stats"
        )
    )
    loaded_rows = (
        row
        for row in by_hand.box_stats(by_hand.pages(odd_dir))
        if row["mode"] == "per_game"
    )
    assert (
        group_rows(per_game_cards, *LEAGUE_SEASON_KEYS, "player").keys()
        == expected.keys()
        & group_rows(loaded_rows, *LEAGUE_SEASON_KEYS, "player").keys()
    )


def test_model_and_approximation_jobs_read_from_warehouse(spark, sample_dir, tmp_path):
    pages_only_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    add_file(pages_only_dir, "stat_pages", read_rows(sample_dir, "stat_pages"))
    refresh.daily_refresh(spark, pages_only_dir, warehouse_dir)
    job_names = """player_archetypes next_season_bpm_forecast unmatched_name_suggestions approx_salary_quantiles
        approx_distinct_players approx_similar_players player_identity_clusters league_strength"""
    for name in job_names.split():
        assert JOBS[name](spark, pages_only_dir, warehouse_dir).collect(), name


def test_restart_after_failure_in_minutes_load(spark, data_dir, tmp_path):
    report = group_rows(
        collect_rows(refresh.daily_refresh_restart(spark, data_dir, str(tmp_path))),
        "load_name",
    )

    def get_reported_counts(load_name, column):
        return +Counter(
            {
                (row["league_id"], row["season"]): row[column]
                for row in report[load_name,]
            }
        )

    metrics = by_hand.compute_refreshed_metrics(data_dir)
    expected_states = {
        name: by_hand.load(data_dir, name)[::2] for name in by_hand.LOADS
    } | {"player_metrics": ([], metrics)}
    for name, (before, after) in expected_states.items():
        assert get_reported_counts(name, "rows_before") == count_rows_by_league_season(
            before
        )
        assert get_reported_counts(name, "rows_at_stop") == count_rows_by_league_season(
            before if name in ("minutes", "player_metrics") else after
        )
        assert get_reported_counts(name, "rows_after") == count_rows_by_league_season(
            after
        )
    n_loads = Counter(
        load_dir.parents[1].name for load_dir in tmp_path.glob("*/loads/*")
    )
    assert n_loads["minutes"] == 3, "the copy, the stopped load and the restarted one"
    assert n_loads["salaries"] == 2, "a published load is not repeated"
    assert_same_rows(
        Warehouse(spark, str(tmp_path))[PLAYER_METRICS].read().drop("updated_at"),
        metrics,
    )


def test_restart_job_parses_each_page_and_scans_each_table_version_once(
    spark, odd_dir, monkeypatch, capsys
):
    n_parsed = spark.sparkContext.accumulator(0)

    def count_pages(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    monkeypatch.setattr(
        ledger,
        "parse_pages",
        lambda df: parse_pages(df.mapInArrow(count_pages, df.schema)),
    )
    refresh.daily_refresh_restart(spark, odd_dir).explain()
    assert n_parsed.value == len(read_rows(odd_dir, "stat_pages"))
    # Expected scans: four seeded tables, three more per table (seed, loaded rows, load slices), and the metrics.
    assert capsys.readouterr().out.count("FileScan") == 4 + 4 * 3 + 1


def test_restart_ingests_pages_that_arrived_after_failure(spark, odd_dir, tmp_path):
    def fail_on_minutes(table, _):
        if table == "minutes":
            raise refresh.SimulatedFailure

    data_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    all_pages = read_rows(odd_dir, "stat_pages")
    add_file(data_dir, "stat_pages", all_pages[::2])
    with pytest.raises(refresh.SimulatedFailure):
        refresh.refresh(
            Warehouse(spark, warehouse_dir, before_publish=fail_on_minutes), data_dir
        )
    add_file(data_dir, "stat_pages", all_pages)
    expected = by_hand.compute_metrics_from_pages(by_hand.pages(odd_dir))
    assert_same_rows(refresh.daily_refresh(spark, data_dir, warehouse_dir), expected)


def test_refresh_rank_moves(spark, data_dir):
    ranks_before = get_best_ranks(
        by_hand.compute_metrics(*(read_rows(data_dir, name) for name in STORED_SOURCES))
    )
    ranks_after = get_best_ranks(by_hand.compute_refreshed_metrics(data_dir))
    fetched_league_seasons = count_rows_by_league_season(
        by_hand.current(by_hand.pages(data_dir), *RANKING_KINDS)
    )
    expected = []
    for key in ranks_before.keys() | ranks_after.keys():
        old_rank = ranks_before.get(key)
        new_rank = ranks_after.get(key)
        if old_rank and new_rank:
            movement = (
                "up"
                if new_rank < old_rank
                else "down" if new_rank > old_rank else "same"
            )
        else:
            movement = "entered" if new_rank else "left"
        if key[:2] in fetched_league_seasons:
            expected.append(
                {
                    **dict(zip((*LEAGUE_SEASON_KEYS, "player"), key)),
                    "rank_before": old_rank,
                    "rank_after": new_rank,
                    "movement": movement,
                }
            )
    assert_same_rows(refresh.refresh_rank_moves(spark, data_dir), expected)


def test_salary_history(spark, data_dir):
    valid_pages = [
        page
        for page in by_hand.pages(data_dir)
        if (page["kind"], page["status"]) == ("contracts", "ok")
    ]
    expected = []
    for fetches in group_rows(valid_pages, *PAGE_KEYS).values():
        versions = {
            page["fetched_at"]: by_hand.extract_salaries(page) for page in fetches
        }
        next_fetch_times = dict(pairwise(versions))
        for pair in set().union(*versions.values()):
            for is_listed, fetch_times in groupby(
                versions, lambda fetched_at: pair in versions[fetched_at]
            ):
                run = list(fetch_times)
                period = {
                    "valid_from": run[0],
                    "valid_to": next_fetch_times.get(run[-1]),
                    "n_versions": len(run),
                }
                if is_listed:
                    expected.append(
                        select_fields(fetches[0], *LEAGUE_SEASON_KEYS, "url")
                        | {"player": pair[0], "salary": pair[1]}
                        | period
                    )
    assert_same_rows(history.salary_history(spark, data_dir), expected)


def compute_daily_ranks(data_dir):
    valid_pages = [
        page
        for page in by_hand.pages(data_dir)
        if page["kind"] in RANKING_KINDS and page["status"] == "ok"
    ]
    for fetches in group_rows(valid_pages, *LEAGUE_SEASON_KEYS).values():
        for day in {page["fetched_at"].date() for page in fetches}:
            metrics = by_hand.compute_metrics_from_pages(
                [page for page in fetches if page["fetched_at"].date() <= day]
            )
            for key, rank in get_best_ranks(metrics).items():
                yield {
                    **dict(zip((*LEAGUE_SEASON_KEYS, "player"), key)),
                    "as_of": day,
                    "best_rank": rank,
                    "league_size": len(metrics),
                }


def test_daily_rank_backfill(spark, sample_dir):
    assert_same_rows(
        history.daily_rank_backfill(spark, sample_dir), compute_daily_ranks(sample_dir)
    )


def test_backfill_overwrites_only_requested_dates(spark, odd_dir, tmp_path):
    expected = list(compute_daily_ranks(odd_dir))
    assert_same_rows(
        history.daily_rank_backfill(spark, odd_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        history.daily_rank_backfill(spark, odd_dir, str(tmp_path), since="2026-03-06"),
        expected,
    )
    rows_by_updated_at = group_rows(
        collect_rows(Warehouse(spark, str(tmp_path))[history.RANK_HISTORY].read()),
        "updated_at",
    )
    assert len(rows_by_updated_at) == 2
    assert {
        row["as_of"].isoformat() for row in rows_by_updated_at[max(rows_by_updated_at)]
    } == {"2026-03-06"}


def test_contract_commitments(spark, data_dir):
    all_commitments = {
        (
            page["league_id"],
            page["season"],
            int(header[:4]) + 1,
            row["Player"],
            by_hand.parse_money(text),
        )
        for page in by_hand.current(by_hand.pages(data_dir), "contracts")
        for row in by_hand.parse_player_records(page)
        for header, text in row.items()
        if re.fullmatch(r"\d{4}-\d\d", header or "")
        and by_hand.parse_money(text) is not None
    }
    expected = []
    for key, commitments in groupby(
        sorted(all_commitments), lambda commitment: commitment[:3]
    ):
        *_, players, amounts = zip(*commitments)
        totals = {
            "n_players": len(set(players)),
            "committed": sum(amounts),
            "largest": max(amounts),
        }
        expected.append(dict(zip((*LEAGUE_SEASON_KEYS, "pay_season"), key)) | totals)
    assert_same_rows(history.contract_commitments(spark, data_dir), expected)


def test_page_status_handles_pathological_html(spark, tmp_path):
    # Synthetic markup designed to exhaust the parser's resources.
    table_header = "<table><tr><th>Player<th>2025-26"
    pathological_html = [
        table_header
        + "<tr>"
        + "<td colspan=1000 rowspan=65534>x" * 1000
        + "<tr>" * 4000,
        "<b>" * 70_000 + "</i>" * 70_000 + table_header,
        table_header + "<th colspan=999999999>wide",
    ]
    rows = [
        {"page_id": page_id, "season": 2026, "kind": "contracts", "html": html}
        for page_id, html in enumerate(pathological_html)
    ]
    status_df = pages.page_status(
        spark, write_tables(tmp_path, stat_pages=rows)
    ).select("page_id", "status", "n_rows")
    assert sorted(status_df.collect()) == [
        (0, "ok", 4001),
        (1, "ok", 0),
        (2, "no_table", None),
    ]
