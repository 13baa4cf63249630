"""Test schema drift recovery for pages with renamed columns, using synthetic pages."""

import random
from datetime import timedelta

import pytest

from hoopworth.plans.ingest import sift_pages
from hoopworth.plans.pages import recover_drifted_pages
from hoopworth.schemas import BOX_HEADERS
from tests.support import by_hand
from tests.support.odd_data import START, make_header_page
from tests.support.tables import collect_rows, write_tables

HEADERS = ["Player", "Team", "Age", *BOX_HEADERS.values()]


def make_box_page_row(page_id, league_id, growth=1.0, scrambled=None, **header_renames):
    rng = random.Random(league_id)
    rows = []
    for index in range(40):
        stats = {header: rng.uniform(1, 8) * growth for header in BOX_HEADERS.values()}
        if scrambled:
            stats[scrambled] *= 100
        rows.append(
            [
                f"Pat {index}",
                "AAA",
                rng.randint(19, 39),
                *(f"{value:.1f}" for value in stats.values()),
            ]
        )
    return make_page_row(
        page_id,
        league_id,
        "per_game",
        make_header_page(
            [header_renames.get(header, header) for header in HEADERS], rows
        ),
    )


def make_page_row(page_id, league_id, kind, html):
    page_key = {
        "league_id": league_id,
        "season": 2026,
        "kind": kind,
        "url": f"https://stats.example/{league_id}",
    }
    return {
        **page_key,
        "page_id": page_id,
        "fetched_at": START + timedelta(days=page_id),
        "html": html,
    }


@pytest.fixture(scope="module")
def drifted_dir(tmp_path_factory):
    pages = [
        make_box_page_row(1, 1),
        make_box_page_row(2, 1, growth=1.03, TRB="REB", AST="Assists"),
        make_box_page_row(3, 2, PTS="Pts"),
        make_box_page_row(4, 3),
        make_box_page_row(5, 3, scrambled="AST", AST="Touches", TRB="REB"),
        make_box_page_row(6, 4),
        make_box_page_row(7, 4, Player="Name"),
        make_page_row(
            8,
            5,
            "contracts",
            make_header_page(["Player", "2025-26"], [["Pat", "$100"]]),
        ),
        make_page_row(
            9,
            5,
            "contracts",
            make_header_page(
                ["Player", "2026-27", "Guaranteed"], [["Pat", "$100", "$100"]]
            ),
        ),
        make_page_row(
            10,
            6,
            "contracts",
            make_header_page(
                ["Player", "2025-26", "2026-27"], [["Pat", "$100", "$105"]]
            ),
        ),
        make_page_row(
            11,
            6,
            "contracts",
            make_header_page(
                ["Player", "2026-27", "2027-28"], [["Pat", "$100", "$105"]]
            ),
        ),
        make_page_row(
            12,
            6,
            "contracts",
            make_header_page(
                ["Player", "2026-27", "2027-28"], [["Pat", "$105", "$110"]]
            ),
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("drifted"), stat_pages=pages + pages[1:2]
    )


def test_matches_renamed_columns_and_rejects_unrelated_columns(spark, drifted_dir):
    result_df = recover_drifted_pages(spark, drifted_dir).select(
        "page_id", "missing_header", "found_header", "evidence", "rescued"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (2, "AST", "Assists", "earlier_fetch", True),
        (2, "TRB", "REB", "earlier_fetch", True),
        (3, "PTS", "Pts", "values", True),
        (5, "AST", None, None, False),
        (5, "TRB", "REB", "earlier_fetch", False),
        (7, "Player", "Name", "earlier_fetch", True),
        (9, "2025-26", None, None, False),
        (11, "2025-26", "2026-27", "earlier_fetch", True),
        (12, "2025-26", None, None, False),
    ]


def test_ingest_can_use_recovered_pages(spark, drifted_dir):
    pages_by_id = {
        row["page_id"]: row
        for row in collect_rows(sift_pages(spark, drifted_dir, recover_drift=True))
    }
    assert {
        page_id for page_id, row in pages_by_id.items() if row["status"] == "ok"
    } == {2, 3, 4, 7, 8, 11}
    assert pages_by_id[2]["headers"] == HEADERS


def test_sample_pages_are_recovered_with_correct_column_mapping(spark, sample_dir):
    aliases = {"TRB": "REB", "PTS": "Pts", "3P": "3PM"}
    drifted_pages = {
        page["page_id"]: page
        for page in by_hand.pages(sample_dir)
        if page["status"] == "missing_column"
    }
    result = collect_rows(recover_drifted_pages(spark, sample_dir))
    assert {row["page_id"] for row in result} == set(drifted_pages)
    next_season_labels = {
        by_hand.label(season): by_hand.label(season + 1) for season in range(2015, 2027)
    }
    assert all(
        row["found_header"]
        in (None, (aliases | next_season_labels).get(row["missing_header"]))
        for row in result
    )
    renamed_columns = [
        row
        for row in result
        if row["missing_header"] in aliases and drifted_pages[row["page_id"]]["rows"]
    ]
    assert sum(row["rescued"] for row in renamed_columns) >= 0.9 * len(renamed_columns)


def test_dropped_columns_stay_unmatched_and_player_column_is_resolved_first(
    spark, tmp_path
):
    def make_full_page_row(page_id, league_id, **header_overrides):
        rng = random.Random(league_id)
        headers = [*HEADERS, "TOV", "STL", "DRB", "FG%"]
        rows = [
            [f"Pat {index}", "AAA", *(f"{rng.uniform(1, 8):.1f}" for _ in headers[2:])]
            for index in range(40)
        ]
        retained_indices = [
            i
            for i, header in enumerate(headers)
            if header_overrides.get(header, header)
        ]
        output_headers = [
            header_overrides.get(headers[i], headers[i]) for i in retained_indices
        ]
        return make_page_row(
            page_id,
            league_id,
            "per_game",
            make_header_page(
                output_headers, [[row[i] for i in retained_indices] for row in rows]
            ),
        )

    pages = [
        make_full_page_row(1, 1),
        make_full_page_row(2, 1, Player="Name", TRB="REB"),
        make_full_page_row(3, 2, AST=None),
        make_full_page_row(4, 3, Team="Club"),
    ]
    result_df = recover_drifted_pages(spark, write_tables(tmp_path, stat_pages=pages))
    assert sorted(
        result_df.select(
            "page_id", "missing_header", "found_header", "rescued"
        ).collect()
    ) == [
        (2, "Player", "Name", True),
        (2, "TRB", "REB", True),
        (3, "AST", None, False),
        (4, "Team", "Club", True),
    ]
