"""Small input tables of edge-case rows. All names, stats and pages are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from html import escape
from itertools import count
from math import inf, nan

from hoopworth.schemas import (
    ADVANCED_STAT_COLUMNS,
    BOX_STAT_COLUMNS,
    BOX_HEADERS,
    BOX_MODES,
    INPUT_SCHEMAS,
)

START = datetime(2026, 3, 1, 22, 50, tzinfo=UTC)

EDGE_CASE_NAMES = [
    "Ana Petrić",
    "Ana Petric",
    "Bo Vex",
    "Bo Vex Jr.",
    "Bo Vex JR.",
    "Bo Vex Ⅲ",
    " Bo Vex\t",
    "Bo\xa0Vex  II",
    "Søren Juhl",
    "Soren Juhl",
    "李明",
    "王芳",
    "",
    "Player",
    "League Average",
    "D’Arc",
    "Ｄi ﬁn",
    "zed",
    "Zed",
    "😀 Max",
    "Lon Gnote (" + "very " * 300 + "long)",
    "Lon Gnote (" + "very " * 300 + "lung)",
    "a",
    "ab",
]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1d",
    "45%",
    "0x1p3",
    "1,234",
    " 12. ",
    "+.5",
    "1e1",
    "1e999",
    "-0.0",
    "١٢",
]
EDGE_CASE_SALARIES = [
    None,
    "",
    "$",
    "$0",
    "-$25,000",
    "$ 750,000",
    "750000",
    "$1.2M",
    "Two-Way",
    "$1,234,567.50",
]
TEAMS = [
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "2TM",
    "3TM",
    "(2TM)",
    "2tm",
    "TOT",
    "",
    None,
]
LEAGUE_SIZES = {
    (1, 2025): 170,
    (1, 2026): 60,
    (2, 2024): 25,
    (2, 2025): 25,
    (2, 2026): 20,
    (3, 2026): 8,
    (4, 2020): 1,
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with many ties, duplicate names, non-finite stats, band boundary values and league size skew."""
    rng = random.Random(seed)
    ids = count(1)
    tables = {name: [] for name in INPUT_SCHEMAS}

    def random_stat(low: int, high: int) -> float | None:
        if rng.random() < 0.06:
            return rng.choice([None, nan, inf, -inf, -0.0, 2.675])
        return rng.randint(low, high) / 10

    def random_cell() -> str | None:
        return (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < 0.1
            else str(rng.randint(-5, 300) / 10)
        )

    def random_money() -> str | None:
        return (
            rng.choice(EDGE_CASE_SALARIES)
            if rng.random() < 0.2
            else f"${rng.randint(1, 6) * 250_000:,}"
        )

    def random_timestamp() -> datetime:
        return START + timedelta(minutes=35 * rng.randint(0, 120))

    def add_rows(
        table: str, make_row, row_counts=(0, 1, 1, 1, 1, 1, 1, 1, 2, 2)
    ) -> None:
        for _ in range(rng.choice(row_counts)):
            row_id = next(ids)
            updated_at = random_timestamp() if rng.random() < 0.9 else None
            tables[table].append(
                {
                    "id": row_id,
                    "row_id": row_id,
                    "review_id": row_id,
                    "updated_at": updated_at,
                    **make_row(),
                }
            )

    for (league_id, season), size in LEAGUE_SIZES.items():
        league_keys = {"league_id": league_id, "season": season}
        player_numbers = rng.sample(range(200), size)
        names = [f"Pat {number:03d}" for number in player_numbers] + (
            EDGE_CASE_NAMES if size in (170, 20) else []
        )
        for name in names:
            player_keys = {**league_keys, "player": name, "player_name": name}

            def make_player_fields() -> dict:
                return {
                    **player_keys,
                    "player_id": rng.choice(
                        [f"id-{name[-3:]}"] * 8
                        + [None, "", f"id-{rng.choice(player_numbers):03d}"]
                    ),
                }

            def random_salary() -> float | None:
                return rng.choice(
                    [None, nan, 0.0, -0.0, -25_000.0, 2.5, 1_234_567.5]
                    + [1e6, 2e6, 4e6, 5e5] * 12
                )

            def random_minutes() -> float | None:
                return rng.choice(
                    [
                        random_stat(20, 400),
                        random_stat(100, 200),
                        10.0,
                        13.1,
                        16.1,
                        9.9,
                        10 + 30 * rng.random(),
                    ]
                    * 9
                    + [1e300]
                )

            add_rows(
                "stored_advanced",
                lambda: {
                    **make_player_fields(),
                    **{column: random_stat(-3, 12) for column in ADVANCED_STAT_COLUMNS},
                },
            )
            add_rows(
                "stored_salaries", lambda: {**player_keys, "salary": random_salary()}
            )
            add_rows("stored_minutes", lambda: {**player_keys, "min": random_minutes()})
            for mode in (*BOX_MODES, "minutes"):
                add_rows(
                    "stored_box",
                    lambda: {
                        **player_keys,
                        "mode": mode,
                        **{column: random_stat(0, 40) for column in BOX_STAT_COLUMNS},
                    },
                )
            name_pair = {"stats_name": name, "contract_name": rng.choice(names)}
            add_rows(
                "match_reviews",
                lambda: {
                    **league_keys,
                    **name_pair,
                    "same_player": rng.choice([True, True, False, None]),
                },
                (1, 3),
            )
            request = {
                **player_keys,
                "request_id": next(ids),
                "requested_at": START + timedelta(minutes=rng.randint(0, 400)),
                "player": rng.choice([name, name, name, names[0], name.upper(), None]),
                "season": rng.choice([season] * 15 + [None]),
                "mode": rng.choice([None, *BOX_MODES, *BOX_MODES, "Per_Game"]),
                "delta": rng.choice([None, None, 0, 11, *range(1, 11)]),
            }
            tables["card_requests"] += [request] * rng.choice([1, 1, 2])
            if season != 2024:
                raw_keys = (
                    {**player_keys, "season": 2021} if league_id == 4 else player_keys
                )
                add_rows(
                    "raw_advanced",
                    lambda: {
                        **make_player_fields(),
                        **raw_keys,
                        "team": rng.choice(TEAMS),
                        **{column: random_cell() for column in ADVANCED_STAT_COLUMNS},
                    },
                    (1, 1, 3),
                )
                add_rows(
                    "raw_contracts",
                    lambda: {
                        **raw_keys,
                        "team": rng.choice(TEAMS),
                        "salary": random_money(),
                    },
                    (0, 1, 1, 3),
                )
                for mode in (*BOX_MODES, "per_48"):
                    add_rows(
                        "raw_box",
                        lambda: {
                            **raw_keys,
                            "mode": mode,
                            "team": rng.choice(TEAMS),
                            **{column: random_cell() for column in BOX_HEADERS},
                        },
                    )
        for table in ("raw_advanced", "raw_contracts", "raw_box"):
            add_rows(
                table,
                lambda: {
                    **league_keys,
                    "mode": "per_36",
                    "player": rng.choice([None, "Player"]),
                    "team": "2TM",
                },
                [3],
            )

        if league_id < 4 and season > 2024:
            for kind in ("advanced", "contracts", *BOX_MODES, "Advanced"):
                for _ in range(
                    70
                    if (league_id, season, kind) == (2, 2026, "contracts")
                    else rng.choice([0, 3, 5, 7])
                ):
                    page_players = [
                        name
                        for name in names[-30:]
                        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
                    ]
                    page = {
                        **league_keys,
                        "page_id": next(ids) * 7919 % 100_003,
                        "kind": kind,
                        "url": f"https://stats.example/{kind}/{rng.randint(1, 2) if league_id == 1 else 1}",
                        "fetched_at": START + timedelta(hours=13 * rng.randint(0, 8)),
                        "html": _generate_edge_case_page(
                            rng, kind, season, page_players, random_cell, random_money
                        ),
                    }
                    tables["stat_pages"] += [page] * rng.choice([1, 1, 1, 2])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_header_page(headers: list[str], rows: list[list]) -> str:
    """Render a minimal HTML page with one table."""
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>"
        + "".join(f"<td>{escape(str(text or ''))}</td>" for text in row)
        + "</tr>\n"
        for row in rows
    )
    return f"<html><body><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>"


def make_advanced_page(rows: list[dict]) -> str:
    """Render a minimal advanced stats page, omitting the cell for any stat that is None."""
    body = ""
    for row in rows:
        link = f"<a>{escape(row['player'])}</a>"
        name_cell = f'<td data-stat="name_display" data-append-csv="{escape(row["player_id"])}">{link}</td>'
        stats = {
            "team_name_abbr": row.get("team"),
            **{column: row.get(column) for column in ADVANCED_STAT_COLUMNS},
        }
        cells = (
            f'<td data-stat="{stat}">{text}</td>'
            for stat, text in stats.items()
            if text is not None
        )
        body += f"<tr>{name_cell}{''.join(cells)}</tr>\n"
    return (
        f'<html><body><table id="advanced"><tbody>{body}</tbody></table></body></html>'
    )


def _generate_edge_case_page(
    rng: random.Random,
    kind: str,
    season: int,
    names: list[str],
    random_cell,
    random_money,
) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(
            [
                None,
                "",
                "<p>Too many requests",
                "<!-- <table id='advanced'><tbody><tr><td>old</table>",
            ]
        )
    if rng.random() < 0.05:
        names = []
    if kind == "advanced":
        rows = [
            {"player": name, "player_id": name[-3:], "team": rng.choice(TEAMS)}
            for name in names
        ]
        html = make_advanced_page(
            [
                {**row, **{column: random_cell() for column in ADVANCED_STAT_COLUMNS}}
                for row in rows
            ]
        )
        html = html.replace("<tr>", '<tr class="wide thead">', 1).replace(
            "</a>", "</a><b> </b>", 3
        )
    elif kind == "contracts":
        first_season = season + (rng.random() < 0.1)
        season_labels = [
            f"{year - 1}-{year % 100:02d}"
            for year in (first_season, first_season + 1, first_season)
        ]
        rows = [
            [
                name,
                "AAA",
                random_money() if rng.random() < 0.2 else "$500,000",
                random_money(),
                random_money(),
                random_money(),
            ]
            for name in names
        ]
        html = make_header_page(
            ["Player", "Tm", *season_labels, "Guaranteed"], rows
        ).replace("<thead>", '<thead><tr><th colspan="6">Salary</th></tr>')
    else:
        stat_headers = [
            header for header in BOX_HEADERS.values() if rng.random() > 0.015
        ]
        rng.shuffle(stat_headers)
        team_headers = rng.choice([["Tm"], ["Team"], ["Team", "Tm"]])
        rows = [
            [
                name,
                *(rng.choice(TEAMS) for _ in team_headers),
                *(random_cell() for _ in stat_headers),
            ][: rng.choice([3] + [99] * 9)]
            for name in names
        ]
        html = make_header_page(["Player", *team_headers, *stat_headers, ""], rows)
    if rng.random() < 0.3:
        html = html.replace("</td>", "").replace("</tr>", "")
    if rng.random() < 0.3:
        html = html.replace(
            "<body>",
            '<body><div style="DISPLAY : none"><table><tr><td>Loading</table></div><table> </table>',
        )
    return html[: html.rfind("\n")] if rng.random() < 0.1 and "\n" in html else html
