"""Row-by-row reference implementations of the page jobs, in plain Python with the standard library's HTML parser."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np
import pandas as pd

from hoopworth.operators.profiles import PROFILE_FEATURES
from hoopworth.schemas import BOX_MODES
from tests.support.tables import read_rows

LEAGUE_SEASON_KEYS = ("league_id", "season")
PAGE_KEYS = (*LEAGUE_SEASON_KEYS, "kind", "url")


def select_fields(row: dict, *fields: str) -> dict:
    return {field: row[field] for field in fields}


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


class _HtmlTreeParser(HTMLParser):
    LEVELS = {
        "td": 3,
        "th": 3,
        "tr": 2,
        "thead": 1,
        "tbody": 1,
        "tfoot": 1,
        "table": 0,
        "root": 0,
    }

    def __init__(self, html: str, keep_hidden: bool):
        super().__init__()
        self.path = [Element("root")]
        self.keep_hidden = keep_hidden
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        while (
            self.LEVELS.get(tag)
            and self.LEVELS.get(self.path[-1].tag, 4) >= self.LEVELS[tag]
        ):
            self.path.pop()
        element = Element(tag, dict(attributes))
        is_hidden = "display:none" in element.get("style", "").replace(" ", "").lower()
        if tag not in ("script", "style") and (self.keep_hidden or not is_hidden):
            self.path[-1].append(element)
        if tag not in ("br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data

    def tables(self):
        return self.path[0].iter("table")


def _parse_header_table(html: str):
    html = re.sub(r"<!--(?!.*-->).*", "", html, flags=re.DOTALL)
    table = next(
        (
            table
            for table in _HtmlTreeParser(html, False).tables()
            if "".join(table.itertext()).strip()
        ),
        None,
    )
    if table is None:
        return None, None
    head = table.findall("thead/tr")
    body = table.findall("tr") + table.findall("tbody/tr")
    if not head:
        while body and body[0].find("td") is None:
            head.append(body.pop(0))
    rows = head + body + table.findall("tfoot/tr")
    grid = {}
    for row_idx, row in enumerate(rows):
        col_idx = 0
        for cell in (cell for cell in row if cell.tag in ("td", "th")):
            while (row_idx, col_idx) in grid:
                col_idx += 1
            text = re.sub(r"[ \t\n\r\f\v]+", " ", "".join(cell.itertext()).strip())
            section_end = min(
                end for end in (len(head), len(head + body), len(rows)) if end > row_idx
            )
            for row_offset in range(
                min(int(cell.get("rowspan", 1)), section_end - row_idx)
            ):
                for col_offset in range(int(cell.get("colspan", 1))):
                    is_null = text in (
                        "",
                        "NA",
                        "N/A",
                        "n/a",
                        "NaN",
                        "nan",
                        "NULL",
                        "null",
                        "None",
                    )
                    grid[row_idx + row_offset, col_idx + col_offset] = (
                        None if is_null else text
                    )
    width = sum(row_idx == len(head) - 1 for row_idx, _ in grid)
    parsed_rows = [
        [grid.get((row_idx, col_idx)) for col_idx in range(width)]
        for row_idx in range(len(rows))
    ]
    return parsed_rows[len(head) - 1], parsed_rows[len(head) :]


def _parse_attribute_table(html: str):
    html = re.sub(r"<!--(?!.*-->).*", "", html, flags=re.DOTALL)
    table = next(
        (
            table
            for table in _HtmlTreeParser(html, True).tables()
            if table.get("id") == "advanced"
        ),
        None,
    )
    if table is None or table.find("tbody") is None:
        return None
    return [
        {
            cell.get("data-stat"): {
                "cell_text": "".join(cell.itertext()).strip(),
                "append_id": cell.get("data-append-csv"),
                "has_link": cell.find(".//a") is not None,
                "is_header_row": "thead" in row.get("class", "").split(),
            }
            for cell in reversed(row.findall("td[@data-stat]"))
        }
        for row in table.find("tbody").findall("tr")
    ]


def label(season: int) -> str:
    return f"{season - 1}-{season % 100:02d}"


@cache
def pages(data_dir: str) -> list[dict]:
    """Return deduplicated pages in fetch order, with ``status``, ``headers`` and ``rows`` added."""
    unique_pages = {
        page["page_id"]: page for page in read_rows(data_dir, "stat_pages")
    }.values()
    for page in unique_pages:
        page.update(headers=None, rows=None, status="ok")
        if page["kind"] not in ("advanced", "contracts", *BOX_MODES):
            page["status"] = "unknown_kind"
        elif page["html"] is None:
            page["status"] = "no_html"
        elif page["kind"] == "advanced":
            page["rows"] = _parse_attribute_table(page["html"])
        else:
            page["headers"], page["rows"] = _parse_header_table(page["html"])
        if page["status"] == "ok" and page["rows"] is None:
            page["status"] = "no_table"
        if page["headers"] is not None:
            required_headers = {"Player", label(page["season"])}
            if page["kind"] != "contracts":
                required_headers = {
                    "Tm" if "Tm" in page["headers"] else "Team",
                    *"Player FG FGA 3P 3PA 3P% FT% TRB AST PTS".split(),
                }
            page["status"] = (
                "ok" if required_headers <= set(page["headers"]) else "missing_column"
            )
    return sorted(unique_pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def current(all_pages: Iterable[dict], *kinds: str) -> list[dict]:
    valid_pages = (
        page
        for page in all_pages
        if page["status"] == "ok" and (page["kind"] in kinds or not kinds)
    )
    return [fetches[-1] for fetches in group_rows(valid_pages, *PAGE_KEYS).values()]


def number(text: str | None) -> float | None:
    is_numeric = text and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    )
    return float(text) if is_numeric and math.isfinite(float(text)) else None


def parse_money(text: str | None) -> float | None:
    return number(re.sub("[$,]", "", text or ""))


def parse_player_records(page: dict) -> list[dict]:
    """Return the player rows of a contracts or box stats page as dicts keyed by header."""
    rows = (dict(reversed(list(zip(page["headers"], row)))) for row in page["rows"])
    return [row for row in rows if row["Player"] not in (None, "Player")]


def _prefer_totals(rows: list[dict], *keys: str) -> list[dict]:
    selected_rows = []
    for player_rows in group_rows(rows, *LEAGUE_SEASON_KEYS, "player", *keys).values():
        total_rows = [
            row for row in player_rows if re.search("[0-9]TM", row.pop("team") or "")
        ]
        selected_rows += total_rows or player_rows
    return selected_rows


def advanced_stats(all_pages: Iterable[dict]) -> list[dict]:
    rows = []
    for page in current(all_pages, "advanced"):
        for cells in page["rows"]:
            name_cell, cell_texts = cells.get("name_display"), {
                stat: cell["cell_text"] for stat, cell in cells.items()
            }
            if (
                name_cell
                and name_cell["has_link"]
                and not name_cell["is_header_row"]
                and name_cell["cell_text"] != "League Average"
            ):
                player_fields = {
                    "player": name_cell["cell_text"],
                    "player_id": name_cell["append_id"] or "",
                    "team": cell_texts.get("team_name_abbr"),
                }
                rows.append(
                    select_fields(page, *LEAGUE_SEASON_KEYS)
                    | player_fields
                    | {
                        stat: number(cell_texts.get(stat))
                        for stat in ("bpm", "vorp", "per", "ws")
                    }
                )
    return _prefer_totals(rows)


def extract_salaries(page: dict) -> set[tuple[str, float]]:
    pairs = (
        (row["Player"], parse_money(row[label(page["season"])]))
        for row in parse_player_records(page)
    )
    return {pair for pair in pairs if pair[1] is not None}


def salaries(all_pages: Iterable[dict]) -> list[dict]:
    rows = {
        (page["league_id"], page["season"], *pair)
        for page in current(all_pages, "contracts")
        for pair in extract_salaries(page)
    }
    return [dict(zip((*LEAGUE_SEASON_KEYS, "player", "salary"), row)) for row in rows]


def box_stats(all_pages: Iterable[dict]) -> list[dict]:
    def parse_stat(text: str | None) -> float | None:
        return number(
            re.sub(
                r"^[+-]?\d+(,\d+)*", lambda match: match[0].replace(",", ""), text or ""
            )
        )

    header_by_column = {
        "min": "MP",
        "pts": "PTS",
        "reb": "TRB",
        "ast": "AST",
        "fg3_pct": "3P%",
        "ft_pct": "FT%",
    }
    rows = []
    for page in current(all_pages, *BOX_MODES):
        for row in parse_player_records(page):
            fg, fga, fg3, fg3a = shots = [
                parse_stat(row[header]) for header in ("FG", "FGA", "3P", "3PA")
            ]
            rows.append(
                select_fields(page, *LEAGUE_SEASON_KEYS)
                | {
                    "mode": page["kind"],
                    "player": row["Player"],
                    "team": row["Tm" if "Tm" in row else "Team"],
                }
                | {
                    column: parse_stat(row.get(header))
                    for column, header in header_by_column.items()
                }
                | {
                    "fg2_pct": (
                        None
                        if None in shots or fga == fg3a
                        else (fg - fg3) / (fga - fg3a)
                    )
                }
            )
    return _prefer_totals(rows, "mode")


def minutes(all_pages: Iterable[dict]) -> list[dict]:
    rows = box_stats(page for page in all_pages if page["kind"] == "per_game")
    return [
        select_fields(row, *LEAGUE_SEASON_KEYS, "min") | {"player_name": row["player"]}
        for row in rows
        if row["min"] is not None
    ]


def name_key(name: str) -> str:
    ascii_name = "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", name))
    ).strip()
    parts = ascii_name.rsplit(None, 1)
    return (
        parts[0]
        if parts[1:] and parts[1] in ("Jr", "Jr.", "Sr", "Sr.", "II", "III", "IV")
        else ascii_name
    ).lower()


def average_ranks(values: Iterable[float]) -> list[int]:
    return [int(rank) for rank in pd.Series(list(values), dtype=float).rank()]


def compute_metrics(
    advanced_rows: list[dict], salary_rows: list[dict], minutes_rows: list[dict]
) -> list[dict]:
    def group_by_join_key(rows: list[dict], name: str) -> dict[tuple, list[dict]]:
        return group_rows(
            ({**row, "key": name_key(row[name])} for row in rows),
            *LEAGUE_SEASON_KEYS,
            "key",
        )

    salaries_by_key = group_by_join_key(salary_rows, "player")
    minutes_by_key = group_by_join_key(minutes_rows, "player_name")
    joined_rows = [
        select_fields(
            row, *LEAGUE_SEASON_KEYS, "player", "player_id", "vorp", "bpm", "per", "ws"
        )
        | {"salary": salary_row["salary"], "min": minutes_row["min"]}
        for key, rows in group_by_join_key(advanced_rows, "player").items()
        for row in rows
        for salary_row in salaries_by_key[key]
        for minutes_row in minutes_by_key[key]
        if None not in (row["vorp"], row["ws"])
        and salary_row["salary"]
        and (minutes_row["min"] or 0) >= 10
    ]
    for league_rows in group_rows(joined_rows, *LEAGUE_SEASON_KEYS).values():
        for stat in ("vorp", "ws"):
            for row, rank in zip(
                league_rows,
                average_ranks(-row[stat] / row["salary"] for row in league_rows),
            ):
                row.update(
                    {
                        f"{stat}_per_dollar": row[stat] / row["salary"],
                        f"{stat}_per_dollar_rank": rank,
                    }
                )
        rank_sums = (
            row["vorp_per_dollar_rank"] + row["ws_per_dollar_rank"]
            for row in league_rows
        )
        for row, rank in zip(league_rows, average_ranks(rank_sums)):
            row["overall_value_rank"] = rank
    return joined_rows


def compute_metrics_from_pages(all_pages: list[dict]) -> list[dict]:
    return compute_metrics(
        advanced_stats(all_pages), salaries(all_pages), minutes(all_pages)
    )


# Load name -> (stored table, page kind, row extraction function).
LOADS: dict[str, tuple[str, str, Callable]] = {
    "advanced_stats": ("stored_advanced", "advanced", advanced_stats),
    "salaries": ("stored_salaries", "contracts", salaries),
    "minutes": ("stored_minutes", "per_game", minutes),
    **{mode: ("stored_box", mode, box_stats) for mode in BOX_MODES},
}


def load(data_dir: str, name: str) -> tuple[list[dict], set[tuple], list[dict]]:
    """Return the rows before a load, the league-seasons it overwrites, and the rows after it."""
    stored_table, kind, extract_rows = LOADS[name]
    existing_rows = [
        row
        for row in read_rows(data_dir, stored_table)
        if row.get("mode", name) == name
    ]
    latest_pages = current(pages(data_dir), kind)
    overwritten_keys = set(group_rows(latest_pages, *LEAGUE_SEASON_KEYS))
    retained_rows = [
        row
        for row in existing_rows
        if (row["league_id"], row["season"]) not in overwritten_keys
    ]
    return existing_rows, overwritten_keys, retained_rows + extract_rows(latest_pages)


def compute_refreshed_metrics(data_dir: str) -> list[dict]:
    return compute_metrics(
        *(load(data_dir, name)[2] for name in ("advanced_stats", "salaries", "minutes"))
    )


def compute_scaled_profiles(data_dir: str) -> tuple[list[dict], np.ndarray]:
    """Return the per-36 rows with no null features, and their five features scaled to unit standard deviation."""
    rows = [
        row
        for row in read_rows(data_dir, "stored_box")
        if row["mode"] == "per_36" and row["player"] != "League Average"
    ]
    rows = [
        row
        for row in rows
        if None not in select_fields(row, *PROFILE_FEATURES).values()
    ]
    features = np.array([[row[name] for name in PROFILE_FEATURES] for row in rows])
    return rows, features / features.std(axis=0)
