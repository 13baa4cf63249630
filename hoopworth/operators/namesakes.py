"""One-to-one record linkage: match each person to at most one salary row and one minutes row.

A person is identified within a league-season by ``player_id``, or by display name if there is no ID. Salary
and minutes rows (the candidates) are matched in two passes, and each match is labelled:

* ``exact_name``: the candidate has exactly the same name as the person. This distinguishes a ``Sr.`` from a
  ``Jr.``, and also non-Latin names, which all normalize to the empty name key.
* ``name_key``: among the rows still unmatched, the candidate has the person's non-empty name key.
* ``by_order``: the match was ambiguous in either pass. The most productive person gets the highest
  value, the next the second highest, and so on, since salary and minutes rise with production.

Identical rows may be duplicates, or may belong to different people with the same name and salary. They count as
extra candidates only while people outnumber candidates. Matching by position needs a sort but no cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from hoopworth.functions.numbers import nullify_non_finite, is_finite
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.linkage import (
    RankingSources,
    has_valid_salary,
    is_qualified,
    has_value_metrics,
    with_name_key,
    with_value_ratios,
)
from hoopworth.operators.relational import first_row_per_key, union_all
from hoopworth.schemas import ADVANCED_STAT_COLUMNS, LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.scratch import materialize

_MATCH_LABELS = {"salary": "salary_match", "min": "minutes_match"}


def link_one_to_one(sources: RankingSources) -> DataFrame:
    """Return one row per qualified person with a salary, including production per dollar and both match labels."""
    people = _deduplicate_people(sources.advanced)
    person_records = people.select(
        *PLAYER_KEYS, "name_key", "player_id", "ws", "person"
    )
    records = union_all(
        [
            person_records.withColumn("figure", explode(lit(list(_MATCH_LABELS)))),
            _build_match_candidates(sources),
        ]
    )
    pivot_exprs = (
        expr(f"max({source_col}) FILTER (WHERE figure = '{metric}') AS {output_col}")
        for metric, label_col in _MATCH_LABELS.items()
        for source_col, output_col in (("value", metric), ("match", label_col))
    )
    linked = people.join(
        _match_by_name_then_key(records).groupBy("person").agg(*pivot_exprs), "person"
    )
    return with_value_ratios(
        materialize(
            linked.filter(has_value_metrics() & has_valid_salary() & is_qualified())
        )
    )


def _deduplicate_people(advanced: DataFrame) -> DataFrame:
    """Keep each person's most complete advanced stats row and add a ``person`` ID, materialized to keep it stable."""
    completeness_order = [
        desc_nulls_last(has_value_metrics()),
        *(desc_nulls_last(name) for name in reversed(ADVANCED_STAT_COLUMNS)),
    ]
    dedup_keys = [
        *LEAGUE_SEASON_KEYS,
        expr("nullif(player_id, '')"),
        expr("if(player_id != '', NULL, player)"),
    ]
    people = first_row_per_key(
        nullify_non_finite(advanced),
        dedup_keys,
        [*completeness_order, "player", "player_id"],
    )
    return materialize(
        with_name_key(people).withColumn("person", monotonically_increasing_id())
    )


def _build_match_candidates(sources: RankingSources) -> DataFrame:
    """Return the valid salary and minutes rows in long format, with ``figure`` and ``value`` columns."""
    salaries = sources.salaries.filter(has_valid_salary()).selectExpr(
        *PLAYER_KEYS, "'salary' AS figure", "salary AS value"
    )
    minutes = sources.minutes.filter(is_finite(col("min"))).selectExpr(
        *LEAGUE_SEASON_KEYS, "player_name", "'min'", "min"
    )
    return with_name_key(salaries.union(minutes))


def _match_by_name_then_key(records: DataFrame) -> DataFrame:
    """Match people (``is_claim`` rows) to candidates by exact name, then match the remainder by name key."""
    records = records.withColumn("is_claim", expr("person IS NOT NULL"))
    keys = ["name_key", *LEAGUE_SEASON_KEYS, "figure"]
    numbered = (
        SkewAwareGroups.of(records, keys)
        .within("player", "value", "person")
        .with_position("copy", ["value"])
    )
    aligned_by_name = _align_match_candidates(
        numbered.regrouped(["player", *keys]), "exact_name"
    ).map(materialize)
    unmatched = aligned_by_name.map(
        lambda df: df.filter("match IS NULL AND name_key != ''").select(
            *records.columns, "copy"
        )
    )
    return _extract_matched_pairs(aligned_by_name).unionByName(
        _extract_matched_pairs(
            _align_match_candidates(unmatched.regrouped(keys), "name_key")
        )
    )


def _align_match_candidates(groups: SkewAwareGroups, label: str) -> SkewAwareGroups:
    """Align each group's people and candidates by position. ``match`` is null for rows with no counterpart."""
    order_by = [desc_nulls_last("ws"), desc("value"), "player", "player_id"]
    is_first_occurrence = expr("NOT is_claim AND copy = 1")
    match_sql = f"""
        CASE WHEN place > least(n_claims, n_offers) THEN NULL
             WHEN n_claims + n_offers = 2 THEN '{label}'
             ELSE 'by_order' END"""
    side_keys = [*groups.keys, "is_claim"]
    counted = groups.with_totals(
        n_claims=count("person"),
        n_rows=count("value"),
        n_distinct=count_if(is_first_occurrence),
    )
    ranked = (
        counted.with_columns(
            n_offers=greatest("n_distinct", least("n_rows", "n_claims"))
        )
        .regrouped(side_keys)
        .with_position("turn", ["copy", *order_by])
        .with_position(
            "place", [expr("NOT is_claim AND turn > n_offers"), *order_by, "copy"]
        )
    )
    return ranked.regrouped(groups.keys).with_columns(match=expr(match_sql))


def _extract_matched_pairs(aligned: SkewAwareGroups) -> DataFrame:
    return (
        aligned.rows.filter("match IS NOT NULL")
        .groupBy(*aligned.keys, "place", "match")
        .agg(F.max("person").alias("person"), F.max("value").alias("value"))
        .select("person", "figure", "value", "match")
    )
