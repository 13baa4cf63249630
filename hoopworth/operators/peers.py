"""Expand peer groups to one row per member. See :mod:`hoopworth.operators.standings` for the membership rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from hoopworth.operators.bands import band_join, is_in_band
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.ranking import PRIMARY_ROW_ORDER, with_value_ranks
from hoopworth.operators.relational import broadcast_if_small, skew_aware_join
from hoopworth.operators.standings import LOCAL_RANK_COLUMNS
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.session import task_count

_BAND_KEY = (*LEAGUE_SEASON_KEYS, "centre", "delta")


def build_peer_groups(
    ranking: SkewAwareGroups, selections: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Return the members of each distinct selection's peer group, with local ranks and a ``position`` by ``order_by``.

    ``anchor`` is the selected player and ``player`` is the member. Selections with the same band and no
    out-of-band rows (``has_strays``) share a group, which is ranked and numbered only once.
    """
    ranking_df = materialize(ranking.rows)
    primary_minutes = F.min(
        struct(*PRIMARY_ROW_ORDER[: PRIMARY_ROW_ORDER.index("min") + 1])
    )["min"]
    minutes_aggs = (
        primary_minutes.alias("centre"),
        F.min("min").alias("fewest"),
        F.max("min").alias("most"),
    )
    anchors, n_anchors = materialize_and_count(
        skew_aware_join(
            selections, ranking_df.groupBy(*PLAYER_KEYS).agg(*minutes_aggs), PLAYER_KEYS
        )
        .withColumn(
            "has_strays", expr("fewest < centre - delta OR most > centre + delta")
        )
        .selectExpr(
            *_BAND_KEY,
            "has_strays",
            "if(has_strays, player, '') AS owner",
            "player AS anchor"
        )
    )
    groups = anchors.drop("anchor").distinct()
    out_of_band_anchors = anchors.filter("has_strays").withColumnRenamed(
        "anchor", "player"
    )
    anchor_rows = skew_aware_join(
        ranking_df, broadcast_if_small(out_of_band_anchors, n_anchors), PLAYER_KEYS
    )
    n_salts = (
        1
        if ranking.large is None
        else task_count(ranking_df.sparkSession, ranking.n_rows)
    )
    members = band_join(groups, ranking_df, n_salts).unionByName(
        anchor_rows.filter(~is_in_band())
    )
    group_keys = ("centre", "owner", "delta", "has_strays", *LEAGUE_SEASON_KEYS)
    # A peer group is never larger than its league-season, so check group sizes only if some league-season is large.
    peer_groups = (
        SkewAwareGroups(group_keys, members, None, ranking.n_rows)
        if ranking.large is None
        else SkewAwareGroups.of(members, group_keys)
    )
    ranked = with_value_ranks(peer_groups, LOCAL_RANK_COLUMNS).with_position(
        "position", order_by
    )
    return skew_aware_join(
        ranked.rows, broadcast_if_small(anchors, n_anchors), group_keys
    )
