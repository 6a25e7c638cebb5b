"""Players on the move: how much production a team keeps, and how transfer classes turn out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import total
from gridiron.operators.rosters import ROSTER_STEPS
from gridiron.operators.sqlchain import chain, sql_with
from gridiron.operators.standard import CORRECTED_SCORED_STEPS, STANDARD_STEPS
from gridiron.operators.transfers import MERGED_STEPS

# Production -> its share by returning players.
PRODUCTION = {"pass_yards": "pass_share", "rush_yards": "rush_share", "rec_yards": "rec_share", "tackles": "tackle_share"}


def returning_production(standard: DataFrame, rosters: DataFrame) -> DataFrame:
    """Last season's production of each team on this season's rosters, and the share by players still on it.

    One row per season and team that played the season before.  Yards count for the offense, tackles
    for the defense; null players are left out.  A share is null where the whole is 0 or less.  A player on
    two rosters returns to both.
    """
    c = F.col
    gain = F.coalesce("yards_gained", F.lit(0))
    credit = lambda test, team, player, kind, n: F.when(
        test & c(player).isNotNull(), F.struct(c(team).alias("team_name"), c(player).alias("player_id"), F.lit(kind).alias("kind"), n.alias("n")))
    credits = F.array_compact(F.array(
        credit(c("is_pass") == 1, "offense", "passer_player_id", "pass_yards", gain),
        credit(c("is_rush") == 1, "offense", "rusher_player_id", "rush_yards", gain),
        credit(c("is_pass") == 1, "offense", "receiver_player_id", "rec_yards", gain),
        credit(F.lit(True), "defense", "tackler_id", "tackles", F.lit(1))))
    players = (standard.select((c("season") + 1).alias("season"), F.inline(credits)).groupBy("season", "team_name", "player_id")
               .agg(*[total(F.when(c("kind") == k, c("n"))).alias(k) for k in PRODUCTION]))
    whole = players.groupBy("season", "team_name").agg(*[F.sum(k).alias(k) for k in PRODUCTION])
    kept = (players.join(rosters.select("season", "team_id", "team_name", "player_id"), ["season", "team_name", "player_id"])
            .groupBy("season", "team_id").agg(*[F.sum(k).alias(f"_{k}") for k in PRODUCTION]))
    played = (standard.select((c("season") + 1).alias("season"), F.explode(F.array("offense", "defense")).alias("team_name")).distinct())
    teams = rosters.select("season", "team_id", "team_name").distinct().join(played, ["season", "team_name"], "left_semi")
    out = []
    for k, share in PRODUCTION.items():
        all_ = F.coalesce(k, F.lit(0))
        out += [all_.alias(k), F.when(all_ > 0, F.coalesce(f"_{k}", F.lit(0)) / all_).alias(share)]
    return (teams.join(whole, ["season", "team_name"], "left").join(kept, ["season", "team_id"], "left")
            .select("season", "team_id", "team_name", *out))


def transfer_class_results(merged: DataFrame, scored: DataFrame) -> DataFrame:
    """Each school's transfers of a year beside its EPA per play that season and the one before.

    ``merged`` has one row per transfer (``merge_snapshots``), ``scored`` standard plays.  A transfer counts
    as outgoing for one school and incoming for the other.  Means without plays are null, and so are their changes.
    """
    c = F.col
    ends = F.array(F.struct(c("school_transferred_to").alias("school"), F.lit(1).alias("came"), c("transfer_rating_247").alias("rating")),
                   F.struct(c("school_transferred_from").alias("school"), F.lit(0).alias("came"), F.lit(None).cast("double").alias("rating")))
    classes = (merged.select("year", F.inline(ends)).filter("year is not null and school is not null").groupBy("year", "school")
               .agg(F.sum("came").alias("incoming"), F.sum(1 - c("came")).alias("outgoing"), F.avg("rating").alias("mean_rating")))
    sides = F.array(F.struct(c("offense").alias("school"), c("epa").alias("gained"), F.lit(None).cast("double").alias("allowed")),
                    F.struct(c("defense").alias("school"), F.lit(None).cast("double").alias("gained"), c("epa").alias("allowed")))
    teams = (scored.filter("is_pass = 1 or is_rush = 1").select("season", F.inline(sides)).groupBy("season", "school")
             .agg(F.avg("gained").alias("offense_epa"), F.avg("allowed").alias("defense_epa")))
    now = teams.withColumnRenamed("season", "year")
    before = teams.select((c("season") + 1).alias("year"), "school", c("offense_epa").alias("offense_epa_before"),
                          c("defense_epa").alias("defense_epa_before"))
    return classes.join(before, ["year", "school"], "left").join(now, ["year", "school"], "left").select(
        "year", "school", "incoming", "outgoing", "mean_rating", "offense_epa_before", "offense_epa",
        (c("offense_epa") - c("offense_epa_before")).alias("offense_change"), "defense_epa_before", "defense_epa",
        (c("defense_epa") - c("defense_epa_before")).alias("defense_change"))


# ---------------------------------------------------------------- SQL forms

def _production_sql(kind: str, share: str) -> str:
    team, player, test, amount = {
        "pass_yards": ("offense", "passer_player_id", "is_pass = 1", "yards_gained"),
        "rush_yards": ("offense", "rusher_player_id", "is_rush = 1", "yards_gained"),
        "rec_yards": ("offense", "receiver_player_id", "is_pass = 1", "yards_gained"),
        "tackles": ("defense", "tackler_id", "true", "1")}[kind]
    rows = f"FROM tackled_plays p WHERE p.season = t.season - 1 AND p.{team} = t.team_name AND {test} AND p.{player} IS NOT NULL"
    back = f"AND EXISTS (SELECT 1 FROM built_rosters r WHERE r.season = t.season AND r.team_id = t.team_id AND r.player_id = p.{player})"
    whole = f"(SELECT coalesce(sum({amount}), 0) {rows})"
    return (f"CAST({whole} AS BIGINT) AS {kind}, CASE WHEN {whole} > 0 THEN "
            f"(SELECT coalesce(sum({amount}), 0) {rows} {back}) / {whole} END AS {share}")


RETURNING_PRODUCTION_SQL = sql_with(chain(STANDARD_STEPS, ROSTER_STEPS, [("tackled_plays", """
SELECT s.*, a.tackler_id FROM standard_plays s JOIN attributed_plays a ON a.play_id = s.play_id
""")]), f"""
SELECT t.season, t.team_id, t.team_name, {', '.join(_production_sql(k, s) for k, s in PRODUCTION.items())}
FROM (SELECT DISTINCT season, team_id, team_name FROM built_rosters) t
WHERE EXISTS (SELECT 1 FROM standard_plays p WHERE p.season = t.season - 1 AND t.team_name IN (p.offense, p.defense))
""")

TRANSFER_CLASS_RESULTS_SQL = sql_with(chain(CORRECTED_SCORED_STEPS, MERGED_STEPS, [("team_epa", """
SELECT season, school, avg(epa) FILTER (WHERE side = 'o') AS o, avg(epa) FILTER (WHERE side = 'd') AS d
FROM (SELECT season, offense AS school, epa, 'o' AS side FROM corrected_scored_plays WHERE is_pass = 1 OR is_rush = 1
      UNION ALL SELECT season, defense, epa, 'd' FROM corrected_scored_plays WHERE is_pass = 1 OR is_rush = 1)
GROUP BY season, school
""")]), """
SELECT y.year, y.school,
       (SELECT count(*) FROM merged_transfers m WHERE m.year = y.year AND m.school_transferred_to = y.school) AS incoming,
       (SELECT count(*) FROM merged_transfers m WHERE m.year = y.year AND m.school_transferred_from = y.school) AS outgoing,
       (SELECT avg(transfer_rating_247) FROM merged_transfers m WHERE m.year = y.year AND m.school_transferred_to = y.school)
         AS mean_rating,
       b.o AS offense_epa_before, n.o AS offense_epa, n.o - b.o AS offense_change,
       b.d AS defense_epa_before, n.d AS defense_epa, n.d - b.d AS defense_change
FROM (SELECT year, school_transferred_to AS school FROM merged_transfers
      UNION SELECT year, school_transferred_from FROM merged_transfers) y
LEFT JOIN team_epa b ON b.season = y.year - 1 AND b.school = y.school
LEFT JOIN team_epa n ON n.season = y.year AND n.school = y.school
WHERE y.year IS NOT NULL AND y.school IS NOT NULL
""")
