"""Team, drive and game-log jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators import gamelogs, movement, ratings, scores, seasons, similarity, standard, teams
from gridiron.operators.attribution import attribute_plays
from gridiron.operators.ingest import ingest_plays
from gridiron.plans.inputs import PlayData
from gridiron.plans.transfer_jobs import merge_snapshots


def team_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The team-season table: passing, rushing and EPA totals and rates per offense."""
    return teams.team_seasons(PlayData(spark, root).charted)


def defense_team_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Per defense and season: plays faced, yards and EPA allowed, sacks and interceptions."""
    return teams.defense_team_seasons(PlayData(spark, root).charted)


def drive_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per drive with its team, start, length, result, points and EPA."""
    return teams.drive_outcomes(PlayData(spark, root, rules="corrected").scored)


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per player and game: passing, rushing and receiving lines and EPA."""
    return gamelogs.player_game_log(PlayData(spark, root).scored)


def conference_seasons(spark: SparkSession, root: str) -> DataFrame:
    """What each conference's offenses did and its defenses allowed, per season."""
    return teams.conference_seasons(PlayData(spark, root).charted)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Offense and defense ratings by EPA per play, adjusted for the opponents faced."""
    return ratings.team_ratings(PlayData(spark, root, rules="corrected").scored)


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    """The offense's chance to win at every play."""
    return ratings.win_probability(PlayData(spark, root).plays)


def game_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Each game's expected margin and home win chance from the weeks before it."""
    return ratings.game_forecasts(PlayData(spark, root).plays)


def returning_production(spark: SparkSession, root: str) -> DataFrame:
    """How much of last season's production is still on each team's roster."""
    data = PlayData(spark, root)
    return movement.returning_production(data.standard, data.rosters)


def transfer_class_results(spark: SparkSession, root: str) -> DataFrame:
    """Each school's transfers of a year beside the change in its offense and defense."""
    return movement.transfer_class_results(merge_snapshots(spark, root), PlayData(spark, root, rules="corrected").scored)


def corrected_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Passing, rushing and receiving seasons under the corrected rules."""
    return seasons.corrected_player_seasons(PlayData(spark, root, rules="corrected").charted)


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten most similar seasons of other players for every passing, rushing and receiving season."""
    return similarity.similar_players(corrected_player_seasons(spark, root))


def restated_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """What late corrections of plays changed in the seasons of the players involved."""
    data = PlayData(spark, root)
    raw = data.table("plays")
    first = standard.with_epa(standard.standardize_plays(attribute_plays(ingest_plays(raw, first=True), data.stat_lines())))
    landed = raw.filter("week between 1 and 14").groupBy(F.col("id").alias("play_id")).agg(
        (F.min("landed_at") < F.max("landed_at")).alias("again")).filter("again")
    return seasons.restated_player_seasons(first, data.scored, landed)


def next_score_points(spark: SparkSession, root: str) -> DataFrame:
    """The next score of the half after every play, seen from its offense."""
    return scores.next_scores(PlayData(spark, root, rules="corrected").standard).select(
        "play_id", "game_id", "season", "scoring_play_id", "next_points", "plays_until")


def expected_points_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Expected points of the stock and the fitted model against the scores that followed."""
    return scores.expected_points_calibration(PlayData(spark, root, rules="corrected").scored)


def fourth_down_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The worth of each choice on every fourth down."""
    return scores.fourth_down_decisions(PlayData(spark, root, rules="corrected").standard)
