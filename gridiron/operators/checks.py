"""Data-quality checks over the player tables.

Checks report and never block: a run writes its tables first and then
counts violations.  Each table's rules are evaluated in **one** aggregate
(``count_if`` per rule, where a comparison with null is never a violation),
then unpivoted to one ``(table, rule, violations)`` row per rule, so a rule
with no violation still reports 0.  Key uniqueness is a second, grouped
aggregate whose result is appended as one more row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import is_true
from gridiron.operators.players import KEY

Rule = Callable[[], Column]
CHECK_COLUMNS = ["table", "rule", "violations"]


def run_checks(df: DataFrame, table: str, rules: dict[str, Rule],
               key: list[str] | None = None) -> DataFrame:
    """Violations of each rule (a predicate that marks a bad row), one row per rule.

    One pass over ``df``.  With a ``key``, rows are first counted per key
    and the rule counts ride along in the same aggregate, so the uniqueness
    check and the rules share a single scan of the table (and of whatever
    plan built it).
    """
    per_row = [F.count_if(is_true(rule())).cast("long").alias(name)
               for name, rule in rules.items()]
    names = list(rules)
    if key:
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *per_row)
        counts = per_key.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n)
                               for n in names],
                             F.count_if(F.col("_rows") > 1).cast("long").alias("key_unique"))
        names.append("key_unique")
    else:
        counts = df.agg(*per_row)
    return counts.select(
        F.lit(table).alias("table"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations"))
                            for n in names])).alias("r")).select("table", "r.*")


def _c(name: str) -> Column:
    return F.col(name)


def consistent(total: str, rate: str, volume: str) -> Rule:
    """``total`` is not within 0.00005 * (volume + 1) of ``rate * volume``."""
    return lambda: F.abs(_c(total) - _c(rate) * _c(volume)) > F.lit(0.00005) * (_c(volume) + 1)


PASSING_RULES: dict[str, Rule] = {
    "completions_gt_attempts": lambda: _c("completions") > _c("pass_attempts"),
    "pressures_lt_sacks": lambda: _c("pressures_faced") < _c("sacks_taken"),
}
SPECIFIED_PASSING_RULES: dict[str, Rule] = {
    "pass_yards_min": lambda: _c("pass_yards") < -1000,
    "epa_total_consistent": consistent("epa_total_pass", "epa_per_dropback", "dropbacks"),
}
RUSHING_RULES: dict[str, Rule] = {
    "rush_yards_min": lambda: _c("rush_yards") < -1000,
    "epa_total_consistent": consistent("epa_total_rush", "epa_per_rush", "rush_att"),
}
RECEIVING_RULES: dict[str, Rule] = {
    "routes_lt_targets": lambda: _c("routes").isNotNull() & (_c("routes") < _c("targets")),
}
COVERAGE_RULES: dict[str, Rule] = {
    "receptions_gt_targets": lambda: _c("receptions_allowed") > _c("targets"),
}
TACKLING_RULES: dict[str, Rule] = {
    "tackles_sum": lambda: _c("solo_tackles") + _c("assists") < _c("total_tackles") - 2,
}


def check_passing(passing: DataFrame) -> DataFrame:
    return run_checks(passing, "passing", PASSING_RULES)


def check_specified(passing: DataFrame) -> DataFrame:
    return run_checks(passing, "passing", SPECIFIED_PASSING_RULES, KEY)


def check_rushing(rushing: DataFrame) -> DataFrame:
    return run_checks(rushing, "rushing", RUSHING_RULES, KEY)


def check_receiving(receiving: DataFrame) -> DataFrame:
    return run_checks(receiving, "receiving", RECEIVING_RULES)


def check_defense(defenders: DataFrame, in_coverage: Column, in_tackling: Column) -> DataFrame:
    """Coverage rules over defenders ``in_coverage``, tackling rules over those
    ``in_tackling``, as one report from one pass over the defender rows."""
    gated = {name: (lambda rule=rule: in_coverage & rule())
             for name, rule in COVERAGE_RULES.items()}
    gated.update({name: (lambda rule=rule: in_tackling & rule())
                  for name, rule in TACKLING_RULES.items()})
    return run_checks(defenders, "defense", gated)


# ---------------------------------------------------------------- SQL forms

def report_sql(table: str, source: str, rules: dict[str, str], key: bool = False) -> str:
    """SQL of a check report over ``source``: one row per rule, plus key_unique."""
    parts = [f"SELECT '{table}' AS \"table\", '{name}' AS rule, "
             f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM {source}"
             for name, pred in rules.items()]
    if key:
        parts.append(f"SELECT '{table}', 'key_unique', CAST(count(*) AS BIGINT) FROM "
                     f"(SELECT season, player_id FROM {source} GROUP BY 1, 2 HAVING count(*) > 1)")
    return " UNION ALL ".join(parts)


def _consistent_sql(total: str, rate: str, volume: str) -> str:
    return f"abs({total} - {rate} * {volume}) > 0.00005 * ({volume} + 1)"


PASSING_RULES_SQL = {"completions_gt_attempts": "completions > pass_attempts",
                     "pressures_lt_sacks": "pressures_faced < sacks_taken"}
SPECIFIED_RULES_SQL = {"pass_yards_min": "pass_yards < -1000",
                       "epa_total_consistent": _consistent_sql("epa_total_pass",
                                                               "epa_per_dropback", "dropbacks")}
RUSHING_RULES_SQL = {"rush_yards_min": "rush_yards < -1000",
                     "epa_total_consistent": _consistent_sql("epa_total_rush", "epa_per_rush",
                                                             "rush_att")}
RECEIVING_RULES_SQL = {"routes_lt_targets": "routes IS NOT NULL AND routes < targets"}
COVERAGE_RULES_SQL = {"receptions_gt_targets": "receptions_allowed > targets"}
TACKLING_RULES_SQL = {"tackles_sum": "solo_tackles + assists < total_tackles - 2"}
