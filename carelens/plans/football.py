"""Football match reporting: results, league rankings, running totals.

Teams are a small fixed dimension (joined twice, once per role).  Rankings
run on per-season aggregates, and whole-table averages are one-row
aggregates attached by broadcast instead of ``OVER ()`` windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import EXACT, count_where, exact_ratio
from carelens.sources.tables import Tables


def _scored(t: Tables) -> DataFrame:
    m = t.matches
    return m.filter(F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull()) \
            .withColumn("goals", F.col("home_team_goal") + F.col("away_team_goal"))


def match_results(t: Tables) -> DataFrame:
    m = t.matches
    home = t.teams.select(F.col("team_id").alias("home_team_id"),
                          F.col("team_long_name").alias("home_team"))
    away = t.teams.select(F.col("team_id").alias("away_team_id"),
                          F.col("team_long_name").alias("away_team"))
    hg, ag = F.col("home_team_goal"), F.col("away_team_goal")
    outcome = (F.when(hg.isNull() | ag.isNull(), F.lit(None).cast("string"))
               .when(hg > ag, "Home win").when(hg < ag, "Away win").otherwise("Tie"))
    return (m.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
             .select("match_id", "season", "match_date", "home_team", "away_team",
                     "home_team_goal", "away_team_goal", outcome.alias("outcome")))


def league_season_ranking(t: Tables) -> DataFrame:
    names = t.teams.groupBy("country_id").agg(F.min("country_name").alias("country_name"))
    g = _scored(t).groupBy("season", "country_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals").alias("_goals"))
    g = g.withColumn("avg_goals", exact_ratio("_goals", "matches", 2))
    w = Window.partitionBy("season").orderBy(F.col("avg_goals").desc())
    return (g.join(names, "country_id", "left")
             .select("season", "country_id", "country_name", "matches", "avg_goals",
                     F.rank().over(w).cast("int").alias("rank")))


def team_heavy_losses(t: Tables, team_id: int | None = None) -> DataFrame:
    if team_id is None:
        team = t.teams.agg(F.min("team_id").alias("_team"))
    else:
        team = t.spark.range(1).select(F.lit(team_id).cast("bigint").alias("_team"))
    m = _scored(t).crossJoin(F.broadcast(team))
    at_home = F.col("home_team_id") == F.col("_team")
    away = F.col("away_team_id") == F.col("_team")
    lost = m.filter((at_home & (F.col("home_team_goal") < F.col("away_team_goal")))
                    | (away & (F.col("away_team_goal") < F.col("home_team_goal"))))
    lost = lost.select(
        "match_id", "season", "match_date", "_team",
        F.when(at_home, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opponent_id"),
        F.when(at_home, F.col("home_team_goal")).otherwise(F.col("away_team_goal")).alias("goals_for"),
        F.when(at_home, F.col("away_team_goal")).otherwise(F.col("home_team_goal"))
         .alias("goals_against"))
    lost = lost.withColumn("margin", (F.col("goals_against") - F.col("goals_for")).cast("int"))
    # One team's losses only: the window is bounded by that team's fixture list.
    w = Window.partitionBy("_team").orderBy(F.col("margin").desc())
    return lost.select("match_id", "season", "match_date", "opponent_id", "goals_for",
                       "goals_against", "margin", F.rank().over(w).cast("int").alias("rank"))


def league_vs_overall_goals(t: Tables) -> DataFrame:
    s = _scored(t)
    overall = s.agg(F.sum("goals").alias("_all_goals"), F.count(F.lit(1)).alias("_all_n"))
    g = s.groupBy("country_id").agg(F.sum("goals").alias("_goals"), F.count(F.lit(1)).alias("_n"))
    g = g.crossJoin(F.broadcast(overall))
    league = F.col("_goals").cast(EXACT) / F.col("_n").cast(EXACT)
    whole = F.col("_all_goals").cast(EXACT) / F.col("_all_n").cast(EXACT)
    return g.select("country_id",
                    F.round(league, 2).cast("double").alias("league_avg"),
                    F.round(whole, 2).cast("double").alias("overall_avg"),
                    F.round(league - whole, 2).cast("double").alias("diff"))


def running_goal_totals(t: Tables) -> DataFrame:
    s = _scored(t)
    home = s.select(F.col("home_team_id").alias("team_id"), "match_id", "season", "match_date",
                    F.col("home_team_goal").alias("goals"))
    away = s.select(F.col("away_team_id").alias("team_id"), "match_id", "season", "match_date",
                    F.col("away_team_goal").alias("goals"))
    rows = home.unionByName(away)
    w = (Window.partitionBy("team_id", "season").orderBy("match_date", "match_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("team_id", "match_id", "season", "match_date", "goals",
                       F.sum("goals").over(w).cast("bigint").alias("running_goals"),
                       F.avg("goals").over(w).alias("running_avg"))


def season_month_max(t: Tables, month: int = 8) -> DataFrame:
    s = _scored(t)
    overall = s.agg(F.max("goals").alias("overall_max"))
    g = s.groupBy("season").agg(
        F.max("goals").alias("max_goals"),
        F.max(F.when(F.month("match_date") == F.lit(month), F.col("goals"))).alias("max_goals_in_month"))
    return g.crossJoin(F.broadcast(overall)).select(
        "season", F.col("max_goals").cast("int"), F.col("max_goals_in_month").cast("int"),
        F.col("overall_max").cast("int"))


def league_standings(t: Tables) -> DataFrame:
    """Final table of every league and season; teams equal in points, goal difference and goals share a rank."""
    sides = F.array(*[F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team_goal").alias("own"), F.col(f"{other}_team_goal").alias("other"))
                      for own, other in (("home", "away"), ("away", "home"))])
    own, other = F.col("own"), F.col("other")
    played = t.matches.filter("home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL").select("season", "country_id", F.inline(sides))
    g = played.groupBy("season", "country_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"), count_where(own > other).alias("won"), count_where(own == other).alias("drawn"),
        count_where(own < other).alias("lost"), F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"))
    g = g.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    best = Window.partitionBy("season", "country_id").orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    names = t.teams.select("team_id", F.col("team_long_name").alias("team_name"))
    return g.withColumn("rank", F.rank().over(best)).join(names, "team_id", "left").select(
        "season", "country_id", "team_id", "team_name", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "rank")
