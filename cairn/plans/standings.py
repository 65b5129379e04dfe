"""League tables of cricket seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.numeric import ratio_half_up
from cairn.plans.cricket import distinct_deliveries, short_reads
from cairn.sources.tables import read_table

#: Balls of a full innings, which count for a team that is all out.
FULL_INNINGS = 120


def innings_scores(deliveries: DataFrame) -> DataFrame:
    """Runs and balls of each team in each match; a team that lost ten wickets is charged with a full innings."""
    rows = distinct_deliveries(deliveries, [
        "battingteam", "total_run", F.coalesce(~F.col("extra_type").isin("wides", "noballs"), F.lit(True)).alias("bowled"),
        ((F.col("iswicketdelivery") == 1) & ~F.col("kind").eqNullSafe("retired hurt")).alias("wicket"),
    ])
    scores = rows.groupBy("id", F.col("battingteam").alias("team")).agg(
        F.sum("total_run").alias("runs"),
        F.count_if("bowled").alias("bowled"),
        F.count_if("wicket").alias("wickets"),
    )
    return scores.select("id", "team", "runs", F.when(F.col("wickets") >= 10, FULL_INNINGS).otherwise(F.col("bowled")).alias("balls"))


def season_table(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per season and team: results, points, net run rate and position; only numbered matches count."""
    league = matches.filter(F.col("matchnumber").rlike("^[0-9]+$")).select("id", "season", "team1", "team2", "winningteam").distinct()
    both = F.inline(F.array(F.struct(F.col("team1").alias("team"), F.col("team2").alias("other")), F.struct(F.col("team2").alias("team"), F.col("team1").alias("other"))))
    played = league.select("id", "season", "winningteam", both)
    scores = innings_scores(deliveries)
    other = scores.select("id", F.col("team").alias("other"), F.col("runs").alias("conceded"), F.col("balls").alias("bowled"))
    rows = played.join(scores, ["id", "team"], "left").join(other, ["id", "other"], "left")
    decided = F.col("winningteam").isNotNull()

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(decided, F.col(column))), F.lit(0)).alias(column)

    table = rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("winningteam") == F.col("team")).alias("won"), F.count_if(~decided).alias("no_result"),
        *map(total, ("runs", "balls", "conceded", "bowled")),
    )
    # The difference of both rates as one fraction, so that it is rounded exactly.
    difference = F.col("runs") * F.col("bowled") - F.col("conceded") * F.col("balls")
    table = table.withColumns({
        "lost": F.col("played") - F.col("won") - F.col("no_result"), "points": 2 * F.col("won") + F.col("no_result"),
        "nrr": ratio_half_up(difference, F.col("balls") * F.col("bowled"), 6, 3).cast("decimal(10,3)"),
    })
    # A season has few teams.
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("nrr"), "team")
    return table.select("season", F.row_number().over(order).alias("pos"), "team", "played", "won", "lost", "no_result", "points", "nrr")


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table of every season."""
    with short_reads(spark):
        return season_table(read_table(spark, tables_dir, "matches"), read_table(spark, tables_dir, "deliveries")).checkpoint()


SEASON_STANDINGS_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches WHERE regexp_full_match(matchnumber, '[0-9]+')),
i AS (
  SELECT id, battingteam, sum(total_run) AS runs,
         CASE WHEN count(*) FILTER (iswicketdelivery = 1 AND kind <> 'retired hurt') >= 10 THEN 120
              ELSE count(*) FILTER (coalesce(extra_type, 'NA') NOT IN ('wides', 'noballs')) END AS balls
  FROM (SELECT DISTINCT * FROM deliveries) GROUP BY ALL
),
t AS (SELECT *, team1 AS team, team2 AS other FROM m UNION ALL SELECT *, team2, team1 FROM m),
s AS (
  SELECT season, team, count(*) AS played, count(*) FILTER (winningteam = team) AS won, count(*) FILTER (winningteam IS NULL) AS no_result,
         sum(own.runs) FILTER (winningteam IS NOT NULL) AS r, sum(own.balls) FILTER (winningteam IS NOT NULL) AS b,
         sum(opp.runs) FILTER (winningteam IS NOT NULL) AS rc, sum(opp.balls) FILTER (winningteam IS NOT NULL) AS bc
  FROM t LEFT JOIN i AS own ON own.id = t.id AND own.battingteam = team LEFT JOIN i AS opp ON opp.id = t.id AND opp.battingteam = other
  GROUP BY season, team
),
n AS (SELECT *, 6000 * (r * bc - rc * b) AS num, b * bc AS den FROM s),
p AS (
  SELECT season, team, played, won, played - won - no_result AS lost, no_result, 2 * won + no_result AS points,
         CASE WHEN den > 0 THEN CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) / 1000.0 AS DECIMAL(10,3)) END AS nrr
  FROM n
)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY points DESC, nrr DESC NULLS LAST, team) AS pos,
       team, played, won, lost, no_result, points, nrr
FROM p
"""
