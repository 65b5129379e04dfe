"""Season leaderboards from ball-by-ball cricket facts.

Every report joins deliveries to matches on the match id, aggregates per
innings (batter or bowler and match), ranks, and is written as CSV with one
folder per season.

Shuffle plan: repeated deliveries are dropped in each task before the
first shuffle, so copies of one row never gather in one task. The
per-innings window and aggregates then group on keys that contain the
match id, with partial aggregates combined before their shuffle; a batter
who faces a large share of all balls is spread over all his matches,
never into one task. Only the small per-innings table is shuffled again,
by range, for ranking.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import DAY_MONTH_YEAR, format_date, parse_date
from cairn.functions.numeric import ratio_half_up
from cairn.operators.windows import first_crossing, numbered, running_sum, top_k
from cairn.session import session_conf, work_path
from cairn.sources.files import csv_scan, csv_sink_partitioned
from cairn.sources.tables import read_table

#: Extra types that are not balls faced by the batter.
NOT_FACED = ["wides"]
#: Extra types not charged to the bowler.
NOT_BOWLED = ["byes", "legbyes", "penalty"]
#: Extra types counted as balls faced in the season batting table.
FACED_IN_SEASON_TABLE = ["noballs", "NA", "byes", "legbyes", "penalty"]
#: Dismissal kinds credited to the bowler.
BOWLER_WICKETS = ["caught", "caught and bowled", "stumped", "bowled", "lbw"]
#: Layout of the match date in reports, e.g. ``05-Apr-16``.
REPORT_DATE = "dd-MMM-yy"

_KEY = ["id", "innings", "overs", "ballnumber"]
#: Most bytes of deliveries that a task reads at once. They are stored in few bytes each, but held whole while copies are dropped.
READ_BYTES = 12 << 20


def short_reads(spark: SparkSession) -> AbstractContextManager:
    """Let each task of the jobs run in this block read few deliveries, however large the table is."""
    now = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return session_conf(spark, {"spark.sql.files.maxPartitionBytes": str(min(now, READ_BYTES))})


def distinct_deliveries(deliveries: DataFrame, columns: list[str | Column], predicate: Column | None = None,
                        player: str | None = None) -> DataFrame:
    """Deliveries with repeated rows counted once.

    Rows equal in match, innings, over and ball number are copies of one
    delivery, so projecting to the needed columns (always keeping those four)
    before ``distinct`` is exact and lets the scan read only those columns.
    Copies are dropped in each task before the shuffle, so however many
    copies of one row arrive, they never gather in one task. Each task holds
    its rows while it looks for copies, so ask for short columns, such as
    whether a wicket counts instead of the names of its kind and player, and
    run the job within :func:`short_reads`.

    With the column of a ``player``, the result has one row per match and
    player, with that player's different deliveries in the array ``balls``.
    They are shuffled once, under one copy of the name, and what is worked out
    from them needs no other shuffle. An array is never longer than what one
    player bowls or faces in a match.
    """
    rows = deliveries if predicate is None else deliveries.filter(predicate)
    if player is None:
        return rows.select(*_KEY, *columns).distinct()
    rows = rows.select(*_KEY, player, *columns)
    match = _KEY[0]
    ball = [c for c in rows.columns if c not in (match, player)]
    return rows.groupBy(match, player).agg(F.collect_set(F.struct(*ball)).alias("balls"))


def distinct_matches(matches: DataFrame) -> DataFrame:
    """The match columns the reports need, one row per match (copies dropped in each task first)."""
    return matches.select("id", "date", "season", "team1", "team2", "venue").distinct()


def with_match_details(per_match: DataFrame, matches: DataFrame, team_col: str, batting: bool) -> DataFrame:
    """Join per-match aggregates to their match; add Against, venue, MatchDate and season.

    For a batter the opponent is the other team of the match; for a bowler it
    is the batting team itself.
    """
    m = distinct_matches(matches)
    joined = per_match.join(m, "id", "inner")
    if batting:
        against = F.when(F.col(team_col) == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    else:
        against = F.col(team_col)
    return joined.withColumn("Against", against).withColumn(
        "MatchDate", format_date(parse_date("date", DAY_MONTH_YEAR), REPORT_DATE)
    )


def batting_innings(deliveries: DataFrame) -> DataFrame:
    """One row per (match, batter) with Runs, BF (balls faced), 4s and 6s and the batting team."""
    rows = distinct_deliveries(
        deliveries,
        ["batter", "batsman_run", "battingteam"],
        F.col("extra_type").isNotNull() & ~F.col("extra_type").isin(NOT_FACED),
    )
    return rows.groupBy("id", "batter").agg(
        F.sum("batsman_run").cast("bigint").alias("Runs"),
        F.count(F.lit(1)).alias("BF"),
        F.count_if(F.col("batsman_run") == 4).alias("4s"),
        F.count_if(F.col("batsman_run") == 6).alias("6s"),
        F.min("battingteam").alias("battingteam"),
    )


def milestone_innings(deliveries: DataFrame, threshold: int) -> DataFrame:
    """Innings in which the batter's runs reached ``threshold``.

    BF is the number of balls faced up to and including the ball on which the
    running total first reached the threshold; Runs, 4s and 6s cover the
    whole innings. Only innings with enough runs are put in order ball by ball.
    """
    innings = distinct_deliveries(
        deliveries,
        ["batsman_run", "battingteam"],
        F.col("extra_type").isNotNull() & ~F.col("extra_type").isin(NOT_FACED),
        "batter",
    )
    # No running total is higher than the sum of the runs above zero.
    most = F.aggregate("balls.batsman_run", F.lit(0).cast("bigint"), lambda total, runs: total + F.greatest(runs, F.lit(0)))
    rows = innings.filter(most >= threshold).select("id", "batter", F.inline("balls"))
    seq = running_sum(rows, ["id", "batter"], [F.col("innings"), F.col("overs"), F.col("ballnumber")],
                      "batsman_run", seq="_n", total="_run")
    agg = seq.groupBy("id", "batter").agg(
        first_crossing("_run", "_n", threshold).cast("bigint").alias("BF"),
        F.sum("batsman_run").cast("bigint").alias("Runs"),
        F.count_if(F.col("batsman_run") == 4).alias("4s"),
        F.count_if(F.col("batsman_run") == 6).alias("6s"),
        F.min("battingteam").alias("battingteam"),
    )
    return agg.filter(F.col("BF").isNotNull())


def _positions(df: DataFrame, order: list, partition_by: tuple | list = ()) -> DataFrame:
    """Add the report column ``POS``, an int as the reports declare it."""
    return numbered(df, order, partition_by).withColumn("POS", F.col("POS").cast("int"))


def fastest_milestones(deliveries: DataFrame, matches: DataFrame, threshold: int) -> DataFrame:
    """Per season, innings reaching ``threshold`` ranked by fewest balls, then most runs."""
    inn = with_match_details(milestone_innings(deliveries, threshold), matches, "battingteam", batting=True)
    ranked = _positions(
        inn.withColumnRenamed("batter", "Player"),
        [F.col("BF").asc(), F.col("Runs").desc(), F.col("id").asc(), F.col("Player").asc()],
        partition_by=["season"],
    )
    return ranked.select("POS", "Player", "Runs", "BF", "4s", "6s", "Against", "venue", "MatchDate", "season")


def innings_table(deliveries: DataFrame, matches: DataFrame, by_fours: bool) -> DataFrame:
    """Every batting innings per season with SR, ranked by fours or by runs."""
    inn = with_match_details(batting_innings(deliveries), matches, "battingteam", batting=True)
    inn = inn.withColumnRenamed("batter", "Player").withColumn(
        "SR", ratio_half_up("Runs", "BF", factor=100).cast("decimal(10,2)")
    )
    lead = F.col("4s").desc() if by_fours else F.col("Runs").desc()
    ranked = _positions(inn, [lead, F.col("id").asc(), F.col("Player").asc()], partition_by=["season"])
    return ranked.select("POS", "Player", "Runs", "BF", "SR", "4s", "6s", "Against", "venue", "MatchDate", "season")


def season_batting_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Season batting aggregates per player with one ranking over all seasons by runs."""
    rows = distinct_deliveries(deliveries, ["batter", "batsman_run", "extra_type", "player_out"])
    per_match = rows.groupBy("id", "batter").agg(
        F.size(F.collect_set("innings")).cast("bigint").alias("inns"),
        F.count_if(F.col("player_out") == F.col("batter")).alias("outs"),
        F.sum("batsman_run").cast("bigint").alias("runs"),
        F.count_if(F.col("extra_type").isin(FACED_IN_SEASON_TABLE)).alias("bf"),
        F.count_if(F.col("batsman_run") == 4).alias("fours"),
        F.count_if(F.col("batsman_run") == 6).alias("sixes"),
    )
    seasons = distinct_matches(matches).select("id", "season")
    season = (
        per_match.join(seasons, "id")
        .groupBy("season", "batter")
        .agg(
            F.count(F.lit(1)).alias("Mat"),
            F.sum("inns").alias("Inns"),
            F.sum(F.col("inns") - F.col("outs")).alias("NO"),
            F.sum("runs").alias("Runs"),
            F.max("runs").alias("HS"),
            F.sum("bf").alias("BF"),
            F.sum(F.floor(F.col("runs") / 100)).cast("bigint").alias("100"),
            F.sum(F.floor(F.col("runs") / 50)).cast("bigint").alias("50"),
            F.sum("fours").alias("4s"),
            F.sum("sixes").alias("6s"),
        )
        .withColumnRenamed("batter", "Player")
        .withColumn("AVG", ratio_half_up("Runs", F.col("Inns") - F.col("NO")).cast("double"))
        .withColumn("SR", ratio_half_up("Runs", "BF", factor=100).cast("decimal(10,2)"))
    )
    ranked = _positions(season, [F.col("Runs").desc(), F.col("season").asc(), F.col("Player").asc()])
    return ranked.select("POS", "Player", "Mat", "Inns", "NO", "Runs", "HS", "AVG", "BF", "SR", "100", "50",
                         "4s", "6s", "season")


def _distinct_in(values: str) -> Column:
    """Number of different values of an array, nulls left out."""
    return F.size(F.array_distinct(F.array_compact(values))).cast("bigint")


def _count_in(flags: str) -> Column:
    """Number of true flags of an array."""
    return F.size(F.filter(flags, lambda flag: flag)).cast("bigint")


def _sum_in(values: str) -> Column:
    """Sum of an array, nulls left out; NULL if nothing is left."""
    return F.aggregate(values, F.lit(None).cast("bigint"), lambda total, value: F.coalesce(total + value, total, value))


def bowling_spells(deliveries: DataFrame) -> DataFrame:
    """One row per (match, bowler) over bowling rows (byes, leg byes and penalties excluded)."""
    spells = distinct_deliveries(
        deliveries,
        ["total_run", "iswicketdelivery", "battingteam", F.col("kind").isin(BOWLER_WICKETS).alias("credited"),
         (F.col("player_out") != "NA").alias("out")],
        F.col("extra_type").isNotNull() & ~F.col("extra_type").isin(NOT_BOWLED),
        "bowler",
    )
    return spells.select(
        "id", "bowler",
        _distinct_in("balls.innings").alias("inns"),
        _count_in("balls.credited").alias("wk"),
        _count_in("balls.out").alias("outs"),
        _sum_in("balls.total_run").alias("runs"),
        _distinct_in("balls.overs").alias("ov"),
        _sum_in("balls.iswicketdelivery").alias("dels"),
        F.array_min("balls.battingteam").alias("battingteam"),
    )


def season_bowling_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Season bowling aggregates per bowler with one ranking over all seasons by wickets."""
    seasons = distinct_matches(matches).select("id", "season")
    season = (
        bowling_spells(deliveries)
        .join(seasons, "id")
        .groupBy("season", "bowler")
        .agg(
            F.count(F.lit(1)).alias("Mat"),
            F.sum("inns").alias("Inns"),
            F.sum("wk").alias("Wkts"),
            F.sum("runs").alias("Runs"),
            F.sum("ov").alias("Ov"),
            F.count_if(F.col("dels") == 4).alias("4W"),
            F.count_if(F.col("dels") > 4).alias("5W"),
        )
        .withColumn("Econ", ratio_half_up("Runs", "Ov").cast("double"))
    )
    ranked = _positions(season, [F.col("Wkts").desc(), F.col("season").asc(), F.col("bowler").asc()])
    return ranked.select("POS", "bowler", "Mat", "Inns", "Wkts", "Runs", "Ov", "Econ", "4W", "5W", "season")


def runs_conceded_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every bowling spell per season ranked by runs conceded."""
    spells = bowling_spells(deliveries).select(
        "id", "bowler", F.col("ov").alias("Ov"), F.col("runs").alias("Runs"), F.col("outs").alias("Wkts"),
        "battingteam",
    )
    spells = spells.withColumn(
        "SR", F.when(F.col("Wkts") == 0, F.lit(0.0)).otherwise(F.col("Ov") * 6 / F.col("Wkts"))
    )
    inn = with_match_details(spells, matches, "battingteam", batting=False).withColumnRenamed("bowler", "Player")
    ranked = _positions(inn, [F.col("Runs").desc(), F.col("id").asc(), F.col("Player").asc()], partition_by=["season"])
    return ranked.select("POS", "Player", "Ov", "Runs", "Wkts", "SR", "Against", "venue", "MatchDate", "season")


def venue_leaders(deliveries: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """Per venue, the ``k`` batters with the most runs over all seasons, with innings, balls and strike rate.

    Per-innings rows are aggregated per (venue, batter) and ranked with a
    row-number filter, so each task keeps only ``k`` batters per venue
    before the final shuffle.
    """
    venues = distinct_matches(matches).select("id", "venue")
    per = (
        batting_innings(deliveries).join(venues, "id")
        .groupBy("venue", F.col("batter").alias("Player"))
        .agg(F.count(F.lit(1)).alias("Inns"), F.sum("Runs").alias("Runs"), F.sum("BF").alias("BF"),
             F.max("Runs").alias("HS"))
        .withColumn("SR", ratio_half_up("Runs", "BF", factor=100).cast("decimal(10,2)"))
    )
    top = top_k(per, ["venue"], [F.col("Runs").desc(), F.col("Player").asc()], k, name="POS")
    return top.select("venue", F.col("POS").cast("int"), "Player", "Inns", "Runs", "BF", "HS", "SR")


def partnerships(deliveries: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the ``k`` highest partnerships: the runs a pair of batters added together in one innings.

    A partnership counts every run scored while the pair was at the crease,
    extras included; Balls counts the deliveries faced (not wides). The pair
    is named in name order, so the striker and non-striker roles merge.
    Each task gathers the different balls of every (match, innings, pair), which
    drops copies and names the pair once for all its balls, so only short rows
    are shuffled, and only once. Pairs are then ranked per season with a
    row-number filter that keeps ``k`` rows per task before the final shuffle.
    """
    faced = F.col("extra_type").isNotNull() & ~F.col("extra_type").isin(NOT_FACED)
    pair = ["id", "innings", "Batter1", "Batter2"]
    rows = deliveries.filter(F.col("batter").isNotNull() & F.col("non_striker").isNotNull()).select(
        "id", "innings", F.least("batter", "non_striker").alias("Batter1"), F.greatest("batter", "non_striker").alias("Batter2"),
        F.struct("overs", "ballnumber", "total_run", "battingteam", faced.alias("faced"), (F.col("batter") < F.col("non_striker")).alias("first")).alias("ball"),
    )
    balls = rows.groupBy(*pair).agg(F.collect_set("ball").alias("balls")).select(*pair, F.inline("balls"))
    per = balls.groupBy(*pair).agg(
        F.sum("total_run").alias("Runs"), F.count_if("faced").alias("Balls"), F.min("battingteam").alias("Team")
    )
    joined = with_match_details(per, matches, "Team", batting=True)
    order = [F.col("Runs").desc(), F.col("Balls").asc(), F.col("id").asc(), F.col("innings").asc(),
             F.col("Batter1").asc(), F.col("Batter2").asc()]
    top = top_k(joined, ["season"], order, k, name="POS")
    return top.select("season", F.col("POS").cast("int"), "Batter1", "Batter2", "Runs", "Balls", "Team", "Against",
                      "venue", "MatchDate")


def season_reach(deliveries: DataFrame, matches: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct batters, bowlers and matches per season (HyperLogLog++), exact delivery count."""
    seasons = distinct_matches(matches).select("id", "season")
    d = deliveries.select("id", "batter", "bowler")
    return (
        d.join(seasons, "id")
        .groupBy("season")
        .agg(
            F.approx_count_distinct("batter", relative_error).cast("double").alias("batters"),
            F.approx_count_distinct("bowler", relative_error).cast("double").alias("bowlers"),
            F.approx_count_distinct("id", relative_error).cast("double").alias("matches"),
            F.count(F.lit(1)).alias("n_deliveries"),
        )
    )


# --- jobs: read the tables, build the report, write it per season, return what was written ---

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "matches")


def publish_report(spark: SparkSession, report: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``report`` as CSV, one folder per season, and return it read back from there."""
    path = out or work_path(spark, name)
    csv_sink_partitioned(report, path, ["season"], ["POS"])
    back = csv_scan(spark, path, report.schema)
    return back.select(*report.columns)


def fastest_centuries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per season, innings reaching 100 runs ranked by fewest balls; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, fastest_milestones(d, m, 100), "fastest_centuries", out)


def fastest_fifties(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per season, innings reaching 50 runs ranked by fewest balls; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, fastest_milestones(d, m, 50), "fastest_fifties", out)


def most_fours_innings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per season, every batting innings ranked by fours; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, innings_table(d, m, by_fours=True), "most_fours_innings", out)


def highest_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per season, every batting innings ranked by runs; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, innings_table(d, m, by_fours=False), "highest_scores", out)


def season_batting(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Season batting table with one ranking by runs over all seasons; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, season_batting_table(d, m), "season_batting", out)


def season_bowling(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Season bowling table with one ranking by wickets over all seasons; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, season_bowling_table(d, m), "season_bowling", out)


def most_runs_conceded(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per season, every bowling spell ranked by runs conceded; CSV per season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return publish_report(spark, runs_conceded_table(d, m), "most_runs_conceded", out)


def venue_batting_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten leading run scorers at each venue over all seasons."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return venue_leaders(d, m, k).checkpoint()


def partnership_records(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten highest partnerships of each season."""
    d, m = _inputs(spark, tables_dir)
    with short_reads(spark):
        return partnerships(d, m, k).checkpoint()


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct batters, bowlers and matches per season over all deliveries."""
    d, m = _inputs(spark, tables_dir)
    return season_reach(d, m)


# --- The same reports stated in SQL (DuckDB dialect, tables as views), used to test the jobs. ---

_JOINED_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
m AS (SELECT DISTINCT id, date, season, team1, team2, venue FROM matches),
md AS (SELECT *, strftime(try_strptime(date, '%d-%m-%Y'), '%d-%b-%y') AS MatchDate FROM m)
"""


def _milestone_sql(threshold: int) -> str:
    return _JOINED_SQL + f"""
, bat AS (SELECT * FROM d WHERE extra_type IS NOT NULL AND extra_type <> 'wides'),
seq AS (
  SELECT *, row_number() OVER w AS n,
         sum(batsman_run) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM bat WINDOW w AS (PARTITION BY id, batter ORDER BY innings, overs, ballnumber)),
inn AS (
  SELECT id, batter AS Player, min(CASE WHEN running >= {threshold} THEN n END) AS BF,
         sum(batsman_run) AS Runs, count(*) FILTER (WHERE batsman_run = 4) AS f4,
         count(*) FILTER (WHERE batsman_run = 6) AS f6, min(battingteam) AS bt
  FROM seq GROUP BY id, batter)
SELECT CAST(row_number() OVER (PARTITION BY season ORDER BY BF, Runs DESC, inn.id, Player) AS INTEGER) AS POS,
       Player, CAST(Runs AS BIGINT) AS Runs, CAST(BF AS BIGINT) AS BF, CAST(f4 AS BIGINT) AS "4s",
       CAST(f6 AS BIGINT) AS "6s", CASE WHEN bt = team1 THEN team2 ELSE team1 END AS Against, venue,
       MatchDate, season
FROM inn JOIN md ON inn.id = md.id WHERE BF IS NOT NULL
"""


FASTEST_CENTURIES_SQL = _milestone_sql(100)
FASTEST_FIFTIES_SQL = _milestone_sql(50)


def _innings_sql(lead: str) -> str:
    return _JOINED_SQL + f"""
, inn AS (
  SELECT id, batter AS Player, sum(batsman_run) AS Runs, count(*) AS BF,
         count(*) FILTER (WHERE batsman_run = 4) AS f4, count(*) FILTER (WHERE batsman_run = 6) AS f6,
         min(battingteam) AS bt
  FROM d WHERE extra_type IS NOT NULL AND extra_type <> 'wides' GROUP BY id, batter)
SELECT CAST(row_number() OVER (PARTITION BY season ORDER BY {lead} DESC, inn.id, Player) AS INTEGER) AS POS,
       Player, CAST(Runs AS BIGINT) AS Runs, CAST(BF AS BIGINT) AS BF,
       CAST(CAST((20000 * Runs + BF) // (2 * BF) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS SR,
       CAST(f4 AS BIGINT) AS "4s", CAST(f6 AS BIGINT) AS "6s",
       CASE WHEN bt = team1 THEN team2 ELSE team1 END AS Against, venue, MatchDate, season
FROM inn JOIN md ON inn.id = md.id
"""


MOST_FOURS_INNINGS_SQL = _innings_sql("f4")
HIGHEST_SCORES_SQL = _innings_sql("Runs")

SEASON_BATTING_SQL = _JOINED_SQL + """
, pm AS (
  SELECT id, batter, count(DISTINCT innings) AS inns, count(*) FILTER (WHERE player_out = batter) AS outs,
         sum(batsman_run) AS runs,
         count(*) FILTER (WHERE extra_type IN ('noballs', 'NA', 'byes', 'legbyes', 'penalty')) AS bf,
         count(*) FILTER (WHERE batsman_run = 4) AS f4, count(*) FILTER (WHERE batsman_run = 6) AS f6
  FROM d GROUP BY id, batter),
s AS (
  SELECT season, batter AS Player, count(*) AS Mat, sum(inns) AS Inns, sum(inns - outs) AS NO,
         sum(runs) AS Runs, max(runs) AS HS, sum(bf) AS BF, sum(floor(runs / 100)) AS c100,
         sum(floor(runs / 50)) AS c50, sum(f4) AS f4, sum(f6) AS f6
  FROM pm JOIN m ON pm.id = m.id GROUP BY season, batter)
SELECT CAST(row_number() OVER (ORDER BY Runs DESC, season, Player) AS INTEGER) AS POS, Player,
       CAST(Mat AS BIGINT) AS Mat, CAST(Inns AS BIGINT) AS Inns, CAST(NO AS BIGINT) AS NO,
       CAST(Runs AS BIGINT) AS Runs, CAST(HS AS BIGINT) AS HS,
       CASE WHEN Inns - NO <> 0 THEN CAST((200 * Runs + (Inns - NO)) // (2 * (Inns - NO)) AS DOUBLE) / 100 END AS AVG,
       CAST(BF AS BIGINT) AS BF,
       CASE WHEN BF <> 0 THEN CAST(CAST((20000 * Runs + BF) // (2 * BF) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) END AS SR,
       CAST(c100 AS BIGINT) AS "100", CAST(c50 AS BIGINT) AS "50", CAST(f4 AS BIGINT) AS "4s",
       CAST(f6 AS BIGINT) AS "6s", season
FROM s
"""

_SPELLS_SQL = """
, sp AS (
  SELECT id, bowler, count(DISTINCT innings) AS inns,
         count(*) FILTER (WHERE kind IN ('caught', 'caught and bowled', 'stumped', 'bowled', 'lbw')) AS wk,
         count(*) FILTER (WHERE player_out <> 'NA') AS outs, sum(total_run) AS runs,
         count(DISTINCT overs) AS ov, sum(iswicketdelivery) AS dels, min(battingteam) AS bt
  FROM d WHERE extra_type IS NOT NULL AND extra_type NOT IN ('byes', 'legbyes', 'penalty')
  GROUP BY id, bowler)
"""

SEASON_BOWLING_SQL = _JOINED_SQL + _SPELLS_SQL + """
, s AS (
  SELECT season, bowler, count(*) AS Mat, sum(inns) AS Inns, sum(wk) AS Wkts, sum(runs) AS Runs, sum(ov) AS Ov,
         count(*) FILTER (WHERE dels = 4) AS w4, count(*) FILTER (WHERE dels > 4) AS w5
  FROM sp JOIN m ON sp.id = m.id GROUP BY season, bowler)
SELECT CAST(row_number() OVER (ORDER BY Wkts DESC, season, bowler) AS INTEGER) AS POS, bowler,
       CAST(Mat AS BIGINT) AS Mat, CAST(Inns AS BIGINT) AS Inns, CAST(Wkts AS BIGINT) AS Wkts,
       CAST(Runs AS BIGINT) AS Runs, CAST(Ov AS BIGINT) AS Ov,
       CASE WHEN Ov <> 0 THEN CAST((200 * Runs + Ov) // (2 * Ov) AS DOUBLE) / 100 END AS Econ,
       CAST(w4 AS BIGINT) AS "4W", CAST(w5 AS BIGINT) AS "5W", season
FROM s
"""

MOST_RUNS_CONCEDED_SQL = _JOINED_SQL + _SPELLS_SQL + """
SELECT CAST(row_number() OVER (PARTITION BY season ORDER BY runs DESC, sp.id, bowler) AS INTEGER) AS POS,
       bowler AS Player, CAST(ov AS BIGINT) AS Ov, CAST(runs AS BIGINT) AS Runs, CAST(outs AS BIGINT) AS Wkts,
       CASE WHEN outs = 0 THEN 0.0 ELSE ov * 6.0 / outs END AS SR, bt AS Against, venue, MatchDate, season
FROM sp JOIN md ON sp.id = md.id
"""

VENUE_BATTING_LEADERS_SQL = _JOINED_SQL + """
, inn AS (
  SELECT id, batter, sum(batsman_run) AS runs, count(*) AS bf
  FROM d WHERE extra_type IS NOT NULL AND extra_type <> 'wides' GROUP BY id, batter),
v AS (
  SELECT venue, batter AS Player, count(*) AS Inns, sum(runs) AS Runs, sum(bf) AS BF, max(runs) AS HS
  FROM inn JOIN m ON inn.id = m.id GROUP BY venue, batter),
r AS (SELECT *, row_number() OVER (PARTITION BY venue ORDER BY Runs DESC, Player) AS POS FROM v)
SELECT venue, CAST(POS AS INTEGER) AS POS, Player, CAST(Inns AS BIGINT) AS Inns, CAST(Runs AS BIGINT) AS Runs,
       CAST(BF AS BIGINT) AS BF, CAST(HS AS BIGINT) AS HS,
       CAST(CAST((20000 * Runs + BF) // (2 * BF) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS SR
FROM r WHERE POS <= 10
"""

PARTNERSHIP_RECORDS_SQL = _JOINED_SQL + """
, p AS (
  SELECT id, innings, least(batter, non_striker) AS Batter1, greatest(batter, non_striker) AS Batter2,
         sum(total_run) AS Runs,
         count(*) FILTER (WHERE extra_type IS NOT NULL AND extra_type <> 'wides') AS Balls,
         min(battingteam) AS Team
  FROM d WHERE batter IS NOT NULL AND non_striker IS NOT NULL
  GROUP BY id, innings, least(batter, non_striker), greatest(batter, non_striker)),
r AS (
  SELECT p.*, md.season, md.venue, md.MatchDate,
         CASE WHEN Team = team1 THEN team2 ELSE team1 END AS Against,
         row_number() OVER (PARTITION BY season ORDER BY Runs DESC, Balls, p.id, innings, Batter1, Batter2) AS POS
  FROM p JOIN md ON p.id = md.id)
SELECT season, CAST(POS AS INTEGER) AS POS, Batter1, Batter2, CAST(Runs AS BIGINT) AS Runs,
       CAST(Balls AS BIGINT) AS Balls, Team, Against, venue, MatchDate
FROM r WHERE POS <= 10
"""
