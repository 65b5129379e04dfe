"""Cricket reports keep their tasks and shuffles small on large tables of deliveries."""

import re

from cairn.plans import cricket, standings
from cairn.sources.tables import read_table

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_each_task_reads_few_deliveries(spark, small, monkeypatch):
    before, during = spark.conf.get(SPLIT), []

    def watched(rows, *args):
        during.append(int(spark.conf.get(SPLIT)))
        return distinct(rows, *args)

    distinct = cricket.distinct_deliveries
    monkeypatch.setattr(cricket, "distinct_deliveries", watched)
    monkeypatch.setattr(standings, "distinct_deliveries", watched)
    for report in (cricket.fastest_fifties, cricket.fastest_centuries, cricket.most_runs_conceded, standings.season_standings):
        report(spark, small)
    assert during == [cricket.READ_BYTES] * 4
    assert spark.conf.get(SPLIT) == before


def test_the_balls_of_partnerships_are_shuffled_once(spark, small):
    report = cricket.partnerships(read_table(spark, small, "deliveries"), read_table(spark, small, "matches"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+L?, innings", plan)) == 1


def hash_shuffles(df):
    """The keys of each shuffle by hash in the plan."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_the_balls_of_bowling_spells_are_shuffled_once(spark, small):
    assert hash_shuffles(cricket.bowling_spells(read_table(spark, small, "deliveries"))) == ["id, bowler"]


def test_the_balls_of_fifties_are_shuffled_once(spark, small):
    assert hash_shuffles(cricket.milestone_innings(read_table(spark, small, "deliveries"), 50)) == ["id, batter"]


def test_innings_short_of_a_hundred_are_left_out_before_balls_are_ordered(spark, small):
    innings = cricket.milestone_innings(read_table(spark, small, "deliveries"), 100)
    assert hash_shuffles(innings) == ["id, batter"]
    plan = innings._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Window .*Generate inline.*Filter [^\n]*>= 100.*Aggregate", plan, re.DOTALL)
