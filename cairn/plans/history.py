"""History of restaurants: the periods in which rating, price range and services stayed the same.

The history is a table that only grows. Each load appends all periods of the
restaurants that its files say something new about, and the latest load of a
restaurant counts. A period remembers the dates on which it was read and the
file of each, so that files may come late, twice or in any order: a late
reading can split, extend or correct periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans.restaurants import _flat_select, flatten
from cairn.session import work_path
from cairn.sources.tables import read_table

STATE = ["aggregate_rating", "price_range", "has_online_delivery", "has_table_booking"]
_STATE = "aggregate_rating double, price_range int, has_online_delivery int, has_table_booking int"
STORED = f"res_id bigint, valid_from date, valid_to date, {_STATE}, dates array<struct<filedate:date,file_name:string>>, load int"


class RestaurantHistory:
    """The history stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], STORED).write.mode("ignore").partitionBy("load").parquet(path)

    def stored(self) -> DataFrame:
        """Periods of all loads."""
        return self.spark.read.schema(STORED).parquet(self.path)

    def current(self) -> DataFrame:
        """Periods of each restaurant's latest load."""
        last = F.max("load").over(Window.partitionBy("res_id"))
        return self.stored().withColumn("last", last).filter("load = last").drop("last")

    def add(self, pages: DataFrame) -> int:
        """Take in response files; returns the number of this load.

        Restaurants without a new reading are not written again. All rows of a
        restaurant are written by one task, so a load that is stopped halfway
        leaves each restaurant in its old or its new state, and can be repeated.
        """
        new = readings(pages).checkpoint()
        seen = self.current().join(new.select("res_id").distinct(), "res_id", "left_semi")
        seen = seen.select("res_id", F.struct(*STATE).alias("state"), F.inline("dates")).select("res_id", "filedate", "file_name", "state").checkpoint()
        known = seen.select("res_id", "filedate", F.col("file_name").alias("known"))
        fresh = new.join(known, ["res_id", "filedate"], "left").filter("known is null or file_name > known").drop("known")
        touched = fresh.select("res_id").distinct()
        load = (self.stored().agg(F.max("load")).first()[0] or 0) + 1
        rows = periods(fresh.unionByName(seen.join(touched, "res_id", "left_semi"))).withColumn("load", F.lit(load))
        rows.write.mode("append").partitionBy("load").parquet(self.path)
        return load


def readings(pages: DataFrame) -> DataFrame:
    """State of each restaurant on each file date: the last one of the greatest file name counts."""
    flat, _ = flatten(pages, keep=["file_name", "item"])
    found = flat.filter("res_id is not null and filedate is not null")
    # Repeats of a restaurant are combined in each task before the shuffle.
    return found.groupBy("res_id", "filedate").agg(
        F.max("file_name").alias("file_name"), F.max_by(F.struct(*STATE), F.struct("file_name", "item")).alias("state")
    )


def periods(states: DataFrame) -> DataFrame:
    """Periods of equal ``state`` from one or more readings per restaurant and date."""
    daily = states.groupBy("res_id", "filedate").agg(F.max("file_name").alias("file_name"), F.max_by("state", "file_name").alias("state"))
    # A restaurant has one row for each file date here.
    by_date = Window.partitionBy("res_id").orderBy("filedate")
    begins = F.lag("filedate").over(by_date).isNull() | ~F.lag("state").over(by_date).eqNullSafe(F.col("state"))
    numbered = daily.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(by_date))
    grouped = numbered.groupBy("res_id", "period").agg(
        F.min("filedate").alias("valid_from"), F.first("state").alias("state"), F.array_sort(F.collect_list(F.struct("filedate", "file_name"))).alias("dates")
    )
    until = F.lead("valid_from").over(Window.partitionBy("res_id").orderBy("valid_from"))
    return grouped.select("res_id", "valid_from", until.alias("valid_to"), "state.*", "dates")


def restaurant_change_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Take all restaurant responses into the history and list its periods."""
    history = RestaurantHistory(spark, out or work_path(spark, "restaurant-history"))
    history.add(read_table(spark, tables_dir, "restaurant_pages"))
    return history.current().select("res_id", "valid_from", "valid_to", *STATE, F.size("dates").cast("bigint").alias("readings"))


RESTAURANT_CHANGE_HISTORY_SQL = f"""
WITH e AS (
  SELECT file_name, unnest(list) AS el, unnest(range(len(list))) AS item
  FROM (SELECT file_name, CAST(json_extract(body, '$.restaurants') AS JSON[]) AS list FROM restaurant_pages
        WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.restaurants')) = 'ARRAY')
), f AS (
  SELECT file_name, item, {_flat_select()},
         CAST(try_strptime(nullif(regexp_extract(file_name, 'restaurants_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''), '%Y-%m-%d') AS DATE) AS filedate
  FROM e
), d AS (
  SELECT *, row(aggregate_rating, price_range, has_online_delivery, has_table_booking) AS state FROM f
  WHERE res_id IS NOT NULL AND filedate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY res_id, filedate ORDER BY file_name DESC, item DESC) = 1
), b AS (
  SELECT *, lag(filedate) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w AS begins
  FROM d WINDOW w AS (PARTITION BY res_id ORDER BY filedate)
), p AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY res_id ORDER BY filedate) AS period FROM b
)
SELECT res_id, min(filedate) AS valid_from, lead(min(filedate)) OVER (PARTITION BY res_id ORDER BY min(filedate)) AS valid_to,
       any_value(aggregate_rating) AS aggregate_rating, any_value(price_range) AS price_range,
       any_value(has_online_delivery) AS has_online_delivery, any_value(has_table_booking) AS has_table_booking, count(*) AS readings
FROM p GROUP BY res_id, period
"""
