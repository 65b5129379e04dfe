"""Restaurant history: against SQL, and the same periods for files in any order."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cairn.plans.history import RESTAURANT_CHANGE_HISTORY_SQL, RestaurantHistory, restaurant_change_history
from cairn.sources.tables import SCHEMAS
from tests.helpers import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    df = restaurant_change_history(spark, f"{data_root}/{folder}")
    cols, expected = sql_rows(duck(f"{data_root}/{folder}"), RESTAURANT_CHANGE_HISTORY_SQL)
    assert df.columns == cols and rows_of(df) == expected and expected


def page(day, number, *states):
    """A made-up response: (restaurant, rating, price) each."""
    items = [{"restaurant": {"R": {"res_id": i}, "price_range": price, "user_rating": {"aggregate_rating": rating}}} for i, rating, price in states]
    return f"restaurants_2024-01-{day:02}_{number:06}.json", None, json.dumps({"restaurants": items})


FILES = [
    page(1, 1, (1, 4.0, 2), (2, None, 1)), page(2, 1, (1, 4.0, 2)), page(3, 1, (1, 3.0, 2), (2, None, 1)), page(4, 1, (1, 4.0, 2)),
    page(3, 2, (1, 4.0, 2), (1, 4.0, 3)), page(6, 1, (1, 4.0, 3)), page(5, 1, (2, 1.0, None)), page(7, 1, (3, 2.0, 2)), page(8, 1),
]


def periods(history):
    found = history.current().select("res_id", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "aggregate_rating", "price_range", F.size("dates"))
    return sorted(tuple(r) for r in found.collect())


def test_files_may_come_in_any_order_late_and_twice(spark, scratch):
    want = [(1, 1, 3, 4.0, 2, 2), (1, 3, 4, 4.0, 3, 1), (1, 4, 6, 4.0, 2, 1), (1, 6, None, 4.0, 3, 1), (2, 1, 5, None, 1, 2), (2, 5, None, 1.0, None, 1), (3, 7, None, 2.0, 2, 1)]
    for order in range(3):
        files = random.Random(order).sample(FILES, len(FILES))
        history = RestaurantHistory(spark, f"{scratch}/history{order}")
        for at in (0, 3, 6, 2):
            history.add(spark.createDataFrame(files[at : at + 3], SCHEMAS["restaurant_pages"]))
        assert periods(history) == want


def test_only_restaurants_with_news_are_written(spark, scratch):
    history = RestaurantHistory(spark, f"{scratch}/history")
    def load(*files):
        number = history.add(spark.createDataFrame(list(files), SCHEMAS["restaurant_pages"]))
        return {r.res_id for r in history.stored().filter(F.col("load") == number).collect()}
    assert load(*FILES[:4]) == {1, 2}
    assert load(*FILES[:4]) == set()
    assert load(FILES[6], FILES[0]) == {2}
    assert load(FILES[2], FILES[4]) == {1}
