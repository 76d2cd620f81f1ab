"""Feed reports against their SQL."""

import datetime

from docflow.plans.feed import LATEST_STOCK_SQL, MISSED_DEMAND_SQL, feed_latest_stock, missed_demand, missed_lookups
from sqlcheck import assert_matches_sql


def test_latest_stock(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_matches_sql(feed_latest_stock(spark, folder), LATEST_STOCK_SQL, folder)


def test_missed_demand(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_matches_sql(missed_demand(spark, folder), MISSED_DEMAND_SQL, folder)


def test_lookups_meet_the_stock_of_their_moment(spark):
    def day(n):
        return datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)

    # Made-up reports: store a sells out on day 40, b has stock from day 90 on, c never reports a number.
    feed = spark.createDataFrame([
        (1, " a", day(1), 5), (1, "A", day(1), 5), (1, "a", day(40), 0), (1, "b", day(90), 2), (1, "b", day(90), None), (2, "c", day(1), None), (None, "a", day(1), 9),
    ], "PRODUCTID long, STORE string, UPDATED_AT timestamp_ntz, ON_HAND int")
    asked = [("1", 0), ("1", 1), ("1", 39), ("1", 40), ("1", 89), ("1", 90), ("1", 400), (" 1", 5), ("01", 5), ("2", 3), ("3", 3), (None, 3)]
    requests = spark.createDataFrame([(i, day(n)) for i, n in asked], "item_id string, requested_at timestamp_ntz")
    assert sorted(map(tuple, missed_lookups(feed, requests).collect())) == [(1, 7, 4, 2, 1, day(89)), (2, 1, 0, 1, 0, day(3))]
