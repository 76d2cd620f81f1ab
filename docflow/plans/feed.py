"""Reports on the upstream stock-and-price feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators.in_order import with_previous, with_running_totals
from docflow.plans.tables import read_table

LATEST_STOCK_SQL = r"""
WITH rows AS (
  SELECT DISTINCT PRODUCTID, upper(regexp_replace(STORE, '^\s+|\s+$', '', 'g')) AS STORE, ON_HAND, PRICE, CURRENCY, UPDATED_AT, NOTE
  FROM product_feed WHERE PRODUCTID IS NOT NULL
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY PRODUCTID, STORE) AS updates,
    row_number() OVER (PARTITION BY PRODUCTID, STORE
      ORDER BY UPDATED_AT DESC NULLS LAST, ON_HAND DESC NULLS LAST, PRICE DESC NULLS LAST, CURRENCY DESC NULLS LAST) AS place
  FROM rows
)
SELECT PRODUCTID, STORE, ON_HAND, PRICE, CURRENCY, UPDATED_AT, updates FROM ranked WHERE place = 1
"""


MISSED_DEMAND_SQL = r"""
WITH feed AS (
  SELECT PRODUCTID, upper(regexp_replace(STORE, '^\s+|\s+$', '', 'g')) AS STORE, UPDATED_AT, max(ON_HAND) AS ON_HAND
  FROM product_feed WHERE PRODUCTID IS NOT NULL GROUP BY ALL
), asked AS (
  SELECT request_id, requested_at, PRODUCTID FROM lookup_requests JOIN (SELECT DISTINCT PRODUCTID FROM feed) ON item_id = PRODUCTID::VARCHAR
), stores AS (
  SELECT request_id, STORE, arg_max(coalesce(ON_HAND, 0), UPDATED_AT) AS ON_HAND
  FROM asked JOIN feed USING (PRODUCTID) WHERE UPDATED_AT <= requested_at GROUP BY ALL
), answers AS (
  SELECT asked.*, (SELECT max(ON_HAND) FROM stores WHERE stores.request_id = asked.request_id) AS most FROM asked
)
SELECT PRODUCTID, count(*) AS lookups, count(*) FILTER (most > 0) AS in_stock, count(*) FILTER (most <= 0) AS out_of_stock,
  count(*) FILTER (most IS NULL) AS "unknown", max(requested_at) FILTER (most <= 0) AS last_missed
FROM answers GROUP BY PRODUCTID
"""


def _store_code() -> Column:
    return F.upper(F.regexp_replace("STORE", r"^\s+|\s+$", ""))


def feed_latest_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock and price of each product in each store, and how many updates it had; feed rows sent again count once.

    Store codes are compared in upper case without white space around them. The latest
    row is the greatest by (time, stock, price, currency), which needs no sort.
    """
    feed = read_table(spark, tables_dir, "product_feed").where("PRODUCTID IS NOT NULL")
    rows = feed.withColumn("STORE", _store_code()).distinct()
    latest = rows.groupBy("PRODUCTID", "STORE").agg(
        F.max(F.struct("UPDATED_AT", "ON_HAND", "PRICE", "CURRENCY")).alias("last"), F.count(F.lit(1)).alias("updates")
    )
    return latest.select("PRODUCTID", "STORE", "last.ON_HAND", "last.PRICE", "last.CURRENCY", "last.UPDATED_AT", "updates")


def missed_lookups(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """How many lookups of each product met stock in some store, no stock, or no store that had reported it yet.

    The feed becomes changes in the number of stores that know a product and that have
    it in stock; running totals over changes and lookups together answer every lookup.
    """
    month = F.date_trunc("month", "at")
    reports = feed.where("PRODUCTID IS NOT NULL").groupBy("PRODUCTID", _store_code().alias("STORE"), F.col("UPDATED_AT").alias("at")).agg(
        F.coalesce(F.max("ON_HAND") > 0, F.lit(False)).cast("int").alias("stocked")
    )
    changes = with_previous(reports, ["PRODUCTID", "STORE"], ["at"], month, "stocked").groupBy("PRODUCTID", "at").agg(
        F.count_if(F.col("previous").isNull()).alias("stores"), F.sum(F.col("stocked") - F.coalesce("previous", F.lit(0))).alias("in_stock")
    )
    product = F.col("item_id").try_cast("long")
    asked = requests.where(product.cast("string") == F.col("item_id")).select(
        product.alias("PRODUCTID"), F.col("requested_at").alias("at"), F.lit(0).alias("stores"), F.lit(0).alias("in_stock"), F.lit(True).alias("asked")
    )
    rows = with_running_totals(changes.withColumn("asked", F.lit(False)).unionByName(asked), ["PRODUCTID"], ["at"], month, ["stores", "in_stock"])
    missed = F.col("asked") & (F.col("stores") > 0) & (F.col("in_stock") == 0)
    return rows.groupBy("PRODUCTID").agg(
        F.count_if("asked").alias("lookups"),
        F.count_if(F.col("asked") & (F.col("in_stock") > 0)).alias("in_stock"),
        F.count_if(missed).alias("out_of_stock"),
        F.count_if(F.col("asked") & (F.col("stores") == 0)).alias("unknown"),
        F.max(F.when(missed, F.col("at"))).alias("last_missed"),
        F.bool_or(~F.col("asked")).alias("known"),
    ).where("known AND lookups > 0").drop("known")


def missed_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups of every product while no store had it in stock."""
    return missed_lookups(read_table(spark, tables_dir, "product_feed"), read_table(spark, tables_dir, "lookup_requests"))
