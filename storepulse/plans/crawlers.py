"""Accounts that browse like crawlers, and the reports without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, ratio
from storepulse.plans.conversion import PRODUCT_CONVERSION_SQL, product_conversion
from storepulse.plans.engagement import top_engaged_users
from storepulse.session import run_folder
from storepulse.sources.tables import Store


def crawler_accounts(activity: DataFrame, times_mean: float = 10, browse_share: float = 0.9) -> DataFrame:
    """Users with far more actions than the mean user, nearly all of them browsing.

    A busy customer also fills carts and buys, so a high count alone marks no one.
    """
    kind = activity_kind(F.col("activity_type"))
    users = activity.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(kind == "Browse").alias("browses"))
    mean = users.select(F.avg("actions")).scalar()
    share = ratio(F.col("browses"), F.col("actions"))
    return (users.where((F.col("actions") >= times_mean * mean) & (share >= browse_share))
            .withColumn("browse_share", share))


def crawler_free_reports_job(activity: DataFrame, transactions: DataFrame, out: str) -> DataFrame:
    """Write the crawlers found, and the reports of engagement and conversion without them.

    ``out``/crawlers is for review; ``out``/engaged_users and ``out``/product_conversion
    are the usual reports.  Rows without a user stay.  Returns the conversion report.
    """
    spark = activity.sparkSession
    crawler_accounts(activity).write.mode("errorifexists").parquet(out + "/crawlers")
    crawlers = spark.read.parquet(out + "/crawlers").select("user_id")
    people = activity.join(crawlers, "user_id", "left_anti")
    top_engaged_users(people).write.mode("errorifexists").parquet(out + "/engaged_users")
    (product_conversion(people, transactions.join(crawlers, "user_id", "left_anti"))
     .write.mode("errorifexists").parquet(out + "/product_conversion"))
    return spark.read.parquet(out + "/product_conversion")


CRAWLER_FREE_CONVERSION_SQL = f"""
WITH n AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(activity_type)) = 'browse') AS b
           FROM main.activity_log WHERE user_id IS NOT NULL GROUP BY 1),
c AS (SELECT user_id FROM n WHERE n >= 10 * (SELECT avg(n) FROM n) AND b / n >= 0.9),
activity_log AS (SELECT * FROM main.activity_log a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = a.user_id)),
store_transactions AS (SELECT * FROM main.store_transactions s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = s.user_id))
SELECT * FROM ({PRODUCT_CONVERSION_SQL})
"""


def run_crawler_free_reports_job(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return crawler_free_reports_job(store.activity, store.transactions, run_folder(spark, "crawler_free_reports_job"))
