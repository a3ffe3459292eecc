"""User engagement: who acts most, how actions split by type, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, ratio, ratio_or_zero
from storepulse.operators.ranking import one_per_value, top_k
from storepulse.sources.tables import Store


def user_interactions(activity: DataFrame) -> DataFrame:
    """Activity rows per user (any type, copies counted); NULL users left out.

    Partial aggregation runs before the shuffle, so a very busy user (a
    crawler) costs one row per task, not one per action.
    """
    return (activity.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions")))


def top_engaged_users(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most activity rows; ties go to the smaller user_id."""
    counts = user_interactions(activity)
    return top_k(counts, [F.desc("interactions"), F.asc("user_id")], k)


def top_engagement_levels(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct per-user counts, each with its smallest user.

    Users tied on a count collapse into one row: the report lists engagement
    levels, not users.
    """
    levels = one_per_value(user_interactions(activity), "interactions", "user_id")
    return top_k(levels, [F.desc("interactions")], k).select("user_id", "interactions")


def user_engagement_by_type(activity: DataFrame) -> DataFrame:
    """Per user: actions by normalised type, total, and the purchase share."""
    kind = activity_kind(F.col("activity_type"))
    counts = (activity.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count_if(kind == "Browse").alias("browses"),
                   F.count_if(kind == "AddToCart").alias("carts"),
                   F.count_if(kind == "Purchase").alias("purchases"),
                   F.count_if(kind.isNull()).alias("others"),
                   F.count(F.lit(1)).alias("total")))
    return counts.withColumn("purchase_share", ratio(F.col("purchases"), F.col("total")))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per date of activity_ts: distinct users and actions (copies counted)."""
    return (activity.where(F.col("activity_ts").isNotNull())
            .groupBy(F.to_date("activity_ts").alias("activity_date"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("actions")))


def hourly_activity_profile(activity: DataFrame) -> DataFrame:
    """Actions per normalised activity type (else 'Other') and hour of day."""
    kind = F.coalesce(activity_kind(F.col("activity_type")), F.lit("Other"))
    return (activity.where(F.col("activity_ts").isNotNull())
            .groupBy(kind.alias("activity_type"),
                     F.hour("activity_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("actions")))


def user_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user in either table: actions, sale rows and sales per action."""
    acts = user_interactions(activity)
    sales = (transactions.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("sales")))
    joined = acts.join(sales, "user_id", "full")
    return joined.select(
        "user_id",
        F.coalesce("interactions", F.lit(0)).alias("interactions"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        ratio_or_zero(F.col("sales"), F.col("interactions")).alias("conversion_rate"))


def run_top_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    return top_engaged_users(Store(spark, root).activity)


def run_top_engagement_levels(spark: SparkSession, root: str) -> DataFrame:
    return top_engagement_levels(Store(spark, root).activity)


def run_user_engagement_by_type(spark: SparkSession, root: str) -> DataFrame:
    return user_engagement_by_type(Store(spark, root).activity)


def run_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(Store(spark, root).activity)


def run_hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_activity_profile(Store(spark, root).activity)


def run_user_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return user_conversion(s.activity, s.transactions)


_KIND_SQL = """CASE lower(trim(activity_type, ' \t\n\r'))
  WHEN 'browse' THEN 'Browse' WHEN 'addtocart' THEN 'AddToCart'
  WHEN 'purchase' THEN 'Purchase' END"""

TOP_ENGAGED_USERS_SQL = """
SELECT user_id, count(*) AS interactions FROM activity_log
WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY interactions DESC, user_id LIMIT 10
"""

TOP_ENGAGEMENT_LEVELS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT min(user_id) AS user_id, n AS interactions FROM c GROUP BY n ORDER BY n DESC LIMIT 10
"""

USER_ENGAGEMENT_BY_TYPE_SQL = f"""
WITH t AS (SELECT user_id, {_KIND_SQL} AS kind FROM activity_log WHERE user_id IS NOT NULL)
SELECT user_id,
       count(*) FILTER (WHERE kind = 'Browse') AS browses,
       count(*) FILTER (WHERE kind = 'AddToCart') AS carts,
       count(*) FILTER (WHERE kind = 'Purchase') AS purchases,
       count(*) FILTER (WHERE kind IS NULL) AS others,
       count(*) AS total,
       count(*) FILTER (WHERE kind = 'Purchase') / count(*) AS purchase_share
FROM t GROUP BY user_id
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(activity_ts AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
       count(*) AS actions
FROM activity_log WHERE activity_ts IS NOT NULL GROUP BY 1
"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""
SELECT coalesce({_KIND_SQL}, 'Other') AS activity_type,
       CAST(hour(activity_ts) AS INTEGER) AS hour_of_day, count(*) AS actions
FROM activity_log WHERE activity_ts IS NOT NULL GROUP BY 1, 2
"""

USER_CONVERSION_SQL = """
WITH a AS (SELECT user_id, count(*) AS n FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1),
     s AS (SELECT user_id, count(*) AS n FROM store_transactions WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.user_id, s.user_id) AS user_id, coalesce(a.n, 0) AS interactions,
       coalesce(s.n, 0) AS sales,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE coalesce(s.n, 0) / a.n END AS conversion_rate
FROM a FULL JOIN s ON a.user_id = s.user_id
"""
