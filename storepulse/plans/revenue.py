"""Revenue: totals, means and rankings per product, category, user and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.values import MONEY_TOTAL, money_total, ratio
from storepulse.operators.ranking import top_k, top_n_per_group
from storepulse.plans.catalog import catalog_current, current_categories
from storepulse.plans.conversion import sale_rows
from storepulse.sources.tables import Store


def product_revenue(transactions: DataFrame) -> DataFrame:
    """Per product: sale rows, exact revenue and the mean per sale row."""
    totals = (sale_rows(transactions).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("sales"),
                   money_total(F.sum("revenue")).alias("total_revenue")))
    return totals.withColumn("avg_revenue", ratio(F.col("total_revenue"), F.col("sales")))


def category_top_products(transactions: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with most revenue in each current catalog category.

    Revenue is aggregated per product before the catalog join, so the join and
    the per-category ranking see one row per product.  The catalog side is a
    per-product aggregate too; adaptive execution turns the join into a
    broadcast once that side's size is measured.
    """
    totals = (sale_rows(transactions).groupBy("product_id")
              .agg(money_total(F.sum("revenue")).alias("total_revenue")))
    current = catalog_current(catalog).where(F.col("category").isNotNull())
    ranked = top_n_per_group(
        totals.join(current, "product_id"), ["category"],
        [F.desc("total_revenue"), F.asc("product_id")], n, rank_col="revenue_rank")
    return ranked.select("category", "product_id", "product_name", "total_revenue", "price",
                         F.col("revenue_rank").cast("int"))


def daily_category_revenue(transactions: DataFrame) -> DataFrame:
    """Per sale date and category: sale rows, units and exact revenue."""
    rows = transactions.where(F.col("transaction_ts").isNotNull() & F.col("category").isNotNull()
                              & F.col("revenue").isNotNull())
    return (rows.groupBy(F.to_date("transaction_ts").alias("sale_date"), "category")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 money_total(F.sum("revenue")).alias("revenue")))


def user_revenue(transactions: DataFrame) -> DataFrame:
    """Per user with any revenue: exact revenue (returns subtract) and sale rows."""
    rows = transactions.where(F.col("user_id").isNotNull() & F.col("revenue").isNotNull())
    return rows.groupBy("user_id").agg(money_total(F.sum("revenue")).alias("revenue"),
                                       F.count(F.lit(1)).alias("sales"))


def top_spenders(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest revenue; ties go to the smaller user_id."""
    return top_k(user_revenue(transactions), [F.desc("revenue"), F.asc("user_id")], k)


def category_revenue_share(transactions: DataFrame) -> DataFrame:
    """Each category's exact revenue and its share of all revenue.

    The grand total is a scalar subquery over the per-category sums,
    evaluated once, rather than a window over a single partition; both read
    the same aggregation exchange, which Spark reuses.
    """
    rows = transactions.where(F.col("revenue").isNotNull())
    per_category = rows.groupBy("category").agg(money_total(F.sum("revenue")).alias("revenue"))
    total = per_category.select(F.sum("revenue")).scalar()
    return per_category.withColumn("share", ratio(F.col("revenue"), total))


def monthly_category_top_products(transactions: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """Per month and current catalog category, the ``n`` products with most revenue."""
    rows = sale_rows(transactions).where(F.col("transaction_ts").isNotNull())
    monthly = (rows.groupBy(F.trunc(F.to_date("transaction_ts"), "month").alias("sale_month"),
                            "product_id")
               .agg(money_total(F.sum("revenue")).alias("revenue")))
    categories = current_categories(catalog).where(F.col("category").isNotNull())
    ranked = top_n_per_group(monthly.join(categories, "product_id"), ["sale_month", "category"],
                             [F.desc("revenue"), F.asc("product_id")], n, rank_col="revenue_rank")
    return ranked.select("sale_month", "category", F.col("revenue_rank").cast("int"),
                         "product_id", "revenue")


def product_unit_revenue(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product: units sold, exact revenue, revenue per unit and current list price."""
    rows = transactions.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0)
                              & F.col("revenue").isNotNull())
    totals = rows.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"),
                                            money_total(F.sum("revenue")).alias("revenue"))
    prices = catalog_current(catalog).select("product_id", F.col("price").alias("list_price"))
    return (totals.withColumn("revenue_per_unit", ratio(F.col("revenue"), F.col("units")))
            .join(prices, "product_id", "left")
            .select("product_id", "units", "revenue", "revenue_per_unit", "list_price"))


def product_returns(transactions: DataFrame) -> DataFrame:
    """Per product with a return: returned and sold units, refunded revenue, ratio."""
    q = F.col("quantity")
    rows = transactions.where(F.col("product_id").isNotNull() & q.isNotNull())
    totals = (rows.groupBy("product_id")
              .agg(F.count_if(q < 0).alias("_returns"),
                   (-F.sum(F.when(q < 0, q))).cast("long").alias("returned_units"),
                   F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold_units"),
                   (-F.sum(F.when(q < 0, F.col("revenue")))).cast(MONEY_TOTAL).alias("refunded"))
              .where(F.col("_returns") > 0))
    return totals.select("product_id", "returned_units", "sold_units", "refunded",
                         ratio(F.col("returned_units"), F.col("sold_units")).alias("return_ratio"))


def user_purchase_summary(transactions: DataFrame) -> DataFrame:
    """Per buyer: sale rows, distinct products, exact revenue, first and last purchase."""
    rows = transactions.where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(money_total(F.sum("revenue")), F.lit(0).cast(MONEY_TOTAL)).alias("revenue"),
        F.min("transaction_ts").alias("first_purchase"),
        F.max("transaction_ts").alias("last_purchase"))


def monthly_repeat_buyers(transactions: DataFrame) -> DataFrame:
    """Per month: buyers, buyers new that month, and buyers seen in an earlier month.

    Rows are first reduced to distinct (user, month) pairs, so the per-user
    window holds at most one row per month however busy the user is.
    """
    user_months = (transactions.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull())
                   .select("user_id", F.trunc(F.to_date("transaction_ts"), "month").alias("sale_month"))
                   .distinct())
    first = F.min("sale_month").over(Window.partitionBy("user_id"))
    flagged = user_months.withColumn("returning", F.col("sale_month") > first)
    return (flagged.groupBy("sale_month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(~F.col("returning")).alias("new_buyers"),
                 F.count_if("returning").alias("returning_buyers")))


def time_to_first_purchase(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user with both: first activity, first sale, and whole seconds between."""
    seen = (activity.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("activity_ts").alias("first_seen")))
    bought = (transactions.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.min("transaction_ts").alias("first_purchase")))
    both = seen.join(bought, "user_id").where(
        F.col("first_seen").isNotNull() & F.col("first_purchase").isNotNull())
    return both.withColumn("seconds_to_purchase",
                           F.timestamp_diff("SECOND", F.col("first_seen"), F.col("first_purchase")))


def run_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return product_revenue(Store(spark, root).transactions)


def run_category_top_products(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return category_top_products(s.transactions, s.catalog)


def run_daily_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return daily_category_revenue(Store(spark, root).transactions)


def run_top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders(Store(spark, root).transactions)


def run_category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue_share(Store(spark, root).transactions)


def run_monthly_category_top_products(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return monthly_category_top_products(s.transactions, s.catalog)


def run_product_unit_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return product_unit_revenue(s.transactions, s.catalog)


def run_product_returns(spark: SparkSession, root: str) -> DataFrame:
    return product_returns(Store(spark, root).transactions)


def run_user_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_purchase_summary(Store(spark, root).transactions)


def run_monthly_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return monthly_repeat_buyers(Store(spark, root).transactions)


def run_time_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return time_to_first_purchase(s.activity, s.transactions)


_CURRENT_CATALOG_SQL = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
  FROM product_catalog) WHERE rn = 1)"""

PRODUCT_REVENUE_SQL = """
SELECT product_id, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_revenue
FROM store_transactions WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1
"""

CATEGORY_TOP_PRODUCTS_SQL = f"""
WITH t AS (SELECT product_id, sum(revenue) AS total_revenue FROM store_transactions
           WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1),
c AS {_CURRENT_CATALOG_SQL},
r AS (SELECT c.category, t.product_id, c.product_name, CAST(t.total_revenue AS DECIMAL(38,2)) AS total_revenue,
             c.price, CAST(row_number() OVER (PARTITION BY c.category ORDER BY t.total_revenue DESC, t.product_id)
                           AS INTEGER) AS revenue_rank
      FROM t JOIN c ON t.product_id = c.product_id WHERE c.category IS NOT NULL)
SELECT * FROM r WHERE revenue_rank <= 3
"""

DAILY_CATEGORY_REVENUE_SQL = """
SELECT CAST(transaction_ts AS DATE) AS sale_date, category, count(*) AS sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM store_transactions
WHERE transaction_ts IS NOT NULL AND category IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2
"""

TOP_SPENDERS_SQL = """
SELECT user_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS sales
FROM store_transactions WHERE user_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, user_id LIMIT 10
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (SELECT category, sum(revenue) AS revenue FROM store_transactions
           WHERE revenue IS NOT NULL GROUP BY 1)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM c
"""

MONTHLY_CATEGORY_TOP_PRODUCTS_SQL = f"""
WITH m AS (SELECT date_trunc('month', transaction_ts)::DATE AS sale_month, product_id,
                  sum(revenue) AS revenue
           FROM store_transactions
           WHERE product_id IS NOT NULL AND revenue IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2),
c AS {_CURRENT_CATALOG_SQL},
r AS (SELECT m.sale_month, c.category,
             CAST(row_number() OVER (PARTITION BY m.sale_month, c.category ORDER BY m.revenue DESC, m.product_id)
                  AS INTEGER) AS revenue_rank,
             m.product_id, CAST(m.revenue AS DECIMAL(38,2)) AS revenue
      FROM m JOIN c ON m.product_id = c.product_id WHERE c.category IS NOT NULL)
SELECT * FROM r WHERE revenue_rank <= 3
"""

PRODUCT_UNIT_REVENUE_SQL = f"""
WITH t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
           FROM store_transactions
           WHERE product_id IS NOT NULL AND quantity > 0 AND revenue IS NOT NULL GROUP BY 1),
c AS {_CURRENT_CATALOG_SQL}
SELECT t.product_id, units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / units AS revenue_per_unit, c.price AS list_price
FROM t LEFT JOIN c ON t.product_id = c.product_id
"""

PRODUCT_RETURNS_SQL = """
SELECT product_id,
       CAST(-sum(quantity) FILTER (WHERE quantity < 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(-sum(revenue) FILTER (WHERE quantity < 0) AS DECIMAL(38,2)) AS refunded,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) = 0 THEN NULL
            ELSE CAST(-sum(quantity) FILTER (WHERE quantity < 0) AS DOUBLE)
                 / sum(quantity) FILTER (WHERE quantity > 0) END AS return_ratio
FROM store_transactions WHERE product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE quantity < 0) > 0
"""

USER_PURCHASE_SUMMARY_SQL = """
SELECT user_id, count(*) AS sales, count(DISTINCT product_id) AS products,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       min(transaction_ts) AS first_purchase, max(transaction_ts) AS last_purchase
FROM store_transactions WHERE user_id IS NOT NULL GROUP BY 1
"""

MONTHLY_REPEAT_BUYERS_SQL = """
WITH um AS (SELECT DISTINCT user_id, date_trunc('month', transaction_ts)::DATE AS sale_month
            FROM store_transactions WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL),
f AS (SELECT *, sale_month > min(sale_month) OVER (PARTITION BY user_id) AS is_returning FROM um)
SELECT sale_month, count(*) AS buyers, count(*) FILTER (WHERE NOT is_returning) AS new_buyers,
       count(*) FILTER (WHERE is_returning) AS returning_buyers
FROM f GROUP BY 1
"""

TIME_TO_FIRST_PURCHASE_SQL = """
WITH a AS (SELECT user_id, min(activity_ts) AS first_seen FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1),
s AS (SELECT user_id, min(transaction_ts) AS first_purchase FROM store_transactions
      WHERE user_id IS NOT NULL GROUP BY 1)
SELECT a.user_id, first_seen, first_purchase,
       CAST(trunc(epoch_us(first_purchase - first_seen) / 1000000.0) AS BIGINT) AS seconds_to_purchase
FROM a JOIN s ON a.user_id = s.user_id
WHERE first_seen IS NOT NULL AND first_purchase IS NOT NULL
"""
