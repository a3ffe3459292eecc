"""Conversion: how browsing and carting turn into sales, per product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, money_total, ratio, ratio_or_zero
from storepulse.plans.catalog import current_categories
from storepulse.sources.tables import Store


def sale_rows(transactions: DataFrame) -> DataFrame:
    """Rows that count as a sale of a product: known product and revenue."""
    return transactions.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())


def product_sales(transactions: DataFrame) -> DataFrame:
    """Per product: sale rows, exact revenue, and the category of its latest sale.

    The category is that of the sale with the latest transaction_ts among sales
    with a category; a dated sale beats an undated one and ties go to the
    greatest category text.  Two hash aggregations do this: first per
    (product, category), which shrinks the rows to a handful per product with
    fixed-width buffers, then per product, where ``max_by`` picks the category.
    """
    per_category = (sale_rows(transactions)
                    .groupBy("product_id", "category")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum("revenue").alias("revenue"),
                         F.max("transaction_ts").alias("latest")))
    latest_key = F.when(F.col("category").isNotNull(),
                        F.struct(F.col("latest").isNotNull(), F.col("latest"), F.col("category")))
    return (per_category.groupBy("product_id")
            .agg(F.max_by("category", latest_key).alias("category"),
                 F.sum("n").alias("sales"),
                 money_total(F.sum("revenue")).alias("total_revenue")))


def product_interactions(activity: DataFrame) -> DataFrame:
    """Activity rows per product, any type, copies counted."""
    return (activity.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("interactions")))


def product_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per product on either side: interactions, sales, their ratio, revenue, category.

    Both sides are aggregated before the full outer join, so the join sees one
    row per product per side; joining raw rows would multiply the counts.
    """
    joined = product_interactions(activity).join(product_sales(transactions), "product_id", "full")
    return joined.select(
        "product_id", "category",
        F.coalesce("interactions", F.lit(0)).alias("interactions"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        ratio_or_zero(F.col("sales"), F.col("interactions")).alias("conversion_rate"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(38,2)")).alias("total_revenue"))


def category_conversion(activity: DataFrame, transactions: DataFrame,
                        catalog: DataFrame | None = None) -> DataFrame:
    """Per category: total sales / total interactions (a ratio of sums).

    A product's category comes from its sales, else from its current catalog
    line, else it falls in the NULL group.
    """
    products = product_conversion(activity, transactions)
    if catalog is not None:
        cur = current_categories(catalog).withColumnRenamed("category", "catalog_category")
        products = products.join(cur, "product_id", "left").select(
            "product_id", F.coalesce("category", "catalog_category").alias("category"),
            "interactions", "sales")
    totals = products.groupBy("category").agg(F.sum("interactions").alias("interactions"),
                                              F.sum("sales").alias("sales"))
    return totals.withColumn("conversion_rate", ratio_or_zero(F.col("sales"), F.col("interactions")))


def _funnel_rates(df: DataFrame) -> DataFrame:
    return (df.withColumn("cart_rate", ratio(F.col("carts"), F.col("browses")))
              .withColumn("purchase_rate", ratio(F.col("purchase_actions"), F.col("carts")))
              .withColumn("sale_rate", ratio(F.col("sales"), F.col("browses"))))


def product_funnel(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per product: browse, cart and purchase actions, sale rows, and step rates."""
    kind = activity_kind(F.col("activity_type"))
    acts = (activity.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count_if(kind == "Browse").alias("browses"),
                 F.count_if(kind == "AddToCart").alias("carts"),
                 F.count_if(kind == "Purchase").alias("purchase_actions")))
    sales = (transactions.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("sales")))
    joined = acts.join(sales, "product_id", "full").select(
        "product_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("browses", "carts", "purchase_actions", "sales")])
    return _funnel_rates(joined)


def category_funnel(activity: DataFrame, transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """The funnel per current catalog category; uncatalogued products form the NULL row."""
    products = product_funnel(activity, transactions).join(
        current_categories(catalog), "product_id", "left")
    counts = ("browses", "carts", "purchase_actions", "sales")
    totals = products.groupBy("category").agg(*[F.sum(c).alias(c) for c in counts])
    return _funnel_rates(totals)


def cart_abandonment(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per product: users who carted it and how many of them never bought it.

    A pair is bought by a sale row or a Purchase action for it; times are not
    compared.  Both tables are unioned as (product, user, carted, bought) flags
    and reduced per pair, so no join of the two tables is needed.
    """
    kind = activity_kind(F.col("activity_type"))
    acts = (activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("product_id", "user_id",
                    F.coalesce(kind == "AddToCart", F.lit(False)).alias("carted"),
                    F.coalesce(kind == "Purchase", F.lit(False)).alias("bought")))
    sold = (transactions.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("product_id", "user_id", F.lit(False).alias("carted"), F.lit(True).alias("bought")))
    pairs = (acts.unionByName(sold).groupBy("product_id", "user_id")
             .agg(F.bool_or("carted").alias("carted"), F.bool_or("bought").alias("bought"))
             .where("carted"))
    per_product = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carted_users"),
        F.count_if(~F.col("bought")).alias("abandoned_users"))
    return per_product.withColumn("abandon_rate", ratio(F.col("abandoned_users"), F.col("carted_users")))


def hourly_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per hour of day 0..23: activity rows, sale rows and sales per interaction."""
    acts = (activity.where(F.col("activity_ts").isNotNull())
            .groupBy(F.hour("activity_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("interactions")))
    sales = (transactions.where(F.col("transaction_ts").isNotNull())
             .groupBy(F.hour("transaction_ts").alias("hour_of_day"))
             .agg(F.count(F.lit(1)).alias("sales")))
    hours = activity.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    joined = hours.join(acts, "hour_of_day", "left").join(sales, "hour_of_day", "left")
    return joined.select(
        "hour_of_day",
        F.coalesce("interactions", F.lit(0)).alias("interactions"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        ratio_or_zero(F.col("sales"), F.col("interactions")).alias("conversion_rate"))


def run_product_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return product_conversion(s.activity, s.transactions)


def run_category_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return category_conversion(s.activity, s.transactions, s.catalog)


def run_product_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return product_funnel(s.activity, s.transactions)


def run_category_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return category_funnel(s.activity, s.transactions, s.catalog)


def run_cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return cart_abandonment(s.activity, s.transactions)


def run_hourly_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return hourly_conversion(s.activity, s.transactions)


_KIND_SQL = """CASE lower(trim(activity_type, ' \t\n\r'))
  WHEN 'browse' THEN 'Browse' WHEN 'addtocart' THEN 'AddToCart'
  WHEN 'purchase' THEN 'Purchase' END"""

_CURRENT_CATALOG_SQL = """(SELECT product_id, category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
  FROM product_catalog) WHERE rn = 1)"""

PRODUCT_CONVERSION_SQL = """
WITH a AS (SELECT product_id, count(*) AS n FROM activity_log WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT product_id, count(*) AS n, sum(revenue) AS rev,
             arg_max(category, (transaction_ts IS NOT NULL, coalesce(transaction_ts, TIMESTAMP '0001-01-01'), category))
               FILTER (WHERE category IS NOT NULL) AS category
      FROM store_transactions WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1)
SELECT coalesce(a.product_id, s.product_id) AS product_id, s.category,
       coalesce(a.n, 0) AS interactions, coalesce(s.n, 0) AS sales,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE coalesce(s.n, 0) / a.n END AS conversion_rate,
       CAST(coalesce(s.rev, 0) AS DECIMAL(38,2)) AS total_revenue
FROM a FULL JOIN s ON a.product_id = s.product_id
"""

CATEGORY_CONVERSION_SQL = f"""
WITH pc AS ({PRODUCT_CONVERSION_SQL}),
c AS {_CURRENT_CATALOG_SQL}
SELECT coalesce(pc.category, c.category) AS category, sum(interactions) AS interactions,
       sum(sales) AS sales,
       CASE WHEN sum(interactions) = 0 THEN 0.0 ELSE sum(sales) / sum(interactions) END AS conversion_rate
FROM pc LEFT JOIN c ON pc.product_id = c.product_id GROUP BY 1
"""

PRODUCT_FUNNEL_SQL = f"""
WITH a AS (SELECT product_id, count(*) FILTER (WHERE k = 'Browse') AS browses,
                  count(*) FILTER (WHERE k = 'AddToCart') AS carts,
                  count(*) FILTER (WHERE k = 'Purchase') AS purchase_actions
           FROM (SELECT product_id, {_KIND_SQL} AS k FROM activity_log WHERE product_id IS NOT NULL) GROUP BY 1),
s AS (SELECT product_id, count(*) AS sales FROM store_transactions WHERE product_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(a.product_id, s.product_id) AS product_id, coalesce(browses, 0) AS browses,
             coalesce(carts, 0) AS carts, coalesce(purchase_actions, 0) AS purchase_actions,
             coalesce(sales, 0) AS sales
      FROM a FULL JOIN s ON a.product_id = s.product_id)
SELECT *, CASE WHEN browses = 0 THEN NULL ELSE carts / browses END AS cart_rate,
          CASE WHEN carts = 0 THEN NULL ELSE purchase_actions / carts END AS purchase_rate,
          CASE WHEN browses = 0 THEN NULL ELSE sales / browses END AS sale_rate
FROM j
"""

CATEGORY_FUNNEL_SQL = f"""
WITH pf AS ({PRODUCT_FUNNEL_SQL}), c AS {_CURRENT_CATALOG_SQL},
t AS (SELECT c.category, sum(browses) AS browses, sum(carts) AS carts,
             sum(purchase_actions) AS purchase_actions, sum(sales) AS sales
      FROM pf LEFT JOIN c ON pf.product_id = c.product_id GROUP BY 1)
SELECT *, CASE WHEN browses = 0 THEN NULL ELSE carts / browses END AS cart_rate,
          CASE WHEN carts = 0 THEN NULL ELSE purchase_actions / carts END AS purchase_rate,
          CASE WHEN browses = 0 THEN NULL ELSE sales / browses END AS sale_rate
FROM t
"""

CART_ABANDONMENT_SQL = f"""
WITH carted AS (SELECT DISTINCT product_id, user_id FROM activity_log
                WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND {_KIND_SQL} = 'AddToCart'),
bought AS (SELECT product_id, user_id FROM store_transactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL
           UNION
           SELECT product_id, user_id FROM activity_log
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND {_KIND_SQL} = 'Purchase')
SELECT c.product_id, count(*) AS carted_users, count(*) FILTER (WHERE b.user_id IS NULL) AS abandoned_users,
       count(*) FILTER (WHERE b.user_id IS NULL) / count(*) AS abandon_rate
FROM carted c LEFT JOIN bought b ON c.product_id = b.product_id AND c.user_id = b.user_id
GROUP BY 1
"""

HOURLY_CONVERSION_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
a AS (SELECT hour(activity_ts) AS h, count(*) AS n FROM activity_log WHERE activity_ts IS NOT NULL GROUP BY 1),
s AS (SELECT hour(transaction_ts) AS h, count(*) AS n FROM store_transactions WHERE transaction_ts IS NOT NULL GROUP BY 1)
SELECT hour_of_day, coalesce(a.n, 0) AS interactions, coalesce(s.n, 0) AS sales,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE coalesce(s.n, 0) / a.n END AS conversion_rate
FROM h LEFT JOIN a ON a.h = hour_of_day LEFT JOIN s ON s.h = hour_of_day
"""
