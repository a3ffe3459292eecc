"""Sales set right: categories in the catalog's spelling, and how each day's revenue was restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.text import nonempty
from storepulse.functions.values import money_total
from storepulse.plans.catalog import current_categories
from storepulse.plans.mart import distinct_sales
from storepulse.session import run_folder
from storepulse.sources.tables import Store


# ---------------------------------------------------------------- categories

def folded(category: Column) -> Column:
    """The form under which categories are compared; NULL for blank text."""
    return nonempty(F.lower(F.trim(category)))


def repaired_sales(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sale once, with its category in the catalog's spelling and the column ``repair``.

    A category that some product has stays, however the till spelled it; a missing
    or unknown one is taken from the sale's product.  The catalog's spelling is the
    one that most products have, ties going to the smallest text.  ``repair`` is
    'none', 'spelling', 'filled' or, where nothing is known, 'unresolved'.
    """
    products = current_categories(catalog).withColumn("known", folded(F.col("category"))).where(F.col("known").isNotNull())
    spellings = products.groupBy("known", F.trim("category").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.groupBy("known").agg(F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("spelling"))
    of_product = products.join(spellings, "known").select("product_id", F.col("spelling").alias("_product"))
    own = spellings.select(F.col("known").alias("_folded"), F.col("spelling").alias("_own"))
    sales = distinct_sales(transactions).withColumn("_folded", folded(F.col("category")))
    found = sales.join(own, "_folded", "left").join(of_product, "product_id", "left")
    repair = (F.when(F.col("_own") == F.col("category"), "none").when(F.col("_own").isNotNull(), "spelling")
              .when(F.col("_product").isNotNull(), "filled").otherwise("unresolved"))
    return found.withColumn("repair", repair).withColumn("category", F.coalesce("_own", "_product", "category")).select(
        *transactions.columns, "repair")


SALES_CATEGORY_REPAIR_SQL = """
WITH c AS (SELECT DISTINCT ON (product_id) product_id, nullif(lower(trim(category)), '') AS k, trim(category) AS t
           FROM product_catalog ORDER BY product_id, line_no DESC),
s AS (SELECT k, first(t ORDER BY n DESC, t) AS t FROM (SELECT k, t, count(*) AS n FROM c WHERE k IS NOT NULL GROUP BY 1, 2)
      GROUP BY 1),
x AS (SELECT DISTINCT ON (transaction_id) transaction_id, product_id, category FROM store_transactions)
SELECT transaction_id, coalesce(o.t, p.t, x.category) AS category,
       CASE WHEN o.t = x.category THEN 'none' WHEN o.t IS NOT NULL THEN 'spelling' WHEN p.t IS NOT NULL THEN 'filled'
            ELSE 'unresolved' END AS repair
FROM x LEFT JOIN s o ON lower(trim(x.category)) = o.k LEFT JOIN c ON x.product_id = c.product_id LEFT JOIN s p ON c.k = p.k
"""


def sales_category_repair_job(transactions: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write ``out``/repaired and, for review, ``out``/unresolved; returns the category and repair of each sale."""
    spark = transactions.sparkSession
    repaired_sales(transactions, catalog).write.mode("errorifexists").parquet(out + "/repaired")
    repaired = spark.read.parquet(out + "/repaired")
    repaired.where("repair = 'unresolved'").drop("repair").write.mode("errorifexists").parquet(out + "/unresolved")
    return repaired.select("transaction_id", "category", "repair")


# ---------------------------------------------------------------- restatements

def daily_revenue_restatements(transactions: DataFrame) -> DataFrame:
    """Per sale date, the sales and revenue known at the end of each day on which more of its sales arrived."""
    sales = distinct_sales(transactions.where(F.col("transaction_ts").isNotNull() & F.col("revenue").isNotNull()))
    arrived = sales.groupBy(F.to_date("transaction_ts").alias("sale_date"), F.to_date("ingested_at").alias("known_on")).agg(
        F.count(F.lit(1)).alias("new_sales"), money_total(F.sum("revenue")).alias("new_revenue"))
    by_day = Window.partitionBy("sale_date").orderBy("known_on")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select(
        "sale_date", "known_on", F.sum("new_sales").over(so_far).alias("sales"),
        money_total(F.sum("new_revenue").over(so_far)).alias("revenue"),
        F.when(F.row_number().over(by_day) > 1, F.col("new_revenue")).alias("revenue_change"))


DAILY_REVENUE_RESTATEMENTS_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, CAST(transaction_ts AS DATE) AS sale_date, CAST(ingested_at AS DATE) AS known_on,
                  revenue FROM store_transactions WHERE transaction_ts IS NOT NULL AND revenue IS NOT NULL),
k AS (SELECT DISTINCT sale_date, known_on FROM s),
t AS (SELECT k.sale_date, k.known_on, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM k JOIN s ON s.sale_date = k.sale_date AND s.known_on <= k.known_on GROUP BY 1, 2)
SELECT *, CAST(revenue - lag(revenue) OVER (PARTITION BY sale_date ORDER BY known_on) AS DECIMAL(38,2)) AS revenue_change FROM t
"""


def run_sales_category_repair_job(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return sales_category_repair_job(store.transactions, store.catalog, run_folder(spark, "sales_category_repair_job"))


def run_daily_revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_restatements(Store(spark, root).transactions)
