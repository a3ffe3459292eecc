"""Learned views of the store: engagement segments, purchase propensity,
product recommendations and a revenue forecast.

The heavy lifting stays in Spark: features are aggregations, k-means is a
loop of DataFrame passes over a checkpointed feature table (only the k
centres travel to the driver), and the classifier and recommender are
Spark MLlib estimators.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, money_total, ntz_literal
from storepulse.operators.tables import bucket_of
from storepulse.plans.catalog import catalog_current
from storepulse.plans.quality import category_spellings
from storepulse.session import ensure_checkpoint_dir
from storepulse.sources.tables import Store

FEATURES = ["x1", "x2", "x3"]


# ---------------------------------------------------------------- segments

def engagement_features(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user in either table: x1 = ln(1+actions), x2 = ln(1+sale rows),
    x3 = ln(1 + max(0, exact revenue))."""
    acts = (activity.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("actions")))
    sales = (transactions.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("sale_rows"),
                                     F.sum("revenue").alias("revenue")))
    both = acts.join(sales, "user_id", "full")
    spend = F.greatest(F.coalesce(F.col("revenue"), F.lit(0)).cast("double"), F.lit(0.0))
    return both.select(
        "user_id",
        F.log1p(F.coalesce("actions", F.lit(0)).cast("double")).alias("x1"),
        F.log1p(F.coalesce("sale_rows", F.lit(0)).cast("double")).alias("x2"),
        F.log1p(spend).alias("x3"))


def _sq_dist(centre: tuple[float, ...]) -> Column:
    return sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, centre))


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre (ties to the lower index)."""
    dists = [_sq_dist(c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr


def _means(assigned: DataFrame, k: int) -> dict[int, tuple[tuple[float, ...], int]]:
    rows = (assigned.groupBy("segment")
            .agg(*[F.avg(f).alias(f) for f in FEATURES], F.count(F.lit(1)).alias("n")).collect())
    return {r["segment"]: (tuple(r[f] for f in FEATURES), r["n"]) for r in rows if r["segment"] < k}


def _seed_centres(features: DataFrame, k: int, seed: int) -> list[tuple[float, ...]]:
    """Centres of Spark's own k-means over all users; fewer than ``k`` when points repeat."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points)
    return [tuple(float(v) for v in c) for c in model.clusterCenters()]


def kmeans_fixed_point(features: DataFrame, k: int = 4, max_passes: int = 1000,
                       tol: float = 1e-12, seed: int = 7) -> list[tuple[float, ...]]:
    """Lloyd's k-means to a fixed point over a (user_id, x1, x2, x3) table.

    Starts from a k-means over the whole table that stops when its centres
    barely move; each further pass is one aggregation over the table.  A
    segment left empty moves to the point farthest from its centre, or is
    dropped when every point lies on a centre.  Raises when ``max_passes``
    passes reach no fixed point.  Returns the centres ordered by x1+x2+x3,
    least engaged first.
    """
    centres = _seed_centres(features, k, seed)
    for _ in range(max_passes):
        assigned = features.withColumn("segment", _nearest(centres))
        found = _means(assigned, len(centres))
        new = [found[i][0] for i in sorted(found)]
        if len(found) < len(centres):
            own = F.least(*[_sq_dist(c) for c in centres])
            far = (assigned.withColumn("_d", own)
                   .agg(F.max_by(F.struct(*FEATURES), "_d").alias("p"), F.max("_d").alias("d")).first())
            centres = new + [tuple(far["p"])] if far["d"] > 0 else new
            continue
        moved = max(math.dist(a, b) for a, b in zip(centres, new))
        centres = new
        if moved <= tol * (1.0 + max(math.hypot(*c) for c in centres)):
            return sorted(centres, key=sum)
    raise RuntimeError(f"k-means reached no fixed point in {max_passes} passes")


def user_engagement_segments(activity: DataFrame, transactions: DataFrame, k: int = 4) -> DataFrame:
    """Every user assigned to one of ``k`` engagement segments, with its centre."""
    spark = activity.sparkSession
    ensure_checkpoint_dir(spark)
    features = engagement_features(activity, transactions).checkpoint().persist()
    centres = kmeans_fixed_point(features, k)
    assigned = features.withColumn("segment", _nearest(centres).cast("int"))
    def centre_of(j: int) -> Column:
        return F.element_at(F.array(*[F.lit(c[j]) for c in centres]), F.col("segment") + 1)

    return assigned.select("user_id", "segment", *[centre_of(j).alias(f"c{j + 1}") for j in range(3)])


# ---------------------------------------------------------------- propensity

PROPENSITY_CUTOFF = dt.datetime(2026, 6, 1)


def propensity_features(activity: DataFrame, transactions: DataFrame,
                        cutoff: dt.datetime = PROPENSITY_CUTOFF) -> DataFrame:
    """Per user active before ``cutoff``: behaviour before it, and the label.

    label is 1 when the user has a sale on or after the cut-off.  Features use
    only rows whose event time is before the cut-off.
    """
    cut = ntz_literal(cutoff)
    kind = activity_kind(F.col("activity_type"))
    before = activity.where(F.col("user_id").isNotNull() & (F.col("activity_ts") < cut))
    acts = before.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(kind == "Browse").alias("browses"),
        F.count_if(kind == "AddToCart").alias("carts"),
        F.count_if(kind == "Purchase").alias("purchase_actions"),
        F.count_distinct(F.to_date("activity_ts")).alias("active_days"),
        F.max("activity_ts").alias("last_seen"))
    sales = transactions.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull())
    bought = sales.groupBy("user_id").agg(
        F.count_if(F.col("transaction_ts") < cut).alias("sales_before"),
        F.coalesce(F.sum(F.when(F.col("transaction_ts") < cut, F.col("revenue"))), F.lit(0))
         .alias("revenue_before"),
        F.max(F.when(F.col("transaction_ts") < cut, F.col("transaction_ts"))).alias("last_sale"),
        (F.count_if(F.col("transaction_ts") >= cut) > 0).cast("int").alias("label"))

    def days(c: str) -> Column:
        return F.coalesce(F.timestamp_diff("DAY", F.col(c), cut), F.lit(365)).cast("double")

    users = acts.join(bought, "user_id", "left")
    return users.select(
        "user_id",
        F.coalesce("label", F.lit(0)).cast("int").alias("label"),
        *[F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(c)
          for c in ("actions", "browses", "carts", "purchase_actions", "active_days", "sales_before")],
        F.log1p(F.greatest(F.coalesce(F.col("revenue_before"), F.lit(0)).cast("double"), F.lit(0.0)))
         .alias("revenue_before"),
        F.log1p(days("last_seen")).alias("days_since_seen"),
        F.log1p(days("last_sale")).alias("days_since_sale"))


def purchase_propensity(activity: DataFrame, transactions: DataFrame,
                        cutoff: dt.datetime = PROPENSITY_CUTOFF) -> DataFrame:
    """Each user's probability of buying after ``cutoff``, from a logistic regression.

    The model is fitted on all users with their labels; with an intercept and
    no penalty, its mean probability equals the share of buyers.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    ensure_checkpoint_dir(activity.sparkSession)
    data = propensity_features(activity, transactions, cutoff).checkpoint()
    inputs = [c for c in data.columns if c not in ("user_id", "label")]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(data)
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                               regParam=0.0).fit(assembled)
    scored = model.transform(assembled)
    return scored.select("user_id", F.get(vector_to_array("probability"), 1).alias("probability"),
                         "label")


# ---------------------------------------------------------------- recommendations

# Implicit-feedback weight of each kind of signal for a (user, product) pair.
SIGNAL_WEIGHTS = {"Browse": 1.0, "AddToCart": 3.0, "Purchase": 5.0, "sale": 5.0}

ID_BUCKETS = 1024


def preference_signals(activity: DataFrame, transactions: DataFrame, catalog: DataFrame,
                       before: dt.datetime | None = None) -> DataFrame:
    """Summed implicit-feedback weight per (user, catalogued product).

    With ``before``, only actions and sales with an earlier event time count.
    """
    if before is not None:
        activity = activity.where(F.col("activity_ts") < ntz_literal(before))
        transactions = transactions.where(F.col("transaction_ts") < ntz_literal(before))
    kind = activity_kind(F.col("activity_type"))
    weight = F.coalesce(*[F.when(kind == k, F.lit(w)) for k, w in SIGNAL_WEIGHTS.items() if k != "sale"],
                        F.lit(0.0))
    acts = (activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id", weight.alias("w")))
    sold = (transactions.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id", F.lit(SIGNAL_WEIGHTS["sale"]).alias("w")))
    products = catalog_current(catalog).select("product_id")
    return (acts.unionByName(sold).groupBy("user_id", "product_id").agg(F.sum("w").alias("weight"))
            .where(F.col("weight") > 0)
            .join(products, "product_id", "left_semi"))


def dense_ids(ids: DataFrame, column: str, dense: str) -> DataFrame:
    """Each distinct id with a whole number from 0 up, without gaps, as ``dense``.

    Ids are numbered within hash buckets, each starting where the one before
    ends, so no task sorts them all.
    """
    hashed = ids.select(column).distinct().withColumn("_bucket", bucket_of([column], ID_BUCKETS))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return (hashed.withColumn("_place", place).join(F.broadcast(starts), "_bucket")
            .select(column, (F.col("_start") + F.col("_place")).cast("int").alias(dense)))


def product_recommendations(activity: DataFrame, transactions: DataFrame, catalog: DataFrame,
                            k: int = 10, rank: int = 16, max_iter: int = 10, seed: int = 7,
                            before: dt.datetime | None = None) -> DataFrame:
    """The ``k`` catalog products each user is most likely to buy.

    Implicit-feedback ALS over browsing, carting and buying signals.  ALS
    ranks the items for all users block by block and keeps a bounded top-k per
    user, so the full user x product grid is never materialised.
    """
    from pyspark.ml.recommendation import ALS

    ensure_checkpoint_dir(activity.sparkSession)
    pairs = preference_signals(activity, transactions, catalog, before).checkpoint()
    # ALS takes 32-bit ids only.
    users = dense_ids(pairs, "user_id", "user").checkpoint()
    items = dense_ids(pairs, "product_id", "item").checkpoint()
    signals = pairs.join(users, "user_id").join(items, "product_id").select("user", "item", "weight")
    als = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop",
              checkpointInterval=5)
    model = als.fit(signals)
    recs = model.recommendForAllUsers(k)
    ranked = recs.select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return (ranked.withColumn("item", F.col("rec.item")).join(users, "user").join(items, "item")
            .select("user_id", (F.col("pos") + 1).alias("rank"), "product_id", F.col("rec.rating").alias("score")))


# ---------------------------------------------------------------- forecast

def daily_revenue_forecast(transactions: DataFrame, horizon_days: int = 14, half_life_weeks: float = 2.0,
                           as_of: dt.date | None = None) -> DataFrame:
    """Daily revenue per category for ``horizon_days`` after the last sale date.

    With ``as_of`` only sales up to that date are used and the forecast starts
    the day after it (for back-testing against what happened).

    A seasonal mean: each forecast day gets the category's weighted mean
    revenue on the same weekday over all weeks of data, a day's weight halving
    every ``half_life_weeks`` and days without sales counting as zero.  Categories are the majority spelling of each
    trimmed, case-folded group, so stray spellings join their category.
    """
    rows = transactions.where(F.col("transaction_ts").isNotNull() & F.col("category").isNotNull()
                              & F.col("revenue").isNotNull())
    if as_of is not None:
        rows = rows.where(F.to_date("transaction_ts") <= F.lit(as_of))
    spellings = category_spellings(transactions)
    names = spellings.where("is_majority").select("canonical", F.col("spelling").alias("name"))
    spelled = (spellings.select("canonical", F.col("spelling").alias("category"))
               .join(names, "canonical").select("category", "name"))
    daily = (rows.groupBy("category", F.to_date("transaction_ts").alias("sale_date"))
             .agg(F.sum("revenue").alias("revenue"))
             .join(spelled, "category")
             .groupBy(F.col("name").alias("category"), "sale_date").agg(F.sum("revenue").alias("revenue")))
    last = daily.select(F.max("sale_date")).scalar()
    first = daily.select(F.min("sale_date")).scalar()
    decay = 0.5 ** (1.0 / half_life_weeks)
    days_ago = F.datediff(last, F.col("sale_date"))
    weighted = F.col("revenue").cast("double") * F.pow(F.lit(decay), F.floor(days_ago / 7))
    # All days of one weekday lie whole weeks apart, so their weights are a geometric series.
    n_weeks = F.floor((F.datediff(last, first) - F.first(F.pmod(days_ago, F.lit(7)))) / 7) + 1
    weights = (1 - F.pow(F.lit(decay), n_weeks)) / (1 - decay)
    seasonal = (daily.groupBy("category", F.weekday("sale_date").alias("wd"))
                .agg((F.sum(weighted) / weights).alias("mean_revenue")))
    horizon = (daily.select("category").distinct()
               .select("category", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
                       .alias("forecast_date")))
    return (horizon.join(seasonal, (horizon.category == seasonal.category)
                         & (F.weekday(horizon.forecast_date) == seasonal.wd), "left")
            .select(horizon.category, "forecast_date",
                    money_total(F.coalesce(seasonal.mean_revenue, F.lit(0))).alias("forecast_revenue")))


def run_user_engagement_segments(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return user_engagement_segments(s.activity, s.transactions)


def run_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return purchase_propensity(s.activity, s.transactions)


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return product_recommendations(s.activity, s.transactions, s.catalog)


def run_daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_forecast(Store(spark, root).transactions)
