"""How far the sources of each language differ in their words.

CountVectorizer finds the frequent terms and turns documents into exact sparse
count vectors.  Their sums by language and source give every term a smoothed share
of the source's words, and shares are compared by a symmetric divergence.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import broadcast_if_small, read_documents, saved
from storepulse.llm.exact_dedup import ascii_lower

# What stands between terms: all ASCII characters but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
ALL_TERMS = 2**31 - 1
# Shares are parts of this number.
WHOLE = 1_000_000_000


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * terms)), exact for any count."""
    return F.call_function("div", F.lit(WHOLE) * (count + 2).cast("decimal(20,0)"),
                           (total + 2 * terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q) ** 2 / (p + q)) of two shares."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """(group, index, documents, count) of each group's terms, and (index, term) of all terms.

    ``docs`` hold group and text.  One CountVectorizer serves all languages: a term
    that ``min_documents`` documents of a language have, so many of all documents
    have.  The empty term around separators is no term; a few documents of it alone
    keep the vocabulary from being empty.
    """
    spark = docs.sparkSession
    cut = docs.select("group", F.split(ascii_lower(F.col("text")), SEPARATORS).alias("terms"))
    blank = spark.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_documents),
                            vocabSize=ALL_TERMS).fit(cut.select("terms").unionByName(blank))
    vocabulary = spark.createDataFrame(list(enumerate(model.vocabulary)), "index int, term string")
    blank_at = model.vocabulary.index("")
    vector = F.unwrap_udt("counts")
    entries = F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("count")))
    sums = (model.transform(cut).select("group", entries.alias("entry"))
            .select("group", "entry.index", "entry.count").filter(F.col("index") != blank_at)
            .groupBy("group", "index").agg(F.sum("count").cast("long").alias("count"), F.count("*").alias("documents")))
    return sums, vocabulary


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every (lang, source) group with the other sources of its language and with the whole language.

    Returns lang, source, part, item, value, rank.  Part 'pair' has a row for
    each other source, its value the divergence summed over the language's kept
    terms, those that ``min_documents`` of its documents have.  Part 'term' has the
    ``top_terms`` terms that the group uses more than its language does.  Higher
    values rank first, then smaller items.

    Null text, lang and source count as empty, and repeated rows count each.  A
    group without terms has pairs all the same; a language of one source has
    none.  An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Groups and languages go by number; a language has the least number of its groups.
    names = saved(rows.select("lang", "source").distinct().withColumn("group", F.monotonically_increasing_id()))
    names = saved(names.withColumn("tongue", F.min("group").over(Window.partitionBy("lang"))))
    small = names.count()
    sums, vocabulary = term_counts(rows.join(broadcast_if_small(names, small), ["lang", "source"]).select("group", "text"),
                                   min_documents)
    sums = saved(sums.join(broadcast_if_small(names.select("group", "tongue"), small), "group"))
    kept = (sums.groupBy("tongue", "index").agg(F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"))
            .filter(F.col("documents") >= min_documents).drop("documents"))
    counts = saved(sums.drop("documents").join(kept, ["tongue", "index"]))

    langs = kept.groupBy("tongue").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("group").agg(F.sum("count").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (names.join(totals, "group", "left").join(langs, "tongue", "left")
              .select("group", "tongue", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")])
              # The share of a term that the group does not have.
              .withColumn("base", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms")))))
    groups = saved(groups)
    shares = saved(counts.join(broadcast_if_small(groups.drop("tongue"), small), "group").select(
        "group", "tongue", "index", "base", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q")))

    others = names.select(F.col("group").alias("other"), F.col("source").alias("item"))
    pairs = _pairs(groups, shares).join(others, "other").select("group", F.lit("pair").alias("part"), "item", "value")
    # All terms of the highest values, ties included, then their texts decide.
    more = shares.filter("p > q").select("group", "index", divergence(F.col("p"), F.col("q")).alias("value"))
    more = more.withColumn("place", F.rank().over(Window.partitionBy("group").orderBy(F.desc("value"))))
    terms = (more.filter(F.col("place") <= top_terms).join(vocabulary, "index")
             .select("group", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy("group", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(order))
    return (ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top_terms)).join(names, "group")
            .select("lang", "source", "part", "item", "value", "rank"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(group, other, value): the divergence of every ordered pair of a language's groups.

    A pair's sum starts as if neither had any term, and is then set right for the
    terms that the first has, that the second has, and that both have.
    """
    p, base, q, other_base = F.col("p"), F.col("base"), F.col("other_p"), F.col("other_base")
    second = groups.select("tongue", F.col("group").alias("other"), F.col("base").alias("other_base"))
    apart = F.col("group") != F.col("other")
    none = (groups.join(second, "tongue").filter(apart)
            .select("group", "other", F.coalesce(F.col("terms") * divergence(base, other_base), F.lit(0)).alias("value")))
    # Many terms of a group have equal shares.
    alike = shares.groupBy("tongue", "group", "base", "p").agg(F.count("*").alias("n"))
    one = (alike.join(second, "tongue").filter(apart)
           .select("group", "other", (F.col("n") * (divergence(p, other_base) - divergence(base, other_base))).alias("value")))
    held = shares.select("tongue", "index", F.col("group").alias("other"), F.col("base").alias("other_base"),
                         F.col("p").alias("other_p"))
    both = (shares.join(held, ["tongue", "index"]).filter(F.col("group") < F.col("other")).groupBy("group", "other")
            .agg(F.sum(divergence(p, q) - divergence(p, other_base) - divergence(base, q) + divergence(base, other_base))
                 .alias("value")))
    flipped = [part.select(F.col("other").alias("group"), F.col("group").alias("other"), "value") for part in (one, both)]
    pairs = none
    for part in (one, both, *flipped):
        pairs = pairs.unionByName(part)
    return pairs.groupBy("group", "other").agg(F.sum("value").alias("value"))


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every source of the documents compared with the others of its language."""
    return audit(read_documents(spark, root))
