"""Predict the category of cookies that the curated registry doesn't know.

Several things hint at a cookie's category: what the consent platform says
about its name, its vendor, and how the name begins. Each hint votes for the
category that most registered cookies with the same hint have. How far a kind
of hint can be trusted is measured on registered cookies whose own category
is held back, and the most trusted hint decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 10
ALL = -1  # the model that holds nothing back
DOUBT = 5


def known_categories(registry: DataFrame) -> DataFrame:
    """Registered names with a category other than 'Unknown', lower-cased: (cookie_name, category, fold)."""
    category = F.lower("category_name")
    fold = F.pmod(F.xxhash64("cookie_name"), F.lit(FOLDS)).cast("int")
    return registry.where(category != "unknown").select("cookie_name", category.alias("category"), fold.alias("fold"))


def platform_categories(inventory: DataFrame) -> DataFrame:
    """The consent platform's most frequent known category per cookie name: (cookie_name, platform)."""
    known = inventory.where("output_default_category != 'Unknown'")
    counts = known.groupBy(F.col("output_cookie_name").alias("cookie_name"), F.col("output_default_category").alias("platform")).count()
    return counts.groupBy("cookie_name").agg(F.min(F.struct(-F.col("count"), "platform"))["platform"].alias("platform"))


def hints(names: DataFrame, platform: DataFrame, vendors: DataFrame) -> DataFrame:
    """What is known about each cookie name: (cookie_name, kind, value).

    Besides platform category and vendor, these are the name without a
    trailing number or hexadecimal code, its first word, and an empty hint that
    all cookies share.
    """
    rows = names.join(platform, "cookie_name", "left").join(vendors, "cookie_name", "left")
    name = F.lower("cookie_name")
    values = {
        "platform": F.lower("platform"),
        "vendor": F.col("cookie_vendor"),
        "stem": F.regexp_replace(name, r"[-_.]*[0-9a-f]*[0-9][0-9a-f]*$", ""),
        "word": F.regexp_extract(name, "^[-_.]*[^-_.0-9]+", 0),
        "none": F.lit(""),
    }
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    return rows.select("cookie_name", F.inline(kinds)).where("value != '' OR kind = 'none'")


def _votes(known: DataFrame, hinted: DataFrame) -> DataFrame:
    """Per model and hint, the most frequent category and how clear the vote is: (model, kind, value, vote, clarity)."""
    models = F.explode(F.array(*map(F.lit, range(ALL, FOLDS)))).alias("model")
    rows = known.join(hinted, "cookie_name").select("*", models).where("model != fold")
    counts = rows.groupBy("model", "kind", "value", "category").count()
    found = counts.groupBy("model", "kind", "value").agg(F.sum("count").alias("n"), F.max(F.struct("count", "category")).alias("top"))
    clarity = F.struct(F.least(F.floor(F.log2("n")), F.lit(4)).alias("size"), F.floor(4 * F.col("top.count") / F.col("n")).alias("share"))
    return found.select("model", "kind", "value", F.col("top.category").alias("vote"), clarity.alias("clarity"))


def _decided(votes: DataFrame, trust: DataFrame) -> DataFrame:
    """The vote of each cookie's most trusted hint: (cookie_name, category, confidence)."""
    best = F.max(F.struct("confidence", "kind", "vote"))
    rows = votes.join(trust, ["kind", "clarity"]).groupBy("cookie_name").agg(best.alias("best"))
    return rows.select("cookie_name", F.col("best.vote").alias("category"), F.col("best.confidence").alias("confidence"))


def predict_categories(names: DataFrame, known: DataFrame, platform: DataFrame, vendors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Categories of the ``names`` that aren't in ``known``, and how well registered names are predicted.

    The first table has (cookie_name, category, confidence); without known
    names it is empty. The second has one row: the number of registered names,
    the share of them predicted right from the other nine tenths, and the mean
    confidence of those predictions.
    """
    registered = hints(known.select("cookie_name"), platform, vendors)
    votes = _votes(known, registered)
    held_back = known.join(registered, "cookie_name").withColumn("model", F.col("fold")).join(votes, ["model", "kind", "value"])
    right = (F.col("vote") == F.col("category")).cast("double")
    usual = held_back.where("kind = 'none'").agg(F.avg(right)).first()[0] or 0.0
    trust = held_back.groupBy("kind", "clarity").agg(F.sum(right).alias("right"), F.count("*").alias("n"))
    trust = trust.select("kind", "clarity", ((F.col("right") + DOUBT * usual) / (F.col("n") + DOUBT)).alias("confidence"))

    unknown = names.where("cookie_name IS NOT NULL").distinct().join(known, "cookie_name", "left_anti")
    own = hints(unknown, platform, vendors).join(votes.where(F.col("model") == ALL), ["kind", "value"])
    checked = _decided(held_back.select("cookie_name", "kind", "clarity", "vote"), trust)
    checked = checked.join(known.select("cookie_name", F.col("category").alias("real")), "cookie_name")
    quality = checked.agg(
        F.count("*").alias("n_names"), F.avg((F.col("category") == F.col("real")).cast("double")).alias("share_right"), F.avg("confidence").alias("mean_confidence")
    )
    return _decided(own, trust), quality
