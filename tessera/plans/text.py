"""Review text jobs: repairing mis-decoded characters and a sentiment classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

TEXT_COLUMNS = ["product_title", "review_headline", "review_body"]


def repair_misdecoded_text(spark: SparkSession, base: str) -> DataFrame:
    """Review titles, headlines and bodies with mis-decoded characters restored, one row per review row.

    Only rows whose text shows a mis-decoded sequence go through the Python
    helper; Spark would otherwise evaluate it for every row even inside a
    conditional. The other rows pass through unchanged on the JVM, and the
    two parts are stacked again.
    """
    from functools import reduce

    from tessera.functions.text_repair import MOJIBAKE_HINT, repair_value_column

    reviews = read_table(spark, base, "product_reviews").select("review_id", *TEXT_COLUMNS)
    hint = F.coalesce(reduce(lambda a, b: a | b, [F.col(c).rlike(MOJIBAKE_HINT) for c in TEXT_COLUMNS]), F.lit(False))
    suspect = reviews.where(hint)
    fixed = suspect.select(
        "review_id", *[repair_value_column(c).alias(c) for c in TEXT_COLUMNS], *[F.col(c).alias(f"_{c}") for c in TEXT_COLUMNS]
    )
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TEXT_COLUMNS])
    repaired = fixed.select("review_id", *TEXT_COLUMNS, changed.alias("repaired"))
    untouched = reviews.where(~hint).select("review_id", *TEXT_COLUMNS, F.lit(False).alias("repaired"))
    return repaired.unionByName(untouched)


HELD_OUT_BUCKETS = 5


def held_out(review_id: str = "review_id"):
    """A fixed fifth of reviews chosen from the review id alone; copies land on one side."""
    return F.pmod(F.xxhash64(F.col(review_id)), F.lit(HELD_OUT_BUCKETS)) == 0


def review_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Train a sentiment classifier on review text and stars, and score every review.

    Copies of a review are folded first. Headline and body are tokenised and
    hashed into TF-IDF word features; the star rating (or its absence) is a
    one-hot feature. A logistic regression with class weights (so the
    smaller class counts as much as the larger) is trained on reviews
    outside the held-out fifth. Every distinct review is scored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, OneHotEncoder, RegexTokenizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    reviews = read_table(spark, base, "product_reviews")
    once = reviews.groupBy("review_id").agg(
        F.max("review_headline").alias("headline"),
        F.max("review_body").alias("body"),
        F.max("star_rating").alias("stars"),
        F.max("sentiment").alias("sentiment"),
    )
    data = once.select(
        "review_id",
        F.concat_ws(" ", F.coalesce("headline", F.lit("")), F.coalesce("body", F.lit(""))).alias("text"),
        F.coalesce(F.col("stars"), F.lit(0)).cast("double").alias("stars"),
        (F.col("sentiment") == "positive").cast("double").alias("label"),
        held_out().alias("held_out"),
    )
    train = data.where(~F.col("held_out"))
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(counts.values())
    weight = F.when(F.col("label") == 1.0, F.lit(total / (2.0 * counts.get(1.0, 1)))).otherwise(
        F.lit(total / (2.0 * counts.get(0.0, 1)))
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 17),
            IDF(inputCol="tf_words", outputCol="idf_words", minDocFreq=2),
            OneHotEncoder(inputCol="stars", outputCol="star_vec", dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=["idf_words", "star_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train.withColumn("weight", weight))
    scored = model.transform(data)
    score = vector_to_array("probability")[1]
    return scored.select(
        "review_id",
        F.when(score >= 0.5, F.lit("positive")).otherwise(F.lit("negative")).alias("predicted"),
        score.alias("score"),
        "held_out",
    )
