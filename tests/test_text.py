"""Text repair round trips and the sentiment classifier's held-out quality."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text_repair import repair_text, repair_value
from tessera.plans.text import review_sentiment_model

# Made-up review snippets with non-ASCII letters and typographic quotes.
CLEAN = ["Café style, don’t miss", "naïve “quotes” — ok", "plain ascii", "Ærø 5€ façade", "日本語 テキスト"]


def _misdecode(text: str) -> str:
    return text.encode("utf-8").decode("cp1252", errors="strict")


def test_round_trip_restores_what_the_author_wrote(spark):
    broken = []
    for t in CLEAN:
        try:
            broken.append((t, _misdecode(t)))
        except UnicodeDecodeError:
            continue
    df = spark.createDataFrame(broken + [(t, t) for t in CLEAN] + [(None, None)], "good string, bad string")
    for row in df.select("good", repair_text("bad").alias("fixed")).collect():
        assert row.fixed == row.good


def test_helper_leaves_correct_text_alone():
    for t in CLEAN:
        assert repair_value(t) == t
    assert repair_value("CafÃ© style, donâ€™t") == "Café style, don’t"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classifier_held_out_quality(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    scored = review_sentiment_model(spark, base)
    truth = (
        spark.read.parquet(os.path.join(base, "product_reviews.parquet"))
        .groupBy("review_id")
        .agg(F.max("sentiment").alias("label"))
        .select("review_id", F.when(F.col("label") == "negaitve", "negative").otherwise(F.col("label")).alias("label"))
    )
    rows = scored.join(truth, "review_id").collect()
    assert len(rows) == truth.count()
    held = [r for r in rows if r.held_out]
    assert held, "the held-out fifth is empty"
    accuracy = sum(r.predicted == r.label for r in held) / len(held)
    assert accuracy >= 0.85
    for label in ("positive", "negative"):
        of_class = [r for r in held if r.label == label]
        if of_class:
            assert sum(r.predicted == label for r in of_class) / len(of_class) >= 0.6
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_repair_job_matches_helper_on_every_row(spark):
    from tessera.plans.text import TEXT_COLUMNS, repair_misdecoded_text

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    source = spark.read.parquet(os.path.join(base, "product_reviews.parquet")).collect()
    got = repair_misdecoded_text(spark, base).collect()
    assert len(got) == len(source)
    expected = sorted(
        (r.review_id, *[repair_value(r[c]) for c in TEXT_COLUMNS], any(repair_value(r[c]) != r[c] for c in TEXT_COLUMNS))
        for r in source
    )
    assert sorted(tuple(r) for r in got) == expected
    assert any(r.repaired for r in got)
    plan = repair_misdecoded_text(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "Filter" in plan
