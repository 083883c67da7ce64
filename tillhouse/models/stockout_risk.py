"""Predict the probability of a stockout within a week for each in-stock position, using logistic regression.

Stock history is aggregated into weeks aligned to end on the scoring day. The end of each earlier week is a training
example labelled from the following week, so every training label is known by the scoring day.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import POSITION_KEY
from tillhouse.functions.measures import sum_or_zero
from tillhouse.session import checkpoint

STOCK_COLUMNS = ("intransit_qty", "onorder_qty", "receipts_qty")
# Length of the rolling feature window, including the current week.
LOOKBACK_WEEKS = 4

# Round coefficients and scores to this many decimals so that they do not depend on Spark's summation order.
_DECIMALS = 4


def build_weekly_features(stock: DataFrame, scoring_day: date) -> DataFrame:
    """Build ``features`` and a next-week stockout label (``ran_out``) for each position and week that ends in stock.

    Week 0 ends on the scoring day, and earlier weeks are negative.
    """
    inventory_date = F.col("inventory_date")
    onhand = F.col("onhand_qty")
    day_offset = F.datediff(inventory_date, F.lit(scoring_day))
    weekly_stock = (
        stock.filter(inventory_date <= scoring_day + timedelta(weeks=1))
        .groupBy(*POSITION_KEY, F.ceil(day_offset / 7).alias("week"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(onhand == 0).alias("empty_days"),
            (F.max(onhand) - F.min(onhand)).alias("swing"),
            sum_or_zero("receipts_qty").alias("received"),
            *[
                F.max(F.when(day_offset % 7 == 0, F.col(name))).alias(name)
                for name in ("onhand_qty", *STOCK_COLUMNS[:2])
            ],
        )
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("week")
    lookback_window = position_window.rangeBetween(1 - LOOKBACK_WEEKS, 0)
    label_window = position_window.rangeBetween(1, 1)

    def rolling_weekly_avg(name: str) -> Column:
        return (
            F.sum(name).over(lookback_window) * 7 / F.sum("days").over(lookback_window)
        )

    def log_transform(quantity: Column) -> Column:
        return F.log1p(F.greatest(quantity, F.lit(0)))

    features = F.array(
        log_transform(onhand),
        (onhand == 1).cast("double"),
        log_transform(rolling_weekly_avg("swing")),
        log_transform(F.try_divide(rolling_weekly_avg("swing"), onhand)),
        log_transform(F.col("swing")),
        log_transform(rolling_weekly_avg("empty_days")),
        log_transform(rolling_weekly_avg("received")),
        log_transform(F.col("intransit_qty")),
        log_transform(F.col("onorder_qty")),
    )
    label = F.zeroifnull(F.sum("empty_days").over(label_window)) > 0
    examples = weekly_stock.select(
        *POSITION_KEY,
        "week",
        onhand,
        features.alias("features"),
        label.alias("ran_out"),
    )
    return examples.filter((onhand > 0) & (F.col("week") <= 0))


def fit(examples: DataFrame) -> Column:
    """Return the fitted risk as an expression over ``features``, or the smoothed base rate if a class is missing."""
    num_examples, num_stockouts = examples.agg(
        F.count("*"), F.count_if("ran_out")
    ).first()
    if num_stockouts in (0, num_examples):
        return F.lit((num_stockouts + 1) / (num_examples + 2))
    training = examples.select(
        array_to_vector("features").alias("features"), F.col("ran_out").cast("double")
    )
    model = LogisticRegression(labelCol="ran_out", regParam=1e-3, maxIter=50).fit(
        training
    )
    terms = [
        F.col("features")[i] * round(weight, _DECIMALS)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, round(model.intercept, _DECIMALS))))


def score_stockout_risk(stock: DataFrame, scoring_day: date) -> DataFrame:
    """Return the predicted ``risk`` and actual ``ran_out`` label for each position in stock on the scoring day."""
    examples = checkpoint(build_weekly_features(stock, scoring_day))
    risk = F.round(fit(examples.filter(F.col("week") < 0)), _DECIMALS)
    return examples.filter(F.col("week") == 0).select(
        *POSITION_KEY, "onhand_qty", "ran_out", risk.alias("risk")
    )


def compute_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC ``auc``: the probability that a stockout outranks a non-stockout. Ties count half."""
    counts_by_score = scores.groupBy("risk").agg(
        F.count_if("ran_out").alias("out"), F.count_if(~F.col("ran_out")).alias("held")
    )
    # Scores are rounded to four decimals, so this unpartitioned window has at most 10,001 rows.
    negatives_below = F.sum("held").over(Window.orderBy("risk")) - F.col("held") / 2
    return counts_by_score.withColumn("beaten", negatives_below).agg(
        sum_or_zero(F.col("out") + F.col("held")).alias("positions"),
        sum_or_zero("out").alias("ran_out"),
        F.try_divide(
            F.try_divide(F.sum(F.col("out") * F.col("beaten")), F.sum("out")),
            F.sum("held"),
        ).alias("auc"),
    )
