"""Forecast next week's unit sales per SKU.

Each SKU's share of chain-wide sales is exponentially smoothed and applied to the chain's latest weekly total,
so that seasonal promotions are not mistaken for a SKU-level trend. Absolute error is minimised by the median,
which for small counts is an integer slightly below the mean. The decay and rounding offset are tuned by
backtesting on every past week. Errors are integers, so model selection never depends on summation order.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.session import checkpoint

BASELINE_WEEKS = 4
DECAYS = (0.2, 0.3, 0.4, 0.5, 0.6, 0.8)
OFFSETS = (0.1, 0.3, 0.5)


@dataclass(frozen=True)
class ExponentialSmoother:
    """Exponential smoothing with a weekly ``decay`` factor. The forecast is ``floor(mean + offset)``."""

    decay: float
    offset: float

    def settings(self, chain_units: list[int]) -> Column:
        """Return a struct of the parameters and the weekly ``scales`` that convert a SKU's smoothed units to a mean."""
        scales, smoothed, level = [0.0], 0.0, 0
        for units in chain_units:
            smoothed = smoothed * self.decay + units
            level = units or level
            scales.append(level / smoothed if smoothed > 1e-300 else 0.0)
        scales_sql = ", ".join(f"{scale!r}D" for scale in scales)
        return F.expr(
            f"struct({self.decay}D AS decay, {self.offset}D AS offset, array({scales_sql}) AS scales)"
        )


def aggregate_weekly_units(sale_lines: DataFrame, test_start: date) -> DataFrame:
    """Sum ``units`` per SKU for each ``week`` with sales. The test week is 0, and earlier weeks are negative."""
    week = F.floor(F.datediff("transaction_date", F.lit(test_start)) / 7).cast("int")
    lines_with_week = (
        sale_lines.dropna(subset="sku_id")
        .withColumn("week", week)
        .filter(F.col("week") <= 0)
    )
    return lines_with_week.groupBy("sku_id", "week").agg(F.sum("units").alias("units"))


def fit(histories: DataFrame, chain_units: list[int]) -> ExponentialSmoother:
    """Grid search for the smoother with the lowest total absolute error over all past weeks."""
    candidates = [
        ExponentialSmoother(decay, offset) for decay in DECAYS for offset in OFFSETS
    ]
    param_grid = F.array([candidate.settings(chain_units) for candidate in candidates])
    trials = histories.select(
        "past", F.posexplode(param_grid).alias("number", "smoother")
    )
    best = (
        trials.groupBy("number")
        .agg(F.sum(_backtest_smoother()["error"]).alias("error"))
        .orderBy("error", "number")
        .first()
    )
    return candidates[best.number if best else len(candidates) // 2]


def forecast_demand(sale_lines: DataFrame, test_start: date) -> DataFrame:
    """Return the forecast, four-week average baseline and actual units for the week starting on ``test_start``.

    Only SKUs sold in the four baseline weeks are included. The model is trained on every earlier week in which the
    chain had sales, and uses no data from ``test_start`` onwards.
    """
    weekly_units = checkpoint(aggregate_weekly_units(sale_lines, test_start))
    chain_by_week = dict(
        sorted(
            weekly_units.filter(F.col("week") < 0)
            .groupBy("week")
            .agg(F.sum("units"))
            .collect()
        )
    )
    chain_units = list(chain_by_week.values())
    units_by_week = F.map_from_entries(F.collect_list(F.struct("week", "units")))
    sku_sales = weekly_units.groupBy("sku_id").agg(
        (
            F.sum(F.when(F.col("week").between(-BASELINE_WEEKS, -1), F.col("units")))
            / BASELINE_WEEKS
        ).alias("baseline"),
        units_by_week.alias("sold"),
    )
    past_units = F.transform(
        F.lit(list(chain_by_week)).cast("array<int>"), lambda week: F.col("sold")[week]
    )
    histories = checkpoint(sku_sales.withColumn("past", past_units))
    recent_skus = histories.dropna(subset="baseline")
    return recent_skus.withColumn(
        "smoother", fit(histories, chain_units).settings(chain_units)
    ).select(
        "sku_id",
        F.col("baseline").alias("baseline_units"),
        F.zeroifnull(F.col("sold")[0]).alias("actual_units"),
        _backtest_smoother()["forecast"].cast("double").alias("forecast_units"),
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    errors = [
        sum_or_zero(F.abs(F.col(f"{name}_units") - F.col("actual_units"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    return forecast.agg(F.count("*").alias("skus"), *errors)


def _backtest_smoother() -> Column:
    """Backtest ``smoother`` on a SKU's ``past`` weeks, oldest first, returning total ``error`` and next ``forecast``.

    As in the test week, an error only counts if the SKU had sales in the preceding four weeks.
    """
    smoother = F.col("smoother")

    def predict(state: Column) -> Column:
        return F.floor(
            state["smoothed"] * smoother["scales"][state["weeks"]] + smoother["offset"]
        )

    def update_state(state: Column, raw_units: Column) -> Column:
        units = F.zeroifnull(raw_units)
        abs_error = F.when(
            state["idle_weeks"] < BASELINE_WEEKS, F.abs(predict(state) - units)
        ).otherwise(0)
        return F.struct(
            (state["weeks"] + 1).alias("weeks"),
            F.when(raw_units.isNull(), state["idle_weeks"] + 1)
            .otherwise(0)
            .alias("idle_weeks"),
            (state["smoothed"] * smoother["decay"] + units).alias("smoothed"),
            (state["error"] + abs_error).alias("error"),
        )

    def build_result(state: Column) -> Column:
        return F.struct(state["error"].alias("error"), predict(state).alias("forecast"))

    initial_state = F.expr(
        f"struct(0 AS weeks, {BASELINE_WEEKS} AS idle_weeks, 0D AS smoothed, 0L AS error)"
    )
    return F.aggregate("past", initial_state, update_state, build_result)
