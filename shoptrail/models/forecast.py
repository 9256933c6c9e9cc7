"""Daily revenue forecasting by product category."""

from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.numbers import MONEY_TOTAL_TYPE, mean, sum_money_or_zero
from shoptrail.sources.storage import materialize

# A day counts as a sale day if shop-wide revenue is at least this multiple of the weekday's median nonzero revenue.
_SALE_UPLIFT = 2.5


def category_revenue_forecast(
    purchases: DataFrame, train_start: date, train_end: date, horizon: int = 7
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` (inclusive) and forecast the next ``horizon`` days.

    Daily revenue is modelled as the category's trend times a shop-wide factor that combines weekday seasonality
    with any sale uplift. This lets every day contribute to the trend without clipping outliers. A downward trend is
    damped so that it never crosses zero, and any category with past revenue keeps a positive forecast. The output
    also includes actual revenue and, as a baseline, the category's mean daily revenue.
    """
    day = col("event_date")
    forecast_end = train_end + timedelta(days=horizon)
    is_training = day <= lit(train_end)
    daily_revenue = (
        purchases.filter(
            col("product_category").isNotNull() & day.between(train_start, forecast_end)
        )
        .groupBy("product_category", "event_date")
        .agg(sum_money_or_zero("purchase_amount").alias("revenue"))
    )
    # Each category's series has one entry per calendar day, so its size is independent of purchase volume.
    series = materialize(
        daily_revenue.groupBy("product_category")
        .agg(
            map_from_entries(collect_list(struct(day, "revenue"))).alias("by_day"),
            F.min(day).alias("since"),
        )
        .filter(col("since") <= lit(train_end))
        .withColumn(
            "event_date", explode(sequence(lit(train_start), lit(forecast_end)))
        )
        .select(
            "product_category",
            day,
            coalesce(col("by_day")[day], lit(0).cast(MONEY_TOTAL_TYPE)).alias(
                "revenue"
            ),
        )
    )

    revenue = greatest(col("revenue").cast("double"), lit(0.0))
    day_index = datediff(day, lit(train_start))
    training = series.filter(is_training)
    shop_totals = [
        total
        for _, total in sorted(
            training.groupBy(day_index).agg(F.sum(revenue)).collect()
        )
    ]
    day_factor = lit(
        _estimate_day_factors(shop_totals, (forecast_end - train_start).days + 1)
    )[day_index]
    trend_params = training.groupBy("product_category").agg(
        mean("revenue").alias("baseline_revenue"),
        avg(revenue / day_factor).alias("level"),
        regr_slope(revenue / day_factor, day_index).alias("slope"),
    )
    trend_offset = col("slope") * (day_index - (train_end - train_start).days / 2)
    return (
        series.filter(~is_training)
        .join(trend_params, "product_category")
        .select(
            "product_category",
            day.alias("forecast_date"),
            col("revenue").alias("actual_revenue"),
            "baseline_revenue",
            (_trend(col("level"), trend_offset) * day_factor).alias("forecast_revenue"),
        )
    )


def _trend(level: Column, offset: Column) -> Column:
    growth = coalesce(try_divide(offset, level), lit(0.0))
    return level * when(growth >= 0, 1 + growth).otherwise(1 / (1 - growth))


def _estimate_day_factors(daily_totals: list[float], num_days: int) -> list[float]:
    """Estimate a shop-wide factor for each of ``num_days`` days from ``daily_totals``, which cover the leading days.

    Each weekday is smoothed with one extra observation at the overall mean so that no factor is zero.
    """
    if not any(daily_totals):
        return [1.0] * num_days
    uplifts = [1.0] * num_days
    for day_index, total in enumerate(daily_totals):
        if (
            total
            and (
                uplift := total / median(filter(None, daily_totals[day_index % 7 :: 7]))
            )
            >= _SALE_UPLIFT
        ):
            uplifts[day_index] = uplift
    base_totals = [total / uplift for total, uplift in zip(daily_totals, uplifts)]
    weekday_factors = [
        fmean([*base_totals[weekday::7], fmean(base_totals)]) / fmean(base_totals)
        for weekday in range(7)
    ]
    return [
        weekday_factors[day_index % 7] * uplift
        for day_index, uplift in enumerate(uplifts)
    ]
