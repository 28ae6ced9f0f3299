"""Forecasting how many items each source will publish."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from newsloom.functions.expressions import aliased_exprs
from newsloom.schemas import Table
from newsloom.sources.scratch import materialize

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.7
# A deviation of this many standard errors moves the smoothed level halfway to last week's volume.
LEVEL_SHIFT_STD_ERRORS = 2
# Prior strength, in items, for shrinking a source's weekly seasonality toward that of all sources.
SEASONALITY_PRIOR_ITEMS = 100

FORECAST_ERRORS = Table(
    "forecast_errors", {"method": "string", "absolute_error": "double"}
)


def forecast_volume(news: DataFrame, start_date: date) -> DataFrame:
    """Forecast daily item counts per source for seven days from ``start_date``, using earlier data.

    Weekly volume is exponentially smoothed, then adjusted toward last week's volume according to the
    significance of the difference, so sources that start or stop are picked up immediately. It is
    distributed over the days using the source's weekly seasonality, shrunk toward the global one.

    The output also includes ``actual_count`` and two naive baselines: the same day of the previous
    week, and the mean of the last four weeks.
    """
    decay_weight = f"pow({WEEKLY_DECAY}D, (-1 - ahead) div 7)"
    weekday_counts = materialize(
        news.groupBy(
            "source_id",
            *aliased_exprs(ahead=f"datediff(date(item_date), DATE '{start_date}')"),
        )
        .count()
        .groupBy("source_id", *aliased_exprs(day="pmod(ahead, 7)"))
        .agg(
            *aliased_exprs(
                known="bool_or(ahead < 0)",
                weighted=f"sum(if(ahead < 0, count * {decay_weight}, 0))",
                actual="sum(if(ahead BETWEEN 0 AND 6, count, 0))",
                last_week="sum(if(ahead BETWEEN -7 AND -1, count, 0))",
                four_weeks="sum(if(ahead BETWEEN -28 AND -1, count, 0))",
            )
        )
    )
    global_totals = (
        weekday_counts.groupBy("day")
        .agg(*aliased_exprs(weighted="sum(weighted)"))
        .agg(
            *aliased_exprs(
                days="map_from_entries(collect_list((day, weighted)))",
                week="sum(weighted)",
            )
        )
        .selectExpr("struct(days, week)")
    )
    global_share = "nvl(try_divide(overall.days[day], overall.week), 0)"
    weekday_share = (
        f"(nvl(days[day].weighted, 0) + {SEASONALITY_PRIOR_ITEMS} * {global_share})"
        f" / (weighted + {SEASONALITY_PRIOR_ITEMS})"
    )
    scaled_variance = f"{LEVEL_SHIFT_STD_ERRORS**2} * (last_week + smoothed + 1) / 2"
    level = f"smoothed + pow(last_week - smoothed, 3) / (pow(last_week - smoothed, 2) + {scaled_variance})"
    return (
        weekday_counts.groupBy("source_id")
        .agg(
            *aliased_exprs(
                known="bool_or(known)",
                weighted="sum(weighted)",
                smoothed=f"(1 - {WEEKLY_DECAY}D) * sum(weighted)",
                last_week="sum(last_week)",
                four_weeks="sum(four_weeks)",
                days="map_from_entries(collect_list((day, (weighted, actual, last_week))))",
            )
        )
        .filter("known")
        .withColumn("overall", global_totals.scalar())
        .selectExpr("*", "explode(sequence(0, 6)) AS day")
        .selectExpr(
            "source_id",
            f"date_add(DATE '{start_date}', day) AS item_day",
            "nvl(days[day].actual, 0) AS actual_count",
            "nvl(days[day].last_week, 0) AS last_week_count",
            "four_weeks / 28 AS mean_28_days",
            f"round(({level}) * {weekday_share}, 6) AS forecast",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the two naive baselines."""
    methods = ["forecast", "last_week_count", "mean_28_days"]
    errors = aliased_exprs(
        **{method: f"sum(abs(double({method}) - actual_count))" for method in methods}
    )
    return forecast.agg(*errors).unpivot([], methods, *FORECAST_ERRORS.columns)
