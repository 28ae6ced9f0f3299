"""Plans that train and apply ML models on stored news."""

from __future__ import annotations

import logging
from datetime import datetime, time, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.expressions import to_naive_utc, timestamp_literal
from newsloom.models import groups, topics, volume
from newsloom.operators.joins import lookup
from newsloom.plans.common import DEFAULT_AS_OF, read_enriched_news, stored
from newsloom.schemas import CATEGORIES, NEWS, Table
from newsloom.sources.export import table_scan
from newsloom.sources.scratch import materialize, new_scratch_path

HELD_OUT_WEEKS = 3

log = logging.getLogger(__name__)


def _get_week_start(as_of: datetime, weeks_before: int) -> datetime:
    day = to_naive_utc(as_of).date()
    return datetime.combine(
        day - timedelta(days=day.weekday(), weeks=weeks_before), time.min
    )


def _report_metrics(table: Table, figures: DataFrame) -> None:
    """Write and log a model's evaluation metrics, which are small enough to collect."""
    for row in stored(table, figures).collect():
        log.info("%s: %s", table.name, row.asDict())


def category_prediction(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    model_path: str | None = None,
) -> DataFrame:
    """Train a classifier on items with a category group and predict a group for all other items.

    Items from the last three full weeks onward are held out to measure accuracy.
    """
    items = read_enriched_news(spark, folder)
    holdout_start = timestamp_literal(_get_week_start(as_of, HELD_OUT_WEEKS))
    train_filter = f"group_name IS NOT NULL AND item_date < {holdout_start}"
    if model := groups.train_classifier(items.filter(train_filter)):
        path = model_path or new_scratch_path(spark, "model")
        model.save(path)
        model = PipelineModel.load(path)
    predictions = materialize(
        groups.predict_groups(model, items.filter(f"NOT ({train_filter})"))
    )
    _report_metrics(groups.PREDICTION_ACCURACY, groups.prediction_accuracy(predictions))
    return predictions


def category_group_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a group for each category from its headlines and write it for manual review."""
    categories = table_scan(spark, folder, CATEGORIES)
    items = lookup(
        read_enriched_news(spark, folder), categories, "categ_id", "left_semi"
    )
    return stored(groups.GROUP_SUGGESTIONS, groups.suggest_groups(items))


def daily_volume_forecast(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast daily item counts per source for the last full week, using only earlier data."""
    forecast_start = _get_week_start(as_of, weeks_before=1).date()
    forecast = volume.forecast_volume(table_scan(spark, folder, NEWS), forecast_start)
    _report_metrics(volume.FORECAST_ERRORS, volume.forecast_errors(forecast))
    return forecast


def topic_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover topics from item text and write a table of each topic's words and item count."""
    assignments = materialize(topics.discover_topics(read_enriched_news(spark, folder)))
    stored(topics.TOPICS, topics.count_items_by_topic(assignments))
    return assignments
