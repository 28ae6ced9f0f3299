"""Tests for model accuracy on held-out rows, target leakage and insufficient training data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from newsloom.models import groups, topics, volume
from newsloom.plans import models
from newsloom.schemas import NEWS
from tests.compare import assert_rows, connect_duckdb
from tests.odd_tables import make_df


def items(spark, *rows):
    """Build a labeled news DataFrame from (categ_id, group_name, item_title) tuples."""
    schema = "item_id long, categ_id long, group_name string, item_title string"
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    return df.selectExpr("*", "string(NULL) AS item_description")


def commonest(values):
    return max(Counter(values).values())


def test_predictions_beat_majority_class_baseline_on_holdout(spark, sample):
    rows = models.category_prediction(spark, sample).collect()
    expected = connect_duckdb(sample).sql(
        """SELECT item_id, categ_group_name FROM news LEFT JOIN categories USING (categ_id)
        LEFT JOIN category_groups USING (categ_group_id)
        WHERE categ_group_name IS NULL OR item_date >= '2024-03-18'"""
    )
    assert_rows([row[:2] for row in rows], expected.fetchall())
    assert all(row.predicted_group and 0 <= row.confidence <= 1 for row in rows)
    labeled = [row for row in rows if row.actual_group]
    correct_count = sum(row.predicted_group == row.actual_group for row in labeled)
    assert correct_count - commonest(row.actual_group for row in labeled) > 0.5 * len(
        labeled
    )


def test_prediction_with_single_class_or_no_labels(spark):
    test_df = items(spark, (1, "Other", "new words"), (1, None, None))
    for examples, expected in (
        ([(1, "", None)], ("", 1.0)),
        ([(1, None, "goal")], (None, None)),
    ):
        model = groups.train_classifier(items(spark, *examples))
        predicted = groups.predict_groups(model, test_df).select(
            "predicted_group", "confidence"
        )
        assert_rows(predicted, [expected] * 2)


def test_suggestions_match_most_manually_assigned_groups(spark, sample):
    rows = models.category_group_suggestion(spark, sample).collect()
    expected = connect_duckdb(sample).sql(
        """SELECT categ_id, count(*), categ_group_name FROM news JOIN categories USING (categ_id)
        LEFT JOIN category_groups USING (categ_group_id)
        WHERE item_title IS NOT NULL GROUP BY ALL"""
    )
    assert_rows([row[:3] for row in rows], expected.fetchall())
    assert all(row.suggested_group and 0 <= row.score <= 1 for row in rows)
    eval_rows = [row for row in rows if row.current_group and row.title_count >= 20]
    assert sum(
        row.suggested_group == row.current_group for row in eval_rows
    ) > 0.9 * len(eval_rows)


def test_current_group_does_not_leak_into_suggestion(spark):
    others = [
        (2, "Sport", "goal match"),
        (3, "Money", "bank rate"),
        (4, "Money", "bank match"),
    ]
    results = set()
    for group in (None, "Money", "Alone"):
        suggestions = groups.suggest_groups(
            items(spark, (1, group, "goal match keeper"), *others)
        )
        results.add(suggestions.filter("categ_id = 1").first()[3:])
    assert len(results) == 1 and results.pop()[0] == "Sport"


def test_suggestions_without_shared_words(spark):
    suggestions = groups.suggest_groups(
        items(spark, (1, "Sport", "goal"), (2, None, "?"))
    )
    assert_rows(suggestions, [(1, 1, "Sport", None, None), (2, 1, None, "Sport", 0.0)])


def test_forecast_is_no_worse_than_naive_baselines(spark, sample):
    forecast = models.daily_volume_forecast(spark, sample)
    expected = connect_duckdb(sample).sql(
        """SELECT source_id, target, count(*) FILTER (day = target),
               count(*) FILTER (day = target - 7),
               count(*) FILTER (day BETWEEN '2024-03-04' AND '2024-03-31') / 28
        FROM (SELECT source_id, item_date::DATE AS day,
                     DATE '2024-04-01' + unnest(range(7))::INT AS target FROM news)
        GROUP BY ALL HAVING min(day) < '2024-04-01'"""
    )
    assert_rows(forecast.drop("forecast"), expected.fetchall())
    errors = dict(volume.forecast_errors(forecast).collect())
    assert errors["forecast"] <= 1.05 * min(
        errors["last_week_count"], errors["mean_28_days"]
    )


def test_forecast_learns_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    monday = datetime(2024, 4, 1)
    dates = [(monday - timedelta(weeks=n), 1) for n in range(1, 40)] * 10
    dates += [(datetime(1970, 1, 1), 2)]
    dates += [(monday + timedelta(days=1), source_id) for source_id in (1, 3)] * 500
    news = make_df(
        spark, NEWS, [{"item_date": day, "source_id": source} for day, source in dates]
    )
    rows = volume.forecast_volume(news, monday.date()).collect()
    assert len(rows) == 14
    for row in rows:
        expected = 10 if (row.source_id, row.item_day) == (1, date(2024, 4, 1)) else 0
        assert row.forecast == pytest.approx(expected, abs=0.01)


def test_forecast_adapts_to_stopped_and_new_sources(spark):
    days = spark.range(2 * 70 * 100).selectExpr(
        "id % 2 AS source_id", "int(id div 200) + 1 AS age"
    )
    news = days.filter("(source_id = 0) = (age > 7)").selectExpr(
        "source_id", "CAST(DATE '2024-04-01' - age AS TIMESTAMP_NTZ) AS item_date"
    )
    for row in volume.forecast_volume(news, date(2024, 4, 1)).collect():
        assert row.forecast == pytest.approx(100 * row.source_id, abs=2)


def test_topics_align_with_manually_assigned_groups(spark, sample):
    rows = models.topic_discovery(spark, sample).collect()
    query = "SELECT item_id, concat(item_title, ' ', item_description) FROM news"
    texts = dict(connect_duckdb(sample).sql(query).fetchall())
    assert len(rows) == len(texts)
    assert len({(texts[row.item_id], row.topic) for row in rows}) == len(
        set(texts.values())
    )
    labels_by_topic = defaultdict(list)
    for row in rows:
        assert (row.topic is None) == (not any(map(str.isalnum, texts[row.item_id])))
        if row.topic is not None and row.actual_group:
            assert 0 <= row.topic < 30 and 1 <= len(row.topic_words.split()) <= 10
            labels_by_topic[row.topic].append(row.actual_group)
    labels = [
        label for topic_labels in labels_by_topic.values() for label in topic_labels
    ]
    assert sum(map(commonest, labels_by_topic.values())) - commonest(
        labels
    ) > 0.3 * len(labels)


def test_rare_words_form_topics_in_large_vocabulary(spark):
    common = [" ".join(f"c{n}x{k}" for k in range(5000)) for n in range(4)]
    rare = [" ".join(f"r{n}x{k}" for k in range(8)) for n in range(4)]
    titles = [
        f"{text} v{n}y{m}"
        for n, text in enumerate(common + rare)
        for m in range(3 - n // 4)
    ]
    corpus = items(spark, *((1, None, title) for title in titles))
    rows = sorted(topics.discover_topics(corpus, 8).collect())
    assert len({row.topic for row in rows[12:]}) == 4
    for row, title in zip(rows[12:], titles[12:]):
        assert row.topic_words.split()[0] in title.split()


@pytest.mark.parametrize(
    "titles", [[], ["one"], ["a b", "a b", "a c", "<p></p>", "d c"]]
)
def test_topic_discovery_on_tiny_corpus(spark, titles):
    corpus = items(spark, *((1, None, title) for title in [None, "?!", *titles]))
    rows = topics.discover_topics(corpus).collect()
    assert {row.item_id for row in rows if row.topic is None} == {0, 1}
    assert {row.item_id for row in rows if row.topic_words is None} == {0, 1}
