"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from math import ceil, floor

from newsloom.plans import categories, feeds, news
from newsloom.plans.common_sql import ALL_ITEMS, TITLE_WORDS
from newsloom.reports import estimates
from newsloom.schemas import NEWS
from tests.compare import assert_rows, connect_duckdb
from tests.odd_tables import NOON, make_df

WEEK = "date_trunc('week', item_date)::DATE AS week"


def test_approx_distinct_urls_within_error_bounds(spark, export):
    exact = connect_duckdb(export).sql(f"""WITH {ALL_ITEMS}
        SELECT categ_name, {WEEK}, count(*), count(DISTINCT item_url) FROM items
        WHERE item_url <> '' GROUP BY categ_name, ROLLUP (week)""")
    actual = {
        row[:3]: row[3]
        for row in categories.approx_distinct_urls(spark, export).collect()
    }
    assert len(actual) == len(exact)
    for *key, distinct_count in exact.fetchall():
        assert abs(actual[tuple(key)] - distinct_count) <= max(0.05 * distinct_count, 2)


def test_approx_ingest_lag_within_error_bounds(spark, export):
    exact = connect_duckdb(export).sql(
        """SELECT source_url, list(lag ORDER BY lag) FROM (
            SELECT source_url, date_diff('second', item_date, min(fetched_at)) AS lag
            FROM feed_entries WHERE item_url IS NOT NULL AND item_date IS NOT NULL
            GROUP BY source_url, item_url, item_date)
        GROUP BY ROLLUP (source_url)"""
    )
    actual = {
        row.source_url: row for row in feeds.approx_ingest_lag(spark, export).collect()
    }
    assert len(actual) == len(exact)
    for url, lags in exact.fetchall():
        assert actual[url][1:4] == (len(lags), lags[0], lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[url][4:]):
            min_rank = floor((quantile - 0.005) * len(lags))
            max_rank = ceil((quantile + 0.005) * len(lags))
            assert lags[max(min_rank, 1) - 1] <= estimate <= lags[max_rank - 1]


def test_approx_frequent_words_within_error_bounds(spark, export):
    exact = connect_duckdb(export).sql(f"""WITH titled AS (
            SELECT {WEEK}, item_title, count(*) OVER (PARTITION BY week) AS titles
            FROM news WHERE item_title IS NOT NULL)
        SELECT *, count(*) FROM (SELECT week, unnest({TITLE_WORDS}), titles FROM titled)
        GROUP BY ALL""")
    actual = {
        row[:3]: row[3] for row in news.approx_frequent_words(spark, export).collect()
    }
    for week, word, title_count, exact_count in exact.fetchall():
        estimate = actual.pop((week, word, title_count), None)
        if estimate is None:
            assert exact_count < 0.02 * title_count
        else:
            assert (
                exact_count >= 0.01 * title_count
                and abs(estimate - exact_count) <= 0.01 * title_count
            )
    assert not actual


def test_sketch_error_bound_holds_for_very_long_titles(spark):
    titles = [
        " ".join(f"w{n}x{k}" for k in range(300)) + " shared" * (n < 4)
        for n in range(200)
    ]
    news_df = make_df(spark, NEWS, [(n, NOON, title) for n, title in enumerate(titles)])
    assert_rows(
        estimates.estimate_frequent_words(news_df).drop("week_start"),
        [("shared", 200, 4)],
    )
