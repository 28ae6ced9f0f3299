"""Approximate metrics from sketches: fixed-size summaries that can be merged across tasks and days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from newsloom.functions.dates import item_day, week_start, to_seconds
from newsloom.functions.expressions import aliased_exprs
from newsloom.functions.text import distinct_words
from newsloom.operators.joins import lookup, repartition_small_scan
from newsloom.schemas import ITEM_KEY, Table, partition_by_month
from newsloom.sources.scratch import materialize_table

# 2**14 registers give HyperLogLog a standard error of 0.8%.
URL_SKETCH_LG_K = 14
# The relative rank error of the percentiles is at most 1 / accuracy.
LAG_PERCENTILE_ACCURACY = 2_000

# Words in at least 2% of a week's titles are always reported and those in under 1% never are,
# because the threshold is the midpoint and the count error is at most the distance to either bound.
MIN_WORD_SHARE = 0.015
WORD_SHARE_TOLERANCE = 0.005
# A frequent-items sketch has a 0.75 load factor and an error bound of total words * 3.5 / size.
WORD_SKETCH_SIZE = 2**14
MAX_WORDS_PER_TITLE = int(WORD_SHARE_TOLERANCE * WORD_SKETCH_SIZE / 3.5)
# Target half of each sketch's capacity to allow for skew across hash buckets.
WORDS_PER_SKETCH = MAX_WORDS_PER_TITLE // 2

URL_SKETCHES = Table(
    "url_sketches",
    {
        "categ_name": "string",
        "item_day": "date",
        "item_count": "bigint",
        "urls": "binary",
    },
    partitioning=partition_by_month("item_day"),
)


def build_daily_url_sketches(items: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of URLs for each reporting name and day."""
    return (
        items.filter("item_url <> ''")
        .groupBy("categ_name", item_day().alias("item_day"))
        .agg(
            *aliased_exprs(
                item_count="count(*)",
                urls=f"hll_sketch_agg(item_url, {URL_SKETCH_LG_K})",
            )
        )
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per category and week by merging daily sketches.

    Rows with a null ``week_start`` hold each category's all-time estimate.
    """
    category = col("categ_name")
    week = col("week_start")
    estimate = "hll_sketch_estimate(hll_union_agg(urls))"
    return (
        sketches.withColumn("week_start", week_start("item_day"))
        .groupingSets([[category, week], [category]], category, week)
        .agg(*aliased_exprs(item_count="sum(item_count)", distinct_urls=estimate))
    )


def estimate_ingest_lag(feed_entries: DataFrame) -> DataFrame:
    """Estimate per-feed percentiles of the lag from publication to first fetch, in seconds.

    The row with a null ``source_url`` aggregates all feeds.
    """
    return (
        feed_entries.filter("item_url IS NOT NULL AND item_date IS NOT NULL")
        .groupBy("source_url", *ITEM_KEY)
        .agg(*aliased_exprs(first_seen="min(fetched_at)"))
        .withColumn("lag", to_seconds("first_seen") - to_seconds("item_date"))
        .rollup("source_url")
        .agg(
            *aliased_exprs(
                articles="count(*)",
                min_lag="min(lag)",
                max_lag="max(lag)",
                lags=f"percentile_approx(lag, array(0.5, 0.9, 0.99), {LAG_PERCENTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (lags)", "lags[0] p50_lag", "lags[1] p90_lag", "lags[2] p99_lag"
        )
    )


def estimate_frequent_words(news: DataFrame) -> DataFrame:
    """Estimate each week's most frequent headline words using fixed-size frequent-items sketches.

    Sketch error grows with the number of words per title, so each week's words are hash-partitioned
    across sketches. The number of sketches depends on the mean title length, not the title count.
    """
    titles = repartition_small_scan(
        news.select("item_id", "item_date", "item_title").dropna()
    ).select(week_start().alias("week_start"), "item_title")
    avg_words_upper_bound = "avg((length(item_title) + 1) / 2)"
    size_exprs = aliased_exprs(
        titles="count(*)",
        sketches=f"ceil({avg_words_upper_bound} / {WORDS_PER_SKETCH})",
    )
    weekly_sizes = materialize_table(titles.groupBy("week_start").agg(*size_exprs))
    top_k = int(MAX_WORDS_PER_TITLE / (MIN_WORD_SHARE - WORD_SHARE_TOLERANCE)) + 1
    return (
        lookup(titles, weekly_sizes, "week_start", "inner")
        .withColumn("word", explode(distinct_words("item_title")))
        .groupBy("week_start", "titles", expr("pmod(xxhash64(word), sketches)"))
        .agg(
            *aliased_exprs(
                leaders=f"approx_top_k(word, {top_k}, {WORD_SKETCH_SIZE * 3 // 4})"
            )
        )
        .selectExpr("week_start", "titles", "inline(leaders) AS (word, title_count)")
        .filter(f"title_count >= {MIN_WORD_SHARE} * titles")
        .select("week_start", "word", "titles", "title_count")
    )
