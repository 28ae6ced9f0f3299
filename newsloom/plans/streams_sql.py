"""DuckDB batch reference queries for the final results of the streaming plans."""

from newsloom.plans.common_sql import (
    ALL_ITEMS,
    HEADLINE,
    MOVING_CUTOFF,
    DEDUPLICATED_NEWS,
)

STREAM_SOURCE_CUTOFF = f"""
WITH RECURSIVE {MOVING_CUTOFF}
SELECT poll_id, source_url, history.mark AS mark_before, mark_after,
       count(*) FILTER (decision = 'accepted') AS accepted,
       count(item_date) FILTER (decision <> 'accepted') AS dropped,
       count(*) - count(item_date) AS undated
FROM decided JOIN history USING (poll_id, source_url) GROUP BY ALL"""

STREAM_ARTICLE_UPSERT = """
SELECT source_url, item_url, item_date, item_title, item_description,
       first(item_title) OVER (article ORDER BY poll_id, pos) AS first_title,
       min(poll_id) OVER article AS first_poll_id, poll_id AS last_poll_id,
       item_title IS DISTINCT FROM first_title AS retitled
FROM feed_entries WHERE item_date IS NOT NULL AND item_url <> ''
WINDOW article AS (PARTITION BY source_url, item_url)
QUALIFY row_number() OVER (article ORDER BY poll_id DESC, pos) = 1"""

STREAM_FEED_OUTAGES = r"""
WITH snapshots AS (
    SELECT DISTINCT poll_id, source_url, fetched_at, error,
           error IS NOT NULL OR body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') AS failed
    FROM payloads),
runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER feed AS run, lead(fetched_at) OVER feed AS following
    FROM snapshots WINDOW feed AS (PARTITION BY source_url ORDER BY poll_id))
SELECT source_url, min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id,
       count(*) AS failures, first(fetched_at ORDER BY poll_id) AS started_at,
       first(error ORDER BY poll_id) AS first_error,
       last(following ORDER BY poll_id) AS recovered_at
FROM runs WHERE failed GROUP BY source_url, run HAVING count(*) >= 2"""

STREAM_DEDUP = f"""
WITH {DEDUPLICATED_NEWS}
SELECT item_id, item_date, item_url, item_title, source_id, coalesce(total, 1) AS copies
FROM survivors LEFT JOIN (SELECT item_url, item_date, count(*) AS total FROM news GROUP BY ALL)
USING (item_url, item_date)"""

STREAM_DAILY_COUNTS = f"""
WITH {ALL_ITEMS}
SELECT categ_name, source_id, item_day, count(*) AS item_count, max(item_date) AS last_item_date
FROM items GROUP BY ALL"""

STREAM_TRAILING_24H = f"""
WITH {ALL_ITEMS},
windows AS (
    SELECT categ_name, item_date,
           date_trunc('hour', item_date) + to_hours(unnest(range(25))) AS window_end
    FROM items)
SELECT categ_name, window_end, count(*) AS count_24,
       count(*) FILTER (item_date > window_end - INTERVAL 1 HOUR) AS count_1
FROM windows WHERE item_date > window_end - INTERVAL 24 HOURS AND item_date <= window_end
GROUP BY ALL"""

STREAM_SOURCE_BURSTS = """
WITH paused AS (
    SELECT *, item_date - INTERVAL 30 MINUTES
                  > lag(item_date) OVER (PARTITION BY source_id ORDER BY item_date) AS begins
    FROM news),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY source_id ORDER BY item_date) AS burst
    FROM paused)
SELECT source_id, min(item_date) AS burst_start, max(item_date) AS burst_end,
       count(*) AS item_count, count(*) - count(categ_id) AS uncategorised
FROM numbered GROUP BY source_id, burst"""

STREAM_STORY_PICKUPS = f"""
WITH titled AS (SELECT item_id, item_date, source_id, {HEADLINE} AS headline FROM news)
SELECT DISTINCT ON (item.item_id)
       item.item_id, item.source_id, origin.item_id AS origin_item_id,
       origin.source_id AS origin_source_id,
       date_sub('second', origin.item_date, item.item_date) AS delay_seconds
FROM titled item JOIN titled origin
  ON origin.headline = item.headline AND origin.source_id <> item.source_id
 AND origin.item_date < item.item_date AND origin.item_date >= item.item_date - INTERVAL 6 HOURS
ORDER BY origin.item_date, origin.item_id"""
