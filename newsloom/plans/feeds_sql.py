"""DuckDB reference queries for the feed plans that have exact results and need no XML parsing."""

from newsloom.plans.common_sql import MOVING_CUTOFF

FEED_TURNOVER = """
WITH snapshots AS (
    SELECT poll_id, source_url, min(fetched_at) AS fetched,
           coalesce(list(DISTINCT item_url) FILTER (item_url <> ''), []) AS links
    FROM feed_entries GROUP BY ALL),
paired AS (
    SELECT *, lag(poll_id) OVER feed AS previous_poll_id, lag(fetched) OVER feed AS earlier,
           coalesce(lag(links) OVER feed, []) AS old_links
    FROM snapshots WINDOW feed AS (PARTITION BY source_url ORDER BY poll_id))
SELECT poll_id, source_url, previous_poll_id, len(list_intersect(links, old_links)) AS kept_links,
       len(links) - kept_links AS new_links, len(old_links) - kept_links AS gone_links,
       len(links) > 0 AND len(old_links) > 0 AND kept_links = 0
           AND fetched <= earlier + INTERVAL 600 SECONDS AS overrun
FROM paired"""

MISSED_ENTRIES = f"""
WITH RECURSIVE {MOVING_CUTOFF}
SELECT source_url, item_url, item_date, poll_id AS first_poll_id, item_title, mark,
       count(*) OVER article AS sightings, if(item_date < mark, 'late', 'hidden') AS reason
FROM decided ANTI JOIN news USING (item_url, item_date)
WHERE item_url IS NOT NULL AND item_date IS NOT NULL
WINDOW article AS (PARTITION BY source_url, item_url, item_date)
QUALIFY row_number() OVER (article ORDER BY poll_id, pos) = 1
    AND bool_and(decision <> 'accepted') OVER article"""
