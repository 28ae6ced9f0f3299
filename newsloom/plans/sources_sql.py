"""DuckDB reference queries for the source plans."""

from newsloom.plans.common_sql import (
    AS_OF,
    DAY_BEFORE,
    DISTINCT_ITEMS,
    DEDUPLICATED_NEWS,
)

SOURCE_MARKS = f"""
WITH marked AS (SELECT *, max(item_date) OVER (PARTITION BY source_id) AS mark FROM news)
SELECT source_id, registered IS NOT NULL AS registered, source_url, mark,
       count(*) FILTER (item_date = mark) AS items_at_mark,
       coalesce(mark > {AS_OF}, false) AS blocked,
       max(item_date) FILTER (item_date <= {AS_OF}) AS safe_mark
FROM (SELECT *, 1 AS registered FROM sources) FULL JOIN marked USING (source_id) GROUP BY ALL"""

SOURCE_SUMMARY = f"""
WITH {DISTINCT_ITEMS},
totals AS (
    SELECT source_id, source_name, count(item_id) AS total_count,
           count(*) FILTER (item_date > {DAY_BEFORE}) AS total_count_24,
           count(item_id) - count(categ_name) AS unnamed_count,
           count(DISTINCT item_day) AS active_days
    FROM sources FULL JOIN items USING (source_id) GROUP BY ALL)
SELECT *, total_count // nullif(active_days, 0) AS avg_count,
       (SELECT item_day FROM items WHERE items.source_id = totals.source_id
        GROUP BY item_day ORDER BY count(*) DESC, item_day DESC LIMIT 1) AS max_date,
       (SELECT categ_name FROM items
        WHERE items.source_id = totals.source_id AND categ_name IS NOT NULL
        GROUP BY categ_name ORDER BY count(*) DESC, categ_name LIMIT 1) AS top_categ_name
FROM totals"""

PUBLISHING_HOURS = f"""
WITH {DEDUPLICATED_NEWS},
cells AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT DISTINCT source_id, unnest(range(1, 8))::INT AS iso_weekday FROM survivors)),
counted AS (
    SELECT cells.*, count(item_id) AS item_count
    FROM cells LEFT JOIN survivors
      ON survivors.source_id = cells.source_id AND isodow(item_date) = iso_weekday
     AND hour(item_date) = hour_of_day
    GROUP BY ALL)
SELECT *, item_count / sum(item_count) OVER (PARTITION BY source_id) AS share FROM counted"""

SOURCE_PUBLISHING_GAPS = """
WITH moments AS (SELECT DISTINCT source_id, date_trunc('second', item_date) AS moment FROM news),
gaps AS (
    SELECT *, date_diff('second', moment, lead(moment) OVER source) AS gap
    FROM moments WINDOW source AS (PARTITION BY source_id ORDER BY moment))
SELECT source_id, count(gap) AS gap_count,
       list(gap ORDER BY gap)[(gap_count + 1) // 2] AS median_gap,
       list(gap ORDER BY gap)[(95 * gap_count + 99) // 100] AS p95_gap, max(gap) AS max_gap,
       last(moment ORDER BY gap, moment) FILTER (gap IS NOT NULL) AS max_gap_start
FROM gaps GROUP BY source_id"""

SOURCE_OVERLAP = """
WITH links AS (
    SELECT source_id, item_url, min(item_date) AS since,
           count(*) OVER (PARTITION BY source_id) AS total
    FROM news WHERE item_url <> '' GROUP BY source_id, item_url)
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared_links,
       count(*) / (a.total + b.total - count(*)) AS jaccard,
       count(*) FILTER (a.since < b.since) AS a_first,
       count(*) FILTER (b.since < a.since) AS b_first
FROM links a JOIN links b ON a.item_url = b.item_url AND a.source_id < b.source_id
GROUP BY a.source_id, b.source_id, a.total, b.total"""
