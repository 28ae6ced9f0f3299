"""DuckDB reference queries for the mart plans."""

from newsloom.plans.common_sql import (
    ALL_ITEMS,
    AS_OF,
    DAY_BEFORE,
    DAYS,
    DISTINCT_ITEMS,
    LISTED_SOURCES,
    REGROUPED,
    DEDUPLICATED_NEWS,
    TOKENS,
    figures,
    build_items_cte,
)

CATEGORY_SUMMARY = f"""
WITH {ALL_ITEMS}, {figures()},
parts AS (
    SELECT categ_name AS name, source_id AS id, count(*) AS total,
           count(*) FILTER (item_date > {DAY_BEFORE}) AS recent
    FROM items GROUP BY ALL),
slots AS (SELECT *, unnest((SELECT list(source_id) FROM sources)) AS source_id FROM figures)
SELECT categ_name, source_id, coalesce(total, 0) AS src_count, coalesce(recent, 0) AS src_count_24,
       slots.* EXCLUDE (categ_name, source_id)
FROM slots LEFT JOIN parts ON name IS NOT DISTINCT FROM categ_name AND id = source_id"""

_DRIFT_STATUSES = f"""{TOKENS},
published AS (
    SELECT regexp_extract(column_name, '^src_(.*)_count(_24)?$', 1) AS token, count(*) AS found
    FROM mart_columns WHERE regexp_full_match(column_name, 'src_.*_count(_24)?') GROUP BY ALL),
statuses AS (
    SELECT token, source_id,
           CASE WHEN source_id IS NULL THEN 'stale' WHEN found = 2 THEN 'ok' ELSE 'missing' END
               AS status
    FROM tokens FULL JOIN published USING (token))"""

MART_DRIFT_CHECK = f"""
WITH RECURSIVE {_DRIFT_STATUSES}
SELECT *, (SELECT count(*) FROM news WHERE news.source_id = statuses.source_id) AS item_count,
       if(bool_and(status = 'ok') OVER (), 'refresh', 'recreate') AS action
FROM statuses"""

_RECREATED_COLUMNS = f"""
recreated AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (SELECT list_concat(
              ['categ_name', 'total_count'], list('src_' || token || '_count' ORDER BY turn),
              ['total_count_24'], list('src_' || token || '_count_24' ORDER BY turn),
              ['avg_count', 'max_date'], {[f"{day}_count" for day in DAYS]}) AS names
          FROM tokens))"""


def _build_cells_sql(layout_table: str, since: str = DAY_BEFORE) -> str:
    return f"""{figures(since)},
known AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM figures)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE categ_name)))
    UNION ALL
    SELECT categ_name, 'src_' || token || '_count', count(*)::VARCHAR
    FROM items JOIN tokens USING (source_id) GROUP BY categ_name, token
    UNION ALL
    SELECT categ_name, 'src_' || token || '_count_24', count(*)::VARCHAR
    FROM items JOIN tokens USING (source_id) WHERE item_date > {since} GROUP BY categ_name, token),
slots AS (
    SELECT categ_name, unnest((SELECT list({layout_table}) FROM {layout_table}), recursive := true)
    FROM figures)
SELECT slots.categ_name, column_name, column_no,
       coalesce(cell, if(regexp_full_match(column_name, 'src_.*_count(_24)?'), '0', NULL)) AS cell
FROM slots LEFT JOIN known
  ON known.categ_name IS NOT DISTINCT FROM slots.categ_name AND name = column_name
WHERE column_name <> 'categ_name'"""


MART_RECREATE = f"WITH RECURSIVE {ALL_ITEMS}, {TOKENS}, {_RECREATED_COLUMNS}, {_build_cells_sql('recreated')}"

MART_REFRESH = f"""
WITH RECURSIVE {ALL_ITEMS}, {TOKENS}, {_build_cells_sql("mart_columns", f"{AS_OF} - INTERVAL 12 HOURS")}"""

MART_MAINTENANCE = f"""
WITH RECURSIVE {DISTINCT_ITEMS}, {_DRIFT_STATUSES}, {_RECREATED_COLUMNS},
layout AS (
    SELECT * FROM recreated WHERE EXISTS (FROM statuses WHERE status <> 'ok')
    UNION ALL
    SELECT column_name, row_number() OVER (ORDER BY column_no) FROM mart_columns
    WHERE NOT EXISTS (FROM statuses WHERE status <> 'ok')),
{_build_cells_sql("layout")}"""

CATEGORY_REGROUP = f"""
WITH {REGROUPED},
previous AS (WITH {ALL_ITEMS} SELECT categ_name AS name, count(*) AS total FROM items GROUP BY ALL),
{build_items_cte("news", "regrouped")}, {figures()}
SELECT categ_name, coalesce(total, 0) AS previous_count, figures.* EXCLUDE (categ_name)
FROM figures LEFT JOIN previous ON name IS NOT DISTINCT FROM categ_name"""

MART_INCREMENTAL_MERGE = f"WITH {DISTINCT_ITEMS}, {figures()} SELECT * FROM figures"

MART_HISTORY = f"""
WITH {DISTINCT_ITEMS},
refreshes AS (
    SELECT DISTINCT item_day AS refresh_day, item_day + INTERVAL 12 HOURS AS moment FROM items),
seen AS (
    SELECT refresh_day, categ_name, item_day, count(*) AS total,
           count(*) FILTER (item_date > moment - INTERVAL 24 HOURS) AS recent
    FROM refreshes JOIN items ON item_date <= moment GROUP BY ALL)
SELECT refresh_day, categ_name, sum(total)::BIGINT AS total_count,
       sum(recent)::BIGINT AS total_count_24, total_count // count(*) AS avg_count,
       if(categ_name IS NULL, NULL, last(item_day ORDER BY total, item_day)) AS max_date
FROM seen GROUP BY refresh_day, categ_name"""

CATEGORY_GROUPING_AS_OF = """
WITH edited AS (
    SELECT item_date, categ_name, categories.categ_group_id AS given,
           (SELECT last([e.categ_group_id] ORDER BY edited_at, edit_id) FROM category_edits e
            WHERE e.categ_id = categories.categ_id AND edited_at <= item_date) AS group_then,
           (SELECT last([e.categ_group_id] ORDER BY edited_at, edit_id) FROM category_edits e
            WHERE e.categ_id = categories.categ_id) AS group_now
    FROM news LEFT JOIN categories ON categories.categ_id = news.categ_id)
SELECT coalesce(earlier.categ_group_name, categ_name) AS name_then,
       coalesce(later.categ_group_name, categ_name) AS name_now,
       count(*) AS item_count, min(item_date) AS first_date, max(item_date) AS last_date
FROM edited
LEFT JOIN category_groups earlier ON earlier.categ_group_id = coalesce(group_then, [given])[1]
LEFT JOIN category_groups later ON later.categ_group_id = coalesce(group_now, [given])[1]
GROUP BY ALL"""

RECENT_NEWS = f"""
WITH {ALL_ITEMS}
SELECT item_id, item_date, item_title, item_url, source_id, categ_name,
       item_date > {AS_OF} AS in_future
FROM items WHERE item_date > {DAY_BEFORE}"""

_BY_SOURCE_AND_NAME = """
    source_id, categ_name, source_name, count(*) AS item_count, max(item_id) AS last_item_id,
    max(item_date) AS last_item_date
FROM items LEFT JOIN sources USING (source_id) GROUP BY ALL"""

WAREHOUSE_SQL = f"""
(WITH {ALL_ITEMS} SELECT 'before' AS stage, {_BY_SOURCE_AND_NAME})
UNION ALL
(WITH {DEDUPLICATED_NEWS}, {REGROUPED}, {build_items_cte("survivors", "regrouped")}
 SELECT 'after', {_BY_SOURCE_AND_NAME})"""

NEWS_RETENTION = f"""
WITH {DISTINCT_ITEMS}, {figures()},
archived AS (
    SELECT categ_name AS name, count(*) AS total FROM items
    WHERE item_date < TIMESTAMP '2024-03-01' AND EXISTS (
        FROM survivors newer
        WHERE newer.source_id = items.source_id AND newer.item_date > items.item_date)
    GROUP BY ALL)
SELECT categ_name, total_count - coalesce(total, 0) AS live_count,
       coalesce(total, 0) AS archived_count, figures.* EXCLUDE (categ_name)
FROM figures LEFT JOIN archived ON name IS NOT DISTINCT FROM categ_name"""

SOURCE_RETIRE = f"""
WITH {LISTED_SOURCES},
retired AS (
    FROM sources ANTI JOIN listed USING (source_url)
    WHERE source_url IS NOT NULL AND EXISTS (FROM listed)),
removed AS (
    WITH {ALL_ITEMS} SELECT categ_name AS name, count(*) AS moved
    FROM items SEMI JOIN retired USING (source_id) GROUP BY ALL),
remaining AS (FROM news ANTI JOIN retired USING (source_id)), {build_items_cte("remaining")}, {figures()},
parts AS (
    SELECT categ_name AS name, source_id AS id, count(*) AS total,
           count(*) FILTER (item_date > {DAY_BEFORE}) AS recent
    FROM items GROUP BY ALL),
slots AS (
    SELECT *, unnest((SELECT list(source_id) FROM sources ANTI JOIN retired USING (source_id)))
               AS source_id
    FROM figures)
SELECT categ_name, source_id, coalesce(total, 0) AS src_count, coalesce(recent, 0) AS src_count_24,
       total_count, total_count_24, avg_count, max_date, coalesce(moved, 0) AS removed_count
FROM slots LEFT JOIN parts ON parts.name IS NOT DISTINCT FROM categ_name AND id = source_id
LEFT JOIN removed ON removed.name IS NOT DISTINCT FROM categ_name"""

SQL_BY_DATE = """
WITH periods(period, first_day, last_day) AS (
    VALUES ('day', '2024-04-08', '2024-04-08'), ('month', '2024-02-01', '2024-02-29'),
        ('until', '-infinity', '2023-12-31'), ('since', '2024-04-09', 'infinity')
)
SELECT period, item_date::DATE AS item_day, news.source_id,
       coalesce(categ_group_name, categories.categ_name) AS categ_name, source_name,
       count(*) AS item_count, max(item_id) AS last_item_id
FROM news JOIN periods ON item_date::DATE BETWEEN first_day::DATE AND last_day::DATE
LEFT JOIN sources USING (source_id) LEFT JOIN categories USING (categ_id)
LEFT JOIN category_groups USING (categ_group_id)
GROUP BY ALL"""
