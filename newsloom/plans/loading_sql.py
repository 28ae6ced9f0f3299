"""DuckDB reference queries for the loading plans that need no XML parsing."""

from newsloom.plans.common_sql import (
    DAYS,
    ENTRIES,
    FIXED_CUTOFF,
    LISTED_SOURCES,
    MOVING_CUTOFF,
)

SHORT_NAME = (
    "split_part(replace(replace(source_url, 'https://', ''), 'www.', ''), '.', 1)"
)

WAREHOUSE_INIT = f"""
SELECT 'news' AS table_name,
       'item_id,item_date,item_title,item_url,item_description,source_id,categ_id,author_id'
           AS column_names,
       count(*) AS row_count, max(item_id) AS max_id
FROM news
UNION ALL
SELECT 'sources', 'source_id,source_url,source_name', count(*), max(source_id) FROM sources
UNION ALL
SELECT 'categories', 'categ_id,categ_group_id,categ_name', count(*), max(categ_id) FROM categories
UNION ALL
SELECT 'category_groups', 'categ_group_id,categ_group_name', count(*), max(categ_group_id)
FROM category_groups
UNION ALL
SELECT 'categories_summary_view',
       'categ_name,total_count,total_count_24,avg_count,max_date,'
           || '{",".join(f"{day}_count" for day in DAYS)}',
       0, NULL"""

LOAD_RESTART = f"""
WITH RECURSIVE {MOVING_CUTOFF},
final AS (
    SELECT source_url, item_date, item_url, true AS added FROM decided WHERE decision = 'accepted'
    UNION ALL
    SELECT source_url, item_date, item_url, false FROM news JOIN source_ids USING (source_id))
SELECT source_url, count(*) FILTER (added) AS appended,
       count(*) FILTER (added AND item_url IS NULL) AS appended_without_url,
       count(item_date) AS stored, max(item_date) AS mark
FROM (SELECT DISTINCT source_url FROM feed_entries) LEFT JOIN final USING (source_url)
GROUP BY ALL"""

SOURCE_REGISTER = f"""
WITH {LISTED_SOURCES}
SELECT source_url, source_id AS old_source_id, source_id, source_name,
       coalesce(source_url IN (FROM listed), false) AS listed
FROM sources
UNION ALL
SELECT source_url, NULL,
       (SELECT greatest(max(source_id), 0) FROM sources) + row_number() OVER (ORDER BY source_url),
       {SHORT_NAME}, true
FROM listed ANTI JOIN sources USING (source_url)"""

INCREMENTAL_CUTOFF = f"""
WITH {FIXED_CUTOFF} SELECT poll_id, source_url, pos, item_date, mark, decision FROM decided"""

CATEGORY_UPSERT = f"""
WITH {FIXED_CUTOFF},
brought AS (
    SELECT categ_name, count(*) AS total FROM decided
    WHERE decision = 'accepted' AND categ_name IS NOT NULL GROUP BY ALL)
SELECT categories.categ_name, categ_id AS old_categ_id, categ_id, categ_group_id,
       coalesce(total, 0) AS entry_count
FROM categories LEFT JOIN (FROM brought JOIN categ_ids USING (categ_name)) USING (categ_id)
UNION ALL
SELECT categ_name, NULL,
       greatest((SELECT max(categ_id) FROM categories), (SELECT max(categ_id) FROM news), 0)
           + row_number() OVER (ORDER BY categ_name),
       NULL, total
FROM brought ANTI JOIN categories USING (categ_name)"""

CATEGORY_CARRY_FORWARD = f"""
WITH {ENTRIES},
dated AS (FROM entries WHERE item_date IS NOT NULL)
SELECT dated.poll_id, dated.source_url, dated.pos, dated.categ_name AS own_name,
       giver.categ_name, giver.pos AS from_pos
FROM dated ASOF LEFT JOIN (FROM dated WHERE categ_name IS NOT NULL) giver
  ON giver.poll_id = dated.poll_id AND giver.source_url = dated.source_url
 AND dated.pos >= giver.pos"""

_RESOLVED = f"""{ENTRIES},
resolved AS (
    FROM entries JOIN source_ids USING (source_url) LEFT JOIN categ_ids USING (categ_name)
    WHERE item_date IS NOT NULL)"""

NEWS_APPEND = f"""
WITH {_RESOLVED}
SELECT (SELECT coalesce(max(item_id), 0) FROM news)
           + row_number() OVER (ORDER BY poll_id, source_id, pos) AS item_id,
       item_date, item_title, item_url, item_description, source_id, categ_id,
       NULL::BIGINT AS author_id
FROM resolved"""

LATE_ENTRY_MERGE = f"""
WITH {_RESOLVED},
offered AS (
    SELECT DISTINCT ON (item_url, item_date) * FROM resolved WHERE item_url IS NOT NULL
    ORDER BY poll_id, source_id, pos)
SELECT item_url, item_date, 'inserted' AS action, source_id, categ_id, item_title
FROM offered ANTI JOIN news USING (item_url, item_date)
UNION ALL
(SELECT DISTINCT ON (item_url, item_date)
        item_url, item_date, 'present', source_id, categ_id, item_title
 FROM news SEMI JOIN offered USING (item_url, item_date) ORDER BY item_id)"""
