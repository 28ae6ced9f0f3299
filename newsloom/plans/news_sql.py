"""DuckDB reference queries for the news plans with exact results."""

from newsloom.plans.common_sql import AS_OF, DEDUPLICATED_NEWS

NEWS_DEDUP = f"WITH {DEDUPLICATED_NEWS} SELECT * FROM survivors"

DUPLICATE_REPORT = f"""
WITH {DEDUPLICATED_NEWS},
removed AS (
    SELECT kept.source_id AS kept_source_id, lost.source_id AS lost_source_id, kept.item_id,
           count(*) OVER (PARTITION BY kept.item_id, lost.source_id) AS copies,
           kept.item_title IS DISTINCT FROM lost.item_title AS retitled,
           kept.categ_id IS DISTINCT FROM lost.categ_id AS moved
    FROM survivors kept JOIN news lost USING (item_url, item_date)
    WHERE kept.item_id <> lost.item_id)
SELECT kept_source_id, lost_source_id, count(*) AS removed_rows,
       count(DISTINCT item_id) AS articles, max(copies) AS most_copies,
       count(*) FILTER (retitled) AS title_differs, count(*) FILTER (moved) AS category_differs
FROM removed GROUP BY ALL"""

WAREHOUSE_AUDIT = f"""
WITH {DEDUPLICATED_NEWS},
news_checks AS (
    SELECT item_id AS id,
           source_id NOT IN (SELECT source_id FROM sources) AS news_unknown_source,
           categ_id IS NOT NULL AND categ_id NOT IN (SELECT categ_id FROM categories)
               AS news_unknown_category,
           categ_id IS NULL AS news_no_category,
           item_url IS NULL OR item_url = '' AS news_no_url,
           item_id NOT IN (SELECT item_id FROM survivors) AS news_duplicate,
           item_date > {AS_OF} AS news_future
    FROM news),
category_checks AS (
    SELECT categ_id AS id,
           categ_group_id IS NOT NULL
               AND categ_group_id NOT IN (SELECT categ_group_id FROM category_groups)
               AS categories_unknown_group,
           categ_name IS NOT NULL AND rank() OVER (PARTITION BY categ_name ORDER BY categ_id) > 1
               AS categories_repeated_name,
           NOT EXISTS (FROM news WHERE news.categ_id = categories.categ_id) AS categories_unused
    FROM categories),
source_checks AS (
    SELECT source_id AS id,
           source_url IS NOT NULL AND rank() OVER (PARTITION BY source_url ORDER BY source_id) > 1
               AS sources_repeated_url,
           NOT EXISTS (FROM news WHERE news.source_id = sources.source_id) AS sources_unused
    FROM sources),
outcomes AS (
    FROM news_checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL FROM category_checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL FROM source_checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE id))))
SELECT check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS bad_rows,
       min(id) FILTER (failed) AS first_bad_id
FROM outcomes GROUP BY ALL"""

DIMENSION_CONSOLIDATE = """
WITH source_map AS (
    SELECT source_id,
           if(source_url IS NULL, source_id, max(source_id) OVER (PARTITION BY source_url)) AS kept
    FROM sources),
category_map AS (
    SELECT own.categ_id, max(alike.categ_id) AS kept,
           any_value(alike.categ_group_id ORDER BY alike.categ_id DESC) AS categ_group_id
    FROM categories own JOIN categories alike
      ON alike.categ_name = own.categ_name OR alike.categ_id = own.categ_id
    GROUP BY ALL)
SELECT item_id, coalesce(source_map.kept, news.source_id) AS source_id,
       coalesce(category_map.kept, news.categ_id) AS categ_id, categ_group_id,
       coalesce(source_map.kept <> news.source_id OR category_map.kept <> news.categ_id, false)
           AS changed
FROM news LEFT JOIN source_map USING (source_id) LEFT JOIN category_map USING (categ_id)"""

URL_REVISIONS = f"""
WITH {DEDUPLICATED_NEWS}
SELECT item_url, (row_number() OVER url)::INT AS version, item_id, item_title,
       item_date AS valid_from, lead(item_date) OVER url AS valid_to,
       version > 1 AND item_title IS DISTINCT FROM lag(item_title) OVER url AS title_changed,
       version > 1 AND categ_id IS DISTINCT FROM lag(categ_id) OVER url AS category_changed
FROM survivors WHERE item_url <> '' WINDOW url AS (PARTITION BY item_url ORDER BY item_date)
QUALIFY count(*) OVER (PARTITION BY item_url) > 1"""

FOLLOWUP_CHAINS = """
WITH RECURSIVE
targets AS (
    SELECT DISTINCT ON (item_url) * FROM news WHERE item_url <> '' ORDER BY item_date, item_id),
parents AS (
    SELECT news.item_id, if(targets.item_date < news.item_date, targets.item_id, NULL) AS parent_id
    FROM news LEFT JOIN targets ON targets.item_url
       = replace(regexp_extract(news.item_description, '<a href="([^"]*)"', 1), '&amp;', '&')),
chains AS (
    SELECT item_id, parent_id, item_id AS root_id, 0::BIGINT AS depth
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.item_id, parents.parent_id, root_id, depth + 1
    FROM parents JOIN chains ON chains.item_id = parents.parent_id)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM chains"""
