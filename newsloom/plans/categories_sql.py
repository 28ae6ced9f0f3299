"""DuckDB reference queries for the category plans with exact results."""

from newsloom.plans.common_sql import (
    ALL_ITEMS,
    AS_OF,
    DAILY,
    DAY_BEFORE,
    DISTINCT_ITEMS,
    TITLE_WORDS,
)

CATEGORY_ENRICH = f"""
WITH {ALL_ITEMS}
SELECT item_id, source_name, own_name, group_name, categ_name, item_day,
       isodow(item_date)::INT AS iso_weekday
FROM items LEFT JOIN sources USING (source_id)"""

CATEGORY_DAILY_COUNTS = f"""
WITH {ALL_ITEMS}, {DAILY}
SELECT daily.*, sum(past.item_count) FILTER (daily.item_day - past.item_day < 7) / 7 AS avg_7_days,
       sum(past.item_count)::BIGINT AS running_total
FROM daily JOIN daily past
  ON past.categ_name IS NOT DISTINCT FROM daily.categ_name AND past.item_day <= daily.item_day
GROUP BY ALL"""

CATEGORY_PEAK_DAYS = f"""
WITH {ALL_ITEMS}, {DAILY}
SELECT *, count(*) OVER name AS active_days,
       row_number() OVER (name ORDER BY item_count DESC, item_day DESC) = 1 AS is_latest
FROM daily WINDOW name AS (PARTITION BY categ_name)
QUALIFY rank() OVER (name ORDER BY item_count DESC) = 1"""

CATEGORY_STREAKS = f"""
WITH {ALL_ITEMS}, {DAILY},
anchored AS (
    SELECT *, item_day - (row_number() OVER name)::INT AS anchor,
           lead(item_day) OVER name - item_day - 1 AS silence
    FROM daily WINDOW name AS (PARTITION BY categ_name ORDER BY item_day)),
runs AS (
    SELECT categ_name, count(*) AS length, min(item_day) AS began, max(silence) AS silence
    FROM anchored GROUP BY categ_name, anchor)
SELECT categ_name, sum(length)::BIGINT AS active_days, count(*) AS streak_count,
       max(length) AS longest_streak, last(began ORDER BY length, began) AS streak_start,
       coalesce(max(silence), 0) AS longest_silence
FROM runs GROUP BY ALL"""

CATEGORY_SPIKE_DAYS = f"""
WITH {DISTINCT_ITEMS}, {DAILY},
sums AS (
    SELECT daily.*, coalesce(sum(past.item_count), 0) AS total,
           coalesce(sum(past.item_count * past.item_count), 0) AS squares
    FROM daily LEFT JOIN daily past
      ON past.categ_name IS NOT DISTINCT FROM daily.categ_name
     AND past.item_day >= daily.item_day - 28 AND past.item_day < daily.item_day
    GROUP BY ALL)
SELECT categ_name, item_day, item_count, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM sums
WHERE item_count >= 5 AND 28 * item_count > total
  AND (28 * item_count - total) * (28 * item_count - total) > 9 * (28 * squares - total * total)"""

CATEGORY_ROLLUP = f"""
WITH {DISTINCT_ITEMS},
levels AS (
    SELECT 'category' AS level, categ_name, own_name, source_id, item_date FROM items
    UNION ALL SELECT 'group', categ_name, NULL, source_id, item_date FROM items
    UNION ALL SELECT 'all', NULL, NULL, source_id, item_date FROM items)
SELECT level, categ_name, own_name, count(*) AS total_count,
       count(*) FILTER (item_date > {DAY_BEFORE}) AS total_count_24,
       count(DISTINCT source_id) AS source_count, count(DISTINCT item_date::DATE) AS active_days,
       total_count // active_days AS avg_count
FROM levels GROUP BY level, categ_name, own_name"""

CATEGORY_TRENDING = f"""
WITH {DISTINCT_ITEMS},
aged AS (SELECT *, item_date > {DAY_BEFORE} AND item_date <= {AS_OF} AS recent FROM items)
SELECT categ_name, count(*) FILTER (recent) AS recent_count,
       count(DISTINCT source_id) FILTER (recent) AS recent_sources,
       count(*) FILTER (item_date > {DAY_BEFORE} - INTERVAL 28 DAYS AND item_date <= {DAY_BEFORE})
           AS baseline_count,
       recent_count * 28 / nullif(baseline_count, 0) AS growth
FROM aged GROUP BY categ_name"""

WEEKLY_TOP_CATEGORIES = f"""
WITH {DISTINCT_ITEMS},
weekly AS (
    SELECT date_trunc('week', item_day)::DATE AS week_start, categ_name, count(*) AS item_count
    FROM items WHERE categ_name IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT week_start,
           (row_number() OVER (week ORDER BY item_count DESC, categ_name))::INT AS place,
           categ_name, item_count, item_count / sum(item_count) OVER week AS share
    FROM weekly WINDOW week AS (PARTITION BY week_start))
SELECT placed.*, earlier.place AS previous_place
FROM placed LEFT JOIN placed earlier
  ON earlier.categ_name = placed.categ_name AND earlier.week_start = placed.week_start - 7
WHERE placed.place <= 10"""

CATEGORY_SOURCE_SHARE = f"""
WITH {DISTINCT_ITEMS},
cells AS (SELECT categ_name, source_id, count(*) AS item_count FROM items GROUP BY ALL)
SELECT *, item_count / sum(item_count) OVER name AS share_of_category,
       item_count / sum(item_count) OVER (PARTITION BY source_id) AS share_of_source,
       share_of_source * sum(item_count) OVER () / sum(item_count) OVER name AS lift
FROM cells WINDOW name AS (PARTITION BY categ_name)"""

LATEST_HEADLINES = f"""
WITH {ALL_ITEMS},
articles AS (
    FROM items WHERE item_date <= {AS_OF}
    QUALIFY coalesce(item_url, '') = ''
         OR row_number() OVER (PARTITION BY item_url ORDER BY item_date DESC, item_id) = 1)
SELECT categ_name,
       (row_number() OVER (PARTITION BY categ_name ORDER BY item_date DESC, item_id))::INT AS place,
       item_id, item_date, item_title, item_url, source_name
FROM articles LEFT JOIN sources USING (source_id) QUALIFY place <= 10"""

HEADLINE_KEYWORDS = f"""
WITH {DISTINCT_ITEMS},
uses AS (SELECT categ_name, unnest({TITLE_WORDS}) AS word FROM items),
scored AS (
    SELECT *, item_count * item_count / all_count AS score
    FROM (SELECT categ_name, word, count(*) AS item_count FROM uses GROUP BY ALL)
    JOIN (SELECT word, count(*) AS all_count FROM uses GROUP BY ALL) USING (word))
SELECT categ_name,
       (row_number() OVER (PARTITION BY categ_name ORDER BY score DESC, word))::INT AS place,
       word, item_count, all_count, score
FROM scored WHERE item_count >= 2 QUALIFY place <= 10"""

CATEGORY_NAME_VARIANTS = r"""
WITH plain AS (
    SELECT *,
           trim(regexp_replace(lower(nfc_normalize(categ_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS plain_name,
           (SELECT count(*) FROM news WHERE news.categ_id = categories.categ_id) AS item_count
    FROM categories),
shared AS (
    SELECT plain_name, first(categ_id ORDER BY item_count DESC, categ_id) AS main_categ_id,
           any_value(categ_group_id ORDER BY item_count DESC, categ_id) AS suggested_group_id,
           count(DISTINCT categ_group_id) > 1 AS groups_conflict
    FROM plain WHERE plain_name <> '' GROUP BY ALL HAVING count(*) > 1)
SELECT categ_id, categ_name, plain_name, item_count, main_categ_id, suggested_group_id,
       groups_conflict
FROM plain JOIN shared USING (plain_name)"""

_NAME_PAIRS = """
tags AS (
    SELECT DISTINCT * FROM (
        SELECT item_url, item_date, unnest(categ_names) AS name FROM feed_entries
        WHERE item_url IS NOT NULL AND item_date IS NOT NULL)
    WHERE name <> ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS articles FROM tags),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS together,
           a.articles AS count_a, b.articles AS count_b
    FROM counted a JOIN counted b USING (item_url, item_date) WHERE a.name < b.name GROUP BY ALL)"""

CATEGORY_COOCCURRENCE = f"""
WITH {_NAME_PAIRS} SELECT *, together / (count_a + count_b - together) AS jaccard FROM pairs"""

CATEGORY_FAMILIES = f"""
WITH RECURSIVE {_NAME_PAIRS},
names AS (SELECT DISTINCT name, articles FROM counted),
strong AS (FROM pairs WHERE together >= 3 AND 3 * together >= least(count_a, count_b)),
links AS (
    SELECT name_a AS name, name_b AS other FROM strong UNION SELECT name_b, name_a FROM strong),
reached(categ_name, article_count, name) AS (
    SELECT name, articles, name FROM names
    UNION
    SELECT categ_name, article_count, other FROM reached JOIN links USING (name))
SELECT categ_name, article_count, first(name ORDER BY articles DESC, name) AS family_name,
       count(*) AS family_size
FROM reached JOIN names USING (name) GROUP BY ALL"""
