"""DuckDB reference queries for the single-step plans with a fixed output schema."""

from newsloom.plans.common_sql import (
    ALL_ITEMS,
    DAILY,
    DAY_BEFORE,
    DAYS,
    ENTRIES,
    LISTED_SOURCES,
    TOKENS,
)
from newsloom.plans.loading_sql import SHORT_NAME
from newsloom.plans.mart_sql import MART_DRIFT_CHECK

NEWS_SCAN = "SELECT item_id, item_date, source_id, categ_id FROM news"

SOURCE_LIST = f"""
WITH {LISTED_SOURCES}
SELECT source_url, count(DISTINCT poll_id) AS polls
FROM listed LEFT JOIN payloads USING (source_url) GROUP BY ALL"""

SOURCE_NAME = f"SELECT DISTINCT source_url, {SHORT_NAME} AS source_name FROM payloads"

SOURCE_UPSERT = f"""
SELECT * FROM sources
UNION ALL
SELECT greatest((SELECT max(source_id) FROM sources), (SELECT max(source_id) FROM news), 0)
           + row_number() OVER (ORDER BY source_url),
       source_url, {SHORT_NAME}
FROM (SELECT source_url FROM payloads EXCEPT SELECT source_url FROM sources)"""

CATEGORY_PRESENT = f"""
WITH {ENTRIES}
SELECT source_url, count(*) AS entries, count(categ_name) AS categorised
FROM entries GROUP BY ALL"""

KEY_LOOKUP = f"""
WITH {ENTRIES}
SELECT poll_id, source_url, pos, source_id, categ_id
FROM entries LEFT JOIN source_ids USING (source_url) LEFT JOIN categ_ids USING (categ_name)"""

SURROGATE_KEYS = f"""
WITH {ENTRIES}
SELECT (SELECT coalesce(max(item_id), 0) FROM news)
           + row_number() OVER (ORDER BY poll_id, source_url, pos) AS item_id,
       poll_id, source_url, pos
FROM entries"""

SOURCE_HIGH_WATER_MARK = (
    "SELECT source_id, max(item_date) AS mark FROM news GROUP BY ALL"
)

LAST_24H = f"SELECT * FROM news WHERE item_date > {DAY_BEFORE}"

EFFECTIVE_CATEGORY = f"WITH {ALL_ITEMS} SELECT item_id, categ_name FROM items"

ITEM_DAY = (
    "SELECT item_date::DATE AS item_day, count(*) AS item_count FROM news GROUP BY ALL"
)

ISO_WEEKDAY = """
SELECT isodow(item_date)::INT AS iso_weekday, count(*) AS item_count FROM news GROUP BY ALL"""

MART_COLUMN_NAME = f"""
WITH RECURSIVE {TOKENS}
SELECT source_id, 'src_' || token || '_count' AS count_column,
       'src_' || token || '_count_24' AS recent_column, count(item_id) AS item_count
FROM tokens LEFT JOIN news USING (source_id) GROUP BY ALL"""

MART_COLUMN_SOURCE = f"""
WITH RECURSIVE {TOKENS},
published AS (
    SELECT column_name, regexp_extract(column_name, '^src_(.*)_count(_24)?$', 1) AS token
    FROM mart_columns WHERE regexp_full_match(column_name, 'src_.*_count(_24)?'))
SELECT column_name, token, source_id, count(item_id) AS item_count
FROM published LEFT JOIN tokens USING (token) LEFT JOIN news USING (source_id) GROUP BY ALL"""

MART_DRIFT = f"""
SELECT token, source_name, status, item_count
FROM ({MART_DRIFT_CHECK}) LEFT JOIN sources USING (source_id) WHERE status <> 'ok'"""


def _build_category_agg_sql(agg_exprs: str) -> str:
    return f"WITH {ALL_ITEMS} SELECT categ_name, {agg_exprs} FROM items GROUP BY categ_name"


CATEGORY_TOTAL = _build_category_agg_sql("count(*) AS total_count")
CATEGORY_TOTAL_24H = _build_category_agg_sql(
    f"count(*) FILTER (item_date > {DAY_BEFORE}) AS total_count_24"
)
CATEGORY_ACTIVE_DAYS = _build_category_agg_sql(
    "count(DISTINCT item_day) AS active_days"
)
CATEGORY_DAILY_AVG = _build_category_agg_sql(
    "count(*) // count(DISTINCT item_day) AS avg_count"
)
CATEGORY_WEEKDAYS = _build_category_agg_sql(
    ", ".join(
        f"count(*) FILTER (isodow(item_day) = {n}) AS {day}_count"
        for n, day in enumerate(DAYS, 1)
    )
)

CATEGORY_PEAK_TIES = f"""
WITH {ALL_ITEMS}, {DAILY}
SELECT * FROM daily QUALIFY rank() OVER (PARTITION BY categ_name ORDER BY item_count DESC) = 1"""

CATEGORY_PEAK_DAY = f"""
SELECT categ_name, max(item_day) AS max_date FROM ({CATEGORY_PEAK_TIES}) GROUP BY ALL"""
