"""Common table expressions shared by the DuckDB reference queries."""

AS_OF = "TIMESTAMP '2024-04-09 12:00:00'"
DAY_BEFORE = f"({AS_OF} - INTERVAL 24 HOURS)"
HEADLINE = (
    r"nullif(trim(regexp_replace(lower(item_title), '[ \t\r\n]+', ' ', 'g'), ' '), '')"
)
TITLE_WORDS = r"list_distinct(regexp_extract_all(lower(item_title), '[\p{L}\p{Nd}]+'))"
DAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

DEDUPLICATED_NEWS = """
survivors AS (
    SELECT * FROM news copy
    WHERE NOT EXISTS (
        SELECT 1 FROM news original
        WHERE original.item_url = copy.item_url AND original.item_date = copy.item_date
          AND original.item_id < copy.item_id))"""


def build_items_cte(news_table: str, categories_table: str = "categories") -> str:
    """Build the ``items`` CTE, which adds the publication day and category names to news rows."""
    return f"""
items AS (
    SELECT {news_table}.*, item_date::DATE AS item_day, {categories_table}.categ_name AS own_name,
           categ_group_name AS group_name, coalesce(group_name, own_name) AS categ_name
    FROM {news_table} LEFT JOIN {categories_table} USING (categ_id)
    LEFT JOIN category_groups USING (categ_group_id))"""


ALL_ITEMS = build_items_cte("news")
DISTINCT_ITEMS = f"{DEDUPLICATED_NEWS}, {build_items_cte('survivors')}"

REGROUPED = """
last_edits AS (
    SELECT DISTINCT ON (categ_id) * FROM category_edits ORDER BY edited_at DESC, edit_id DESC),
regrouped AS (
    SELECT categ_id, categ_name,
           if(edit_id IS NULL, categories.categ_group_id, last_edits.categ_group_id)
               AS categ_group_id
    FROM categories LEFT JOIN last_edits USING (categ_id))"""

DAILY = "daily AS (SELECT categ_name, item_day, count(*) AS item_count FROM items GROUP BY ALL)"


def figures(since: str = DAY_BEFORE) -> str:
    """Build the ``figures`` CTE: mart metrics over ``items``, excluding per-source columns."""
    weekday_exprs = ", ".join(
        f"if(categ_name IS NULL, NULL, count(*) FILTER (isodow(item_day) = {n})) AS {day}_count"
        for n, day in enumerate(DAYS, 1)
    )
    return f"""{DAILY},
figures AS (
    SELECT categ_name, count(*) AS total_count,
           count(*) FILTER (item_date > {since}) AS total_count_24,
           count(*) // count(DISTINCT item_day) AS avg_count,
           (SELECT daily.item_day FROM daily WHERE daily.categ_name = items.categ_name
            ORDER BY item_count DESC, daily.item_day DESC LIMIT 1) AS max_date,
           {weekday_exprs}
    FROM items GROUP BY categ_name)"""


LISTED_SOURCES = r"""
listed AS (
    SELECT DISTINCT unnest(regexp_extract_all(list_text, '\S+')) AS source_url FROM source_lists)"""

# Requires WITH RECURSIVE. Each step assigns a source's token or appends a suffix on collision.
TOKENS = """
queue AS (
    SELECT row_number() OVER (ORDER BY source_id) AS turn, source_id,
           lower(regexp_replace(coalesce(source_name, ''), '[^A-Za-z0-9]', '_', 'g')) AS stem
    FROM sources),
attempts(turn, suffix, taken) AS (
    SELECT 1::BIGINT, '', []::VARCHAR[]
    UNION ALL
    SELECT if(list_contains(taken, stem || suffix), turn, turn + 1),
           if(list_contains(taken, stem || suffix), suffix || '_' || source_id, ''),
           if(list_contains(taken, stem || suffix), taken, list_append(taken, stem || suffix))
    FROM attempts JOIN queue USING (turn)),
tokens AS (
    SELECT source_id, max(stem || suffix) AS token, turn
    FROM attempts JOIN queue USING (turn) GROUP BY ALL)"""

ENTRIES = """
entries AS (
    SELECT DISTINCT * EXCLUDE (categ_names), nullif(categ_names[1], '') AS categ_name
    FROM feed_entries),
source_ids AS (SELECT source_url, max(source_id) AS source_id FROM sources GROUP BY ALL),
categ_ids AS (SELECT categ_name, max(categ_id) AS categ_id FROM categories GROUP BY ALL),
marks AS (
    SELECT source_url, max(item_date) AS mark
    FROM source_ids JOIN news USING (source_id) GROUP BY ALL)"""


def _build_decision_ctes(watermark_join: str) -> str:
    return f"""
held AS (SELECT entries.*, mark FROM entries LEFT JOIN {watermark_join}),
stops AS (
    SELECT poll_id, source_url, min(pos) AS stop FROM held WHERE item_date < mark GROUP BY ALL),
decided AS (
    SELECT held.*,
           CASE WHEN item_date IS NULL THEN 'undated'
                WHEN stop IS NULL OR pos < stop THEN 'accepted'
                WHEN pos = stop THEN 'stop' ELSE 'behind_stop' END AS decision
    FROM held LEFT JOIN stops USING (poll_id, source_url))"""


FIXED_CUTOFF = f"{ENTRIES}, {_build_decision_ctes('marks USING (source_url)')}"

# Requires WITH RECURSIVE. Each feed's snapshots are processed sequentially in poll order.
MOVING_CUTOFF = f"""{ENTRIES},
snapshots AS (
    SELECT poll_id, source_url,
           row_number() OVER (PARTITION BY source_url ORDER BY poll_id) AS turn,
           list(item_date ORDER BY pos) FILTER (item_date IS NOT NULL) AS dates
    FROM entries GROUP BY poll_id, source_url),
walk(source_url, turn, mark) AS (
    SELECT source_url, turn, mark FROM snapshots LEFT JOIN marks USING (source_url) WHERE turn = 1
    UNION ALL
    SELECT source_url, turn + 1,
           greatest(mark, list_max(dates[1:coalesce(
               list_position([moment < mark FOR moment IN dates], true) - 1, len(dates))]))
    FROM walk JOIN snapshots USING (source_url, turn)),
history AS (
    SELECT poll_id, snapshots.source_url, walk.mark, after.mark AS mark_after
    FROM snapshots JOIN walk USING (source_url, turn)
    JOIN walk after ON after.source_url = walk.source_url AND after.turn = walk.turn + 1),
{_build_decision_ctes("history USING (poll_id, source_url)")}"""
