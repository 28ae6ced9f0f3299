"""High-water mark filtering for incremental feed loads.

Feeds cannot be queried by date range, so every poll also returns old entries. A source's high-water
mark (``mark``) is its latest stored date. A snapshot's entries are accepted in document order until
the first one dated strictly before the mark; that entry and all subsequent ones are dropped,
regardless of their dates.

Windows here are partitioned by snapshot (one downloaded document), never by a whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.functions.expressions import aliased_exprs
from newsloom.operators.dimensions import get_current_ids
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import assign_poll_blocks
from newsloom.schemas import ENTRY_KEY, ITEM_KEY, SNAPSHOT_KEY
from newsloom.sources.scratch import (
    get_known_size,
    materialize,
    materialize_table,
    materialize_with_metrics,
)

_SNAPSHOT_WINDOW = f"PARTITION BY {', '.join(SNAPSHOT_KEY)}"


def source_high_water_mark(news: DataFrame) -> DataFrame:
    """Return the high-water ``mark`` of every ``source_id`` that has news."""
    return news.groupBy("source_id").agg(*aliased_exprs(mark="max(item_date)"))


def feed_marks(news: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the high-water ``mark`` of every registered ``source_url`` that has news."""
    source_ids = get_current_ids(sources, "source_url", "source_id")
    return source_ids.join(source_high_water_mark(news), "source_id").select(
        "source_url", "mark"
    )


def _with_decision(entries: DataFrame) -> DataFrame:
    """Add the cutoff ``decision`` to entries that already have their snapshot's ``mark``."""
    stop_pos = f"min(if(item_date < mark, pos, NULL)) OVER ({_SNAPSHOT_WINDOW})"
    decision = """CASE WHEN item_date IS NULL THEN 'undated'
                       WHEN pos = stop THEN 'stop'
                       WHEN pos > stop THEN 'behind_stop'
                       ELSE 'accepted' END"""
    with_stop_pos = entries.selectExpr("*", f"{stop_pos} AS stop")
    return with_stop_pos.selectExpr("* EXCEPT (stop)", f"{decision} AS decision")


def incremental_cutoff(entries: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``mark`` and ``decision`` to entries, using the same marks for every snapshot."""
    return _with_decision(lookup(entries, marks, "source_url"))


def moving_cutoff(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``mark`` and ``decision`` to entries, using the history from ``compute_mark_history``."""
    snapshot_marks = history.selectExpr(*SNAPSHOT_KEY, "mark_before AS mark")
    return _with_decision(entries.join(snapshot_marks, SNAPSHOT_KEY))


def accepted(entries: DataFrame) -> DataFrame:
    """Return the entries accepted by a cutoff."""
    return entries.filter("decision = 'accepted'").drop("mark", "decision")


def _advance_mark_sql(steps: str, mark: str) -> str:
    """Build SQL that advances ``mark`` using the first step whose ``up_to`` it does not exceed."""
    matching_steps = f"filter({steps}, step -> {mark} IS NULL OR {mark} <= step.up_to)"
    return f"coalesce(get({matching_steps}, 0).mark, {mark})"


def _build_snapshot_steps(entries: DataFrame, advance_condition: str) -> DataFrame:
    """Reduce each snapshot to a compact step function, ``steps``, from input mark to output mark.

    An entry passes the cutoff if the mark is at most the running minimum date at its position. The
    mark then advances to the running maximum date. A sorted feed needs only one step.
    """
    running_window = f"OVER ({_SNAPSHOT_WINDOW} ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    step = "if(up_to IS NULL, NULL, struct(up_to, mark))"
    return (
        entries.selectExpr(
            *ENTRY_KEY,
            "item_date",
            f"if({advance_condition}, item_date, NULL) AS raised",
        )
        .selectExpr(
            "*",
            f"min(item_date) {running_window} AS oldest",
            f"max(raised) {running_window} AS newest",
        )
        .groupBy(
            *SNAPSHOT_KEY, *aliased_exprs(up_to="if(raised = newest, oldest, NULL)")
        )
        .agg(*aliased_exprs(mark="max(newest)"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*aliased_exprs(steps=f"sort_array(collect_list({step}))"))
    )


def _compose_steps_sql() -> str:
    """Build SQL that composes the steps of all ``parts`` in order, merging those with equal marks."""
    distinct_steps = (
        "filter(chain, (link, i) -> NOT link.mark <=> get(chain, i + 1).mark)"
    )
    composed_step = f"named_struct('up_to', link.up_to, 'mark', {_advance_mark_sql('part.steps', 'link.mark')})"
    trailing_steps = "filter(part.steps, step -> nvl(step.up_to > try_element_at(chain, -1).up_to, true))"
    return f"""aggregate(
        parts,
        CAST(array() AS array<struct<up_to:timestamp_ntz, mark:timestamp_ntz>>),
        (chain, part) -> concat(transform({distinct_steps}, link -> {composed_step}), {trailing_steps}))"""


def _propagate_marks(df: DataFrame, id_column: str) -> DataFrame:
    """Advance each row's ``mark`` through its ``parts``; emit a row per part, keyed by ``id_column``."""
    next_mark = _advance_mark_sql("part.steps", "element_at(seen, -1)")
    marks = f"aggregate(parts, array(mark), (seen, part) -> array_append(seen, {next_mark}))"
    transitions = (
        "arrays_zip(ids, slice(marks, 1, size(ids)), slice(marks, 2, size(ids)))"
    )
    return df.selectExpr(
        "source_url", f"parts.{id_column} AS ids", f"{marks} AS marks"
    ).selectExpr(
        "source_url", f"inline({transitions}) AS ({id_column}, mark_before, mark_after)"
    )


def _scan_mark_history(
    entries: DataFrame, marks: DataFrame, poll_blocks: DataFrame, advance_condition: str
) -> DataFrame:
    """Compute the mark history, advancing only on accepted entries that meet ``advance_condition``."""
    blocks = (
        lookup(
            _build_snapshot_steps(entries, advance_condition),
            poll_blocks,
            "poll_id",
            "inner",
        )
        .groupBy("source_url", "block")
        .agg(*aliased_exprs(parts="sort_array(collect_list(struct(poll_id, steps)))"))
    )
    feeds = (
        blocks.selectExpr("source_url", "block", f"{_compose_steps_sql()} AS steps")
        .groupBy("source_url")
        .agg(*aliased_exprs(parts="sort_array(collect_list(struct(block, steps)))"))
        .join(marks, "source_url", "left")
    )
    start_marks = _propagate_marks(feeds, "block").selectExpr(
        "source_url", "block", "mark_before AS mark"
    )
    return _propagate_marks(
        blocks.join(start_marks, ["source_url", "block"], "left"), "poll_id"
    )


def compute_mark_history(entries: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute each snapshot's ``mark_before`` and ``mark_after`` as if polls were loaded sequentially.

    Each poll's cutoff depends on the previous one, but a parallel prefix scan avoids looping over
    polls: snapshots are reduced to step functions, the functions are composed within blocks of
    polls, a pass over each feed's blocks finds the mark at the start of every block, and the blocks
    are then scanned independently. ``marks`` holds the initial high-water marks.
    """
    return _scan_mark_history(entries, marks, assign_poll_blocks(entries), "true")


def _find_conflicting_candidates(candidates: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the candidates for items in ``owners``, each with the highest mark that accepts it."""
    running_window = f"OVER ({_SNAPSHOT_WINDOW} ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    with_thresholds = candidates.selectExpr(
        *SNAPSHOT_KEY, *ITEM_KEY, f"min(item_date) {running_window} AS up_to"
    )
    return materialize(lookup(with_thresholds, owners, ITEM_KEY, "left_semi"))


def compute_deduplicated_mark_history(
    entries: DataFrame, marks: DataFrame
) -> DataFrame:
    """Compute the history like ``compute_mark_history``, but with deduplication after every poll.

    An item advances only the mark of its owner, the first feed to load it, and no mark if it is
    already ``stored``. Ownership in turn depends on the marks, so it is resolved by fixed-point
    iteration: each item found in several feeds gets a provisional owner, which is updated until it
    is consistent with the cutoffs. Every iteration finalizes at least one more poll, so the result
    is exact; a few iterations usually suffice. An iteration rescans only the feeds that gained or
    lost an item, starting from the poll where that item first appeared.
    """
    candidates = entries.select(*ENTRY_KEY, *ITEM_KEY, "stored")
    poll_blocks = assign_poll_blocks(entries)
    first_feed = "min(struct(poll_id, source_url)).source_url"
    owners = materialize_table(
        candidates.filter("item_url IS NOT NULL AND NOT stored")
        .groupBy(*ITEM_KEY)
        .agg(
            *aliased_exprs(
                owner=first_feed, shared="min(source_url) <> max(source_url)"
            )
        )
        .filter("shared")
        .drop("shared")
    )

    def scan_with_owners(
        df: DataFrame, item_owners: DataFrame, start_marks: DataFrame
    ) -> DataFrame:
        advance_condition = "NOT stored AND nvl(owner = source_url, true)"
        return _scan_mark_history(
            lookup(df, item_owners, ITEM_KEY),
            start_marks,
            poll_blocks,
            advance_condition,
        )

    history = materialize(scan_with_owners(candidates, owners, marks))
    if not get_known_size(owners):
        return history
    conflicts = _find_conflicting_candidates(candidates, owners)
    accepted_snapshot = (
        "if(nvl(mark_before <= up_to, true), struct(poll_id, source_url), NULL)"
    )
    while True:
        owners, metrics = materialize_with_metrics(
            conflicts.join(history, SNAPSHOT_KEY)
            .groupBy(*ITEM_KEY)
            .agg(
                *aliased_exprs(
                    winner=f"min({accepted_snapshot}).source_url",
                    offered="min(poll_id)",
                )
            )
            .join(owners.selectExpr(*ITEM_KEY, "owner AS guess"), ITEM_KEY)
            .selectExpr(*ITEM_KEY, "nvl(winner, guess) AS owner", "guess", "offered"),
            corrected="count_if(owner <> guess)",
        )
        if not metrics["corrected"]:
            return history
        affected_feeds = materialize_table(
            owners.filter("owner <> guess")
            .selectExpr("explode(array(owner, guess)) AS source_url", "offered")
            .groupBy("source_url")
            .agg(*aliased_exprs(since="min(offered)"))
        )
        previous_history = lookup(history, affected_feeds, "source_url")
        unchanged_history = previous_history.filter("nvl(poll_id < since, true)").drop(
            "since"
        )
        stale_by_feed = previous_history.filter("poll_id >= since").groupBy(
            "source_url"
        )
        start_marks = stale_by_feed.agg(
            *aliased_exprs(mark="min_by(mark_before, poll_id)")
        )
        to_rescan = lookup(candidates, affected_feeds, "source_url").filter(
            "poll_id >= since"
        )
        history = materialize(
            unchanged_history.unionByName(
                scan_with_owners(to_rescan, owners, start_marks)
            )
        )
