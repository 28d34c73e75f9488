"""Validate each gateway pull's pagination cursor chain to detect missing pages.

Each page is an edge from its request cursor (``origin``) to its next cursor (``cursor``).
"""

from pyspark.sql import DataFrame

from reckonry.functions.expressions import named_columns
from reckonry.functions.parsing import iso_date
from reckonry.operators.gateway import parse_pages
from reckonry.operators.groups import first_per_key, union_by_name
from reckonry.storage.scratch import materialize

_PULL_KEY = ["pull_date", "pull_id"]
_FROM = [*_PULL_KEY, "origin"]
_TO = [*_PULL_KEY, "cursor"]
# Sentinel for the absent cursor before the first page and after the last page.
_EMPTY_CURSOR = "''"


def audit_pulls(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each pull's total and reachable page counts, first failed check and day state."""
    requests = requests.selectExpr(
        "* EXCEPT (pull_date)", f"{iso_date('pull_date')} AS pull_date"
    )
    links = materialize(_build_page_links(pages, requests))
    fetched_cursors = links.selectExpr(
        *_PULL_KEY, "origin AS cursor", "true AS leads_on"
    ).distinct()
    flagged_links = links.join(_find_reachable_cursors(links), _FROM, "left").join(
        fetched_cursors, _TO, "left"
    )
    is_next_page_missing = (
        f"is_reached AND cursor != {_EMPTY_CURSOR} AND leads_on IS NULL"
    )
    status_expr = """CASE WHEN reached_pages = 0 THEN 'NO_FIRST_PAGE'
                     WHEN missing_cursor IS NOT NULL THEN 'LOST_PAGE'
                     WHEN last_pages = 0 THEN 'NO_END'
                     WHEN reached_pages < pages THEN 'STRAY_PAGES'
                     ELSE 'COMPLETE' END AS status"""
    is_ready = "every(status = 'COMPLETE') OVER (PARTITION BY pull_date)"
    return (
        union_by_name(requests.select(*_PULL_KEY).dropna(), flagged_links)
        .groupBy(*_PULL_KEY)
        .agg(
            *named_columns(
                pages="count(origin)",
                reached_pages="count(is_reached)",
                missing_cursor=f"min(cursor) FILTER (WHERE {is_next_page_missing})",
                last_pages=f"count_if(is_reached AND cursor = {_EMPTY_CURSOR})",
            )
        )
        .selectExpr("* EXCEPT (last_pages)", status_expr)
        .selectExpr("*", f"if({is_ready}, 'READY', 'BROKEN') AS day_state")
    )


def _build_page_links(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each file's latest readable page to the pull of its latest successful request."""
    readable_pages = parse_pages(pages).filter("is_readable")
    cursors = readable_pages.selectExpr(
        "_file_name",
        "_loaded_at",
        f"coalesce(body.next_cursor, {_EMPTY_CURSOR}) AS cursor",
    )
    successful_requests = requests.filter("http_status = 200")
    latest_requests = first_per_key(
        successful_requests, ["_file_name"], "requested_at DESC, request_id DESC"
    )
    return (
        first_per_key(cursors, ["_file_name"], "_loaded_at DESC")
        .join(latest_requests.filter("pull_date IS NOT NULL"), "_file_name")
        .selectExpr(
            *_PULL_KEY, f"coalesce(request_cursor, {_EMPTY_CURSOR}) AS origin", "cursor"
        )
    )


def _find_reachable_cursors(links: DataFrame) -> DataFrame:
    """Return the origin cursors reachable from the start of their pull.

    Uses pointer jumping: each iteration joins unresolved paths to their predecessors, doubling
    their length. A chain of n pages takes log n iterations and is never traversed by a single task.
    """
    edges = links.filter(f"cursor NOT IN ({_EMPTY_CURSOR}, origin)")
    paths = edges.distinct()
    while True:
        resolved = paths.filter(f"origin = {_EMPTY_CURSOR}")
        reachable = resolved.selectExpr(*_PULL_KEY, "cursor AS origin")
        if (
            edges.join(reachable, _FROM, "left_semi")
            .join(resolved, _TO, "left_anti")
            .isEmpty()
        ):
            roots = links.select(*_FROM).filter(f"origin = {_EMPTY_CURSOR}")
            return (
                union_by_name(reachable, roots)
                .selectExpr("*", "true AS is_reached")
                .distinct()
            )
        predecessors = paths.selectExpr(
            *_PULL_KEY, "cursor AS origin", "origin AS earlier"
        )
        extended = paths.join(resolved, _TO, "left_anti").join(predecessors, _FROM)
        extended = extended.selectExpr(*_PULL_KEY, "earlier AS origin", "cursor")
        paths = materialize(union_by_name(resolved, extended).distinct())
