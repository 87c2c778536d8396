"""Reference SQL for queries whose result plain SQL can state.

Each entry is DuckDB SQL over the crawl tables registered as views under
their own names.  Tests run the Spark job and the SQL on the same folder and
compare the results as multisets.  The SQL constants live beside the code of
the jobs they check; this module only gathers them by query name.
"""

from __future__ import annotations

from .functions.text import PY_WHITESPACE
from .operators import archive, crawls, fetches, records, warehouse
from .sources.envelopes import READ_ENVELOPES_SQL


def _ws(sql: str) -> str:
    return sql.replace("WS", PY_WHITESPACE)


def _over_envelopes(sql: str) -> str:
    return f"WITH env AS ({READ_ENVELOPES_SQL}) {sql}"


ORACLE_SQL: dict[str, str] = {
    "site_daily_volume": warehouse.SITE_DAILY_VOLUME_SQL,
    "author_leaderboard": _ws(warehouse.AUTHOR_LEADERBOARD_SQL),
    "description_coverage": _ws(warehouse.DESCRIPTION_COVERAGE_SQL),
    "fragment_twins": warehouse.FRAGMENT_TWINS_SQL,
    "warehouse_session_summary": warehouse.SESSION_SUMMARY_SQL,
    "title_metrics_backfill": _ws(warehouse.TITLE_METRICS_BACKFILL_SQL),
    "latest_story_version": warehouse.LATEST_STORY_VERSION_SQL,
    "fetch_failure_report": fetches.FETCH_FAILURE_REPORT_SQL,
    "late_fetch_report": fetches.LATE_FETCH_REPORT_SQL,
    "url_fetch_daily": fetches.URL_FETCH_DAILY_SQL,
    "session_id_collisions": crawls.SESSION_ID_COLLISIONS_SQL,
    "crawl_schedule_gaps": crawls.CRAWL_SCHEDULE_GAPS_SQL,
    "read_envelopes": READ_ENVELOPES_SQL,
    "declared_vs_actual_count": _over_envelopes(records.DECLARED_VS_ACTUAL_SQL),
    "duplicate_envelope_files": archive.DUPLICATE_ENVELOPE_FILES_SQL,
    "story_lifetime": warehouse.STORY_LIFETIME_SQL,
}
