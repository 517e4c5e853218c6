"""DuckDB SQL equivalents of the pageview queries."""

from pagejury.plans.inputs_sql import LINES, TARGETS, VIEWS

PROJECT_TOTAL_VIEWS = f"""
WITH {LINES}
SELECT page_id, sum(coalesce(view_count, 0))::BIGINT AS view_count,
       count(DISTINCT ds)::INT AS month_count
FROM lines WHERE project = 'en.wiki' GROUP BY page_id
"""

PAGEVIEW_LOAD_AUDIT = f"""
WITH {LINES}
SELECT file_name, project, ds, count(*) AS line_count,
       count(*) FILTER (page_id IS NULL) AS lines_without_id,
       count(page_id) FILTER (page_id NOT IN (SELECT page_id FROM wiki_page)) AS lines_unknown_id,
       count(*) - count(DISTINCT (page_title, page_id, access_method, view_count, view_sequence))
           AS repeated_lines,
       coalesce(sum(view_count) FILTER (page_id IS NOT NULL AND ds IS NOT NULL), 0)::BIGINT
           AS views_kept,
       coalesce(sum(view_count) FILTER (page_id IS NULL OR ds IS NULL), 0)::BIGINT AS views_dropped
FROM file_lines GROUP BY file_name, project, ds
"""

BACKFILL_LATE_PAGEVIEWS = f"""
WITH {LINES},
loads AS (
    SELECT page_id, ds, coalesce(view_count, 0) AS views, arrived_at >= '2025-03-05' AS late
    FROM lines)
SELECT page_id, (sum(views) FILTER (NOT late))::BIGINT AS views_before,
       sum(views)::BIGINT AS views_after, (count(DISTINCT ds) FILTER (late))::INT AS months_touched
FROM loads GROUP BY page_id HAVING bool_or(late)
"""

DAILY_VIEW_PEAKS = f"""
WITH {LINES},
entries AS (
    SELECT page_id, ds, unnest(regexp_extract_all(view_sequence, '[^0-9][0-9]+')) AS entry
    FROM lines WHERE regexp_full_match(view_sequence, '([A-_][0-9]{{1,12}})+')),
days AS (
    SELECT page_id, ds + (ascii(entry) - 65) AS day, sum(entry[2:]::BIGINT)::BIGINT AS views
    FROM entries WHERE ascii(entry) - 64 <= day(last_day(ds)) GROUP BY ALL)
SELECT page_id, sum(views)::BIGINT AS daily_total, count(*)::INT AS active_days,
       first(day ORDER BY views DESC, day) AS peak_day, max(views) AS peak_views
FROM days WHERE views > 0 GROUP BY page_id
"""

APPROX_HEAVY_PAGES = f"""
WITH {VIEWS}
SELECT ds, page_id, view_count AS estimated_views,
       (sum(view_count) OVER (PARTITION BY ds))::BIGINT AS month_views
FROM monthly QUALIFY month_views > 0 AND 500 * view_count >= month_views
"""

REBUILD_CATALOG_TABLES = f"""
WITH {TARGETS}
SELECT page_id, totals.view_count, entity_type FROM totals LEFT JOIN targets USING (page_id)
"""
