"""DuckDB SQL equivalents of the text queries, except those that need XML parsing (unsupported)."""

from pagejury.plans.inputs_sql import BODIES, CONTEXTS, INDEX, TARGETS

DUMP_SEEK_RANGES = f"""
WITH {TARGETS}, {INDEX},
streams AS (
    SELECT stream_offset, lead(stream_offset) OVER (ORDER BY stream_offset) AS end_offset,
           list_sort(list(DISTINCT page_id) FILTER (page_id IN (SELECT page_id FROM targets)))
               AS page_ids,
           count(DISTINCT page_id) AS pages_in_stream
    FROM entries GROUP BY stream_offset)
SELECT * FROM streams WHERE len(page_ids) > 0
"""

ENRICH_TARGET_BODIES = f"""
WITH {BODIES}
SELECT page_id, page_title, page_body, length(page_body)::INT AS body_length FROM bodies
"""

BUILD_NEWS_CONTEXTS = f"WITH {CONTEXTS} SELECT * FROM contexts"

LOAD_NEWS_ENTRIES = """
SELECT DISTINCT id,
       CASE WHEN page_id || url || title || full_text || markdown_text IS NULL THEN 'null_field'
            WHEN page_id IN (SELECT page_id FROM wiki_page) THEN 'loaded'
            ELSE 'unknown_page' END AS load_status,
       page_id, url, title, full_text, markdown_text
FROM news_entries
"""
