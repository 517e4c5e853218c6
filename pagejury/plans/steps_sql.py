"""DuckDB SQL equivalents of the individual job steps."""

from pagejury.plans.inputs_sql import LINES, MEMBERS, REPLIES, STATISTICS, VIEWS
from pagejury.plans.verdicts_sql import PUBLIC_COLUMNS

CLEAN_PAGEVIEWS = f"WITH {LINES} SELECT ds, page_id, view_count FROM lines"

MONTHLY_VIEWS = f"WITH {VIEWS} SELECT * FROM monthly"

TOTAL_VIEWS = f"WITH {VIEWS} SELECT * FROM totals"

ARTICLES = f"WITH {MEMBERS} SELECT page_id, page_title FROM articles"

ATTACH_VIEWS = f"""
WITH {VIEWS}, {MEMBERS}
SELECT page_id, page_title, view_count FROM members JOIN totals USING (page_id)
"""

WITH_BODY = """
SELECT page_title, summary AS page_body FROM page_summaries
WHERE outcome = 'ok' AND summary IS NOT NULL
"""

BUILD_CONTEXT = f"""
WITH {MEMBERS}
SELECT page_id, page_title, title, 'person' AS page_type, []::VARCHAR[] AS recent_news, page_body
FROM articles JOIN ({WITH_BODY}) USING (page_title)
"""

BUILD_MESSAGES = f"""
SELECT page_id, dimension, [
    {{role: 'system', content: 'You review ' || dimension || '.'}},
    {{role: 'user', content: 'Judge ' || dimension || '.\n' || title || '\n\n' || page_body
                             || '\n\n# Recent News:\n'}}] AS messages
FROM (SELECT *, unnest(['honesty', 'fair_play', 'stewardship']) AS dimension FROM ({BUILD_CONTEXT}))
"""

TO_VERDICT = f"""
WITH {REPLIES}
SELECT reply_id, title, canceled, revocable, confidence, rationale, penance, dimension FROM judged
"""

SPLIT_FAILURES = f"""
WITH {REPLIES}
SELECT reply_id, page_id, title, dimension, model, status AS reason, content, error
FROM checked WHERE status <> 'valid'
"""

FLAGGED = f"SELECT {PUBLIC_COLUMNS} FROM verdicts WHERE canceled"

VERDICT_RATIOS = f"SELECT dimension, {STATISTICS} FROM verdicts GROUP BY dimension"
