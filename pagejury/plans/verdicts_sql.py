"""DuckDB SQL equivalents of the verdict queries."""

from pagejury.plans.inputs_sql import MEMBERS, STATISTICS, STATUS, VIEWS

PUBLIC_COLUMNS = "id, title, confidence, canceled, rationale, penance, dimension"

_VERDICTS_WITH_VIEWS = f"""{VIEWS}, {MEMBERS},
viewed AS (
    SELECT *, (SELECT coalesce(sum(view_count), 0)::BIGINT FROM articles JOIN totals USING (page_id)
               WHERE articles.title = verdicts.title) AS views
    FROM verdicts)"""

VERDICT_STATISTICS = f"SELECT {STATISTICS} FROM verdicts"

VERDICT_STATISTICS_BY_CATEGORY = f"""
WITH {MEMBERS}
SELECT lt_id, {STATISTICS}
FROM verdicts JOIN (SELECT DISTINCT lt_id, title FROM memberships) USING (title) GROUP BY lt_id
"""

FLAG_RATE_BY_POPULARITY = f"""
WITH {_VERDICTS_WITH_VIEWS}
SELECT coalesce(dimension, 'unknown') AS dimension,
       if(views > 0, length(views::VARCHAR), 0)::INT AS view_band, count(*) AS verdict_count,
       count(*) FILTER (canceled) AS canceled_count,
       100 * canceled_count / verdict_count AS cancel_ratio, sum(views)::BIGINT AS view_count,
       sum(if(canceled, views, 0))::BIGINT AS canceled_views
FROM viewed GROUP BY 1, 2
"""

UNFLAGGED_WITH_REMEDY = (
    "SELECT * FROM verdicts WHERE canceled IS FALSE AND penance IS NOT NULL"
)

VERDICT_CARDS = f"""
SELECT id, {STATUS} AS status, if(title <> '', title, 'Unknown') AS card_title,
       if(rationale <> '', rationale, 'N/A') AS card_rationale, nullif(penance, '') AS card_remedy
FROM verdicts
"""

RENDER_VERDICT_LOG = """
SELECT id, title || ': ' || if(canceled, '', 'Not ') || 'Canceled (confidence: '
       || coalesce(confidence::VARCHAR::DECIMAL(38, 2)::VARCHAR, 'N/A')
       || ')\nRationale: ' || coalesce(rationale, 'N/A')
       || if(canceled AND penance IS NOT NULL, '\nPenance: ' || penance, '') || '\n\n' AS log_text
FROM verdicts
"""

TITLE_SUGGESTIONS = f"""
WITH {_VERDICTS_WITH_VIEWS},
offers AS (
    SELECT DISTINCT left(lower(title), unnest([1, 2, 3, 4])) AS typed_text, title, views
    FROM viewed WHERE title <> '')
SELECT typed_text, (row_number() OVER (w ORDER BY views DESC, title))::INT AS suggestion_rank,
       title, views AS view_count, count(*) OVER w AS match_count
FROM offers WINDOW w AS (PARTITION BY typed_text) QUALIFY suggestion_rank <= 10
"""

EXPORT_VERDICTS_JSON = f"SELECT {PUBLIC_COLUMNS}, 7 AS key_count FROM verdicts"
