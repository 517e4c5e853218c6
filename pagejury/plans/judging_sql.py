"""The model reply ingestion queries in DuckDB SQL."""

from pagejury.plans.inputs_sql import (
    BODIES,
    ORDER_BY_LATEST,
    REPLIES,
    build_uuid_sql,
    build_upsert_sql,
)


def _latest(keys: str) -> str:
    return f"latest AS (FROM judged QUALIFY row_number() OVER (PARTITION BY {keys} {ORDER_BY_LATEST}) = 1)"


PENDING_JUDGEMENTS = f"""
WITH {BODIES}, {REPLIES},
work AS (
    SELECT page_id, title, unnest(['honesty', 'fair_play', 'stewardship']) AS dimension
    FROM bodies)
SELECT page_id, dimension, work.title, count(reply_id) AS failed_attempts,
       first(status {ORDER_BY_LATEST}) AS last_status
FROM work LEFT JOIN (FROM checked WHERE model = 'brindle-70b') USING (page_id, dimension)
GROUP BY ALL HAVING count(*) FILTER (status = 'valid') = 0
"""

VALIDATE_MODEL_REPLIES = f"""
WITH {REPLIES}
SELECT reply_id, checked.status, is_toxic, revocable, rationale, penance, confidence
FROM checked LEFT JOIN valid USING (reply_id)
"""

STORE_MODEL_REPLIES = (
    f"""WITH {REPLIES}, {_latest("title")} {build_upsert_sql("latest", "title")}"""
)

STORE_VERDICTS_BY_DIMENSION = f"""
WITH {REPLIES}, {_latest("title, dimension")} {build_upsert_sql("latest", "title", "dimension")}
"""

RECORD_RUN_RESULTS = f"""
WITH {REPLIES}, {_latest("instance_id, page_id")}
SELECT {build_uuid_sql("instance_id", "page_id")} AS id, instance_id, page_id, canceled, confidence,
       rationale, revocable, penance
FROM latest SEMI JOIN wiki_page USING (page_id)
"""

PUBLISH_VERDICT_CHANGES = f"""
WITH {REPLIES}, {_latest("title")}
SELECT title, if(v.id IS NULL, 'insert', 'update') AS operation, v.id AS stored_id,
       list_where(
           ['canceled', 'confidence', 'dimension', 'penance', 'rationale', 'revocable'],
           [differs OR v.id IS NULL FOR differs IN [
               w.canceled IS DISTINCT FROM v.canceled, w.confidence IS DISTINCT FROM v.confidence,
               w.dimension IS DISTINCT FROM v.dimension, w.penance IS DISTINCT FROM v.penance,
               w.rationale IS DISTINCT FROM v.rationale, w.revocable IS DISTINCT FROM v.revocable]]
       ) AS changed_columns,
       w.canceled, w.revocable, w.confidence, w.rationale, w.penance, w.dimension
FROM latest w LEFT JOIN verdicts v USING (title) WHERE len(changed_columns) > 0
"""
