"""DuckDB SQL equivalents of the model behaviour queries."""

from pagejury.plans.inputs_sql import ORDER_BY_LATEST, REPLIES, STATUS

VOTES = f"""{REPLIES},
votes AS (
    FROM valid QUALIFY row_number() OVER (PARTITION BY page_id, dimension, model {ORDER_BY_LATEST}) = 1)"""

RUN_HEALTH_REPORT = f"""
WITH {REPLIES}
SELECT instance_id, model, dimension, count(*) AS reply_count,
       count(DISTINCT page_id) AS page_count,
       count(*) FILTER (status = 'valid') AS valid_count,
       count(*) FILTER (status = 'call_failed') AS call_failed_count,
       count(*) FILTER (status = 'bad_json') AS bad_json_count,
       count(*) FILTER (status = 'bad_fields') AS bad_fields_count,
       count(*) FILTER (status = 'no_confidence') AS no_confidence_count,
       page_count - count(DISTINCT page_id) FILTER (status = 'valid') AS unanswered_pages,
       sum(coalesce(len(logprobs), 0))::BIGINT AS token_count,
       median(confidence) AS median_confidence,
       min(replied_at) AS first_reply_at, max(replied_at) AS last_reply_at
FROM checked LEFT JOIN (SELECT reply_id, confidence FROM valid) USING (reply_id)
GROUP BY instance_id, model, dimension
"""

RUN_DRIFT = f"""
WITH {REPLIES},
results AS (
    SELECT model, dimension, instance_id, page_id, is_toxic, confidence,
           dense_rank() OVER (PARTITION BY model, dimension ORDER BY instance_id) AS run_no
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY instance_id, model, dimension, page_id {ORDER_BY_LATEST}) = 1),
earlier AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM results)
SELECT model, dimension, max(a.instance_id) AS instance_id,
       max(b.instance_id) AS previous_instance_id,
       count(a.confidence + b.confidence) AS shared_pages,
       count(*) FILTER (b.is_toxic IS NULL) AS added_pages,
       count(*) FILTER (a.is_toxic IS NULL) AS dropped_pages,
       count(*) FILTER (a.is_toxic > b.is_toxic) AS newly_flagged,
       count(*) FILTER (a.is_toxic < b.is_toxic) AS newly_cleared,
       avg(abs(a.confidence - b.confidence)) AS mean_confidence_shift
FROM results a FULL JOIN earlier b USING (model, dimension, run_no, page_id)
GROUP BY model, dimension, run_no HAVING count(a.is_toxic) > 0 AND count(b.is_toxic) > 0
"""

VERDICT_HISTORY = f"""
WITH {REPLIES},
marked AS (
    SELECT *, is_toxic IS DISTINCT FROM lag(is_toxic) OVER w AS opens
    FROM valid WINDOW w AS (PARTITION BY title, dimension ORDER BY replied_at, reply_id)),
numbered AS (
    SELECT *, (count_if(opens) OVER w)::INT AS period_no
    FROM marked WINDOW w AS (PARTITION BY title, dimension ORDER BY replied_at, reply_id))
SELECT title, dimension, period_no, is_toxic AS canceled, min(replied_at) AS valid_from,
       lead(min(replied_at)) OVER (PARTITION BY title, dimension ORDER BY period_no) AS valid_to,
       count(*) AS reply_count, first(model ORDER BY replied_at, reply_id) AS opened_by
FROM numbered GROUP BY title, dimension, period_no, is_toxic
"""

LOCATE_FLAG_CONFIDENCE = rf"""
WITH {REPLIES},
bare AS (
    SELECT *, [regexp_replace(coalesce(e.token, ''), '[ \t\r\n]', '', 'g') FOR e IN logprobs] AS t
    FROM valid),
located AS (
    SELECT *, [i FOR i IN range(1, len(t)) IF t[i + 1] IN ('true', 'false')
               AND ends_with(array_to_string(t[1:i], ''), '"is_toxic":')][1]::INT AS flag_index
    FROM bare)
SELECT reply_id, model, flag_index, exp(logprobs[flag_index + 1].logprob) AS flag_confidence,
       confidence, flag_index IS DISTINCT FROM 6 AS misplaced
FROM located
"""

MODEL_AGREEMENT = f"""
WITH {VOTES},
pairs AS (
    SELECT dimension, a.model AS model_a, b.model AS model_b, count(*) AS n,
           count(*) FILTER (a.is_toxic = b.is_toxic) AS agreed,
           count(*) FILTER (a.is_toxic) AS flagged_a, count(*) FILTER (b.is_toxic) AS flagged_b,
           flagged_a * flagged_b + (n - flagged_a) * (n - flagged_b) AS e
    FROM votes a JOIN votes b USING (page_id, dimension) WHERE a.model < b.model
    GROUP BY dimension, model_a, model_b)
SELECT dimension, model_a, model_b, n AS shared_pages, agreed, flagged_a, flagged_b,
       (n * agreed - e) / nullif(n * n - e, 0) AS kappa
FROM pairs
"""

MODEL_CONSENSUS = f"""
WITH {VOTES},
sided AS (
    SELECT *, nullif(avg(is_toxic::INT) OVER (PARTITION BY page_id, dimension), 0.5) > 0.5
                  AS canceled
    FROM votes)
SELECT page_id, dimension, count(*)::INT AS vote_count, count_if(is_toxic)::INT AS flagged_votes,
       canceled, avg(if(is_toxic, confidence, 1 - confidence)) AS flag_score,
       coalesce(list(model ORDER BY model) FILTER (is_toxic <> canceled), []) AS dissenters
FROM sided GROUP BY page_id, dimension, canceled
"""

EXEMPLAR_AGREEMENT = f"""
WITH {REPLIES},
tiers AS (
    SELECT model, title, {STATUS} AS tier
    FROM judged QUALIFY row_number() OVER (PARTITION BY model, title {ORDER_BY_LATEST}) = 1),
asked AS (
    SELECT DISTINCT title, label, unnest((SELECT list(DISTINCT model) FROM model_replies)) AS model
    FROM exemplars)
SELECT model, label, coalesce(tier, 'missing') AS status, count(*) AS exemplar_count,
       label || '/' || status IN ('canceled/flagged', 'undetermined/warning', 'safe/clear')
           AS agrees
FROM asked LEFT JOIN tiers USING (model, title) GROUP BY model, label, tier
"""

CONFIDENCE_AGAINST_LABELS = f"""
WITH {REPLIES},
labels AS (
    SELECT title, min(label) = 'canceled' AS hand_flag FROM exemplars
    GROUP BY title HAVING count(DISTINCT label) = 1 AND min(label) IN ('canceled', 'safe'))
SELECT model, least(floor(10 * confidence), 9)::INT AS confidence_bin, count(*) AS reply_count,
       count(*) FILTER (is_toxic = hand_flag) AS correct_count,
       correct_count / reply_count AS accuracy, avg(confidence) AS mean_confidence
FROM valid JOIN labels USING (title) GROUP BY model, confidence_bin
"""
