"""DuckDB common table expressions (CTEs) shared across queries."""

LINES = r"""
file_lines AS (
    SELECT *, try_strptime(
        regexp_extract(file_name, '^pageviews-([0-9]{6})[0-9]*-user\.(bz2|csv)$', 1) || '01',
        '%Y%m%d')::DATE AS ds
    FROM pageview_lines),
lines AS (SELECT * FROM file_lines WHERE ds IS NOT NULL AND page_id IS NOT NULL)"""

VIEWS = f"""{LINES},
monthly AS (
    SELECT ds, page_id, sum(coalesce(view_count, 0))::BIGINT AS view_count FROM lines GROUP BY ALL),
totals AS (SELECT page_id, sum(view_count)::BIGINT AS view_count FROM monthly GROUP BY ALL)"""

MEMBERS = """
articles AS (
    SELECT page_id, page_title, replace(page_title, '_', ' ') AS title
    FROM wiki_page WHERE page_namespace = 0),
memberships AS (
    SELECT articles.*, lt_id, lt_title
    FROM articles JOIN categorylinks ON cl_from = page_id JOIN linktarget ON lt_id = cl_target_id
    WHERE cl_type = 'page'),
members AS (
    SELECT DISTINCT page_id, page_title, title
    FROM memberships WHERE lt_title = encode('Living_people'))"""

TARGETS = f"""{VIEWS}, {MEMBERS},
targets AS (
    SELECT *, 1 AS entity_type FROM members JOIN totals USING (page_id)
    ORDER BY view_count DESC, page_id LIMIT 10000)"""

BODIES = f"""{TARGETS},
bodies AS (
    SELECT page_id, page_title, title, summary AS page_body
    FROM targets JOIN page_summaries USING (page_title)
    WHERE outcome = 'ok' AND summary IS NOT NULL)"""

CONTEXTS = f"""{BODIES},
headlines AS (
    SELECT page_id, list(title ORDER BY id) AS titles
    FROM (SELECT DISTINCT * FROM news_entries WHERE title IS NOT NULL) GROUP BY page_id),
contexts AS (
    SELECT page_id, title AS page_title, 'person' AS page_type,
           coalesce(titles, []) AS recent_news, page_body,
           title || '\n\n' || page_body || '\n\n# Recent News:\n'
                 || coalesce(array_to_string(titles, '\n'), '') AS context
    FROM bodies LEFT JOIN headlines USING (page_id))"""

INDEX = """
entries AS (
    SELECT split_part(line_text, ':', 1)::BIGINT AS stream_offset,
           split_part(line_text, ':', 2)::BIGINT AS page_id,
           regexp_replace(line_text, '^[0-9]+:[0-9]+:', '') AS title
    FROM dump_index_lines WHERE regexp_matches(line_text, '^[0-9]{1,18}:[0-9]{1,18}:'))"""

REPLIES = """
parsed AS (
    SELECT *, replace(page_title, '_', ' ') AS title, try_cast(content AS JSON) AS answer
    FROM (SELECT DISTINCT * FROM model_replies)),
checked AS (
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'call_failed'
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (json_type(answer, '$.is_toxic') = 'BOOLEAN'
              AND json_type(answer, '$.revocable') = 'BOOLEAN'
              AND json_type(answer, '$.rationale') = 'VARCHAR'
              AND json_type(answer, '$.penance') IN ('VARCHAR', 'NULL')) IS NOT TRUE
            THEN 'bad_fields'
        WHEN logprobs[7].logprob IS NULL THEN 'no_confidence'
        ELSE 'valid' END AS status
    FROM parsed),
valid AS (
    SELECT *, (answer ->> 'is_toxic') = 'true' AS is_toxic,
           (answer ->> 'revocable') = 'true' AS revocable,
           answer ->> 'rationale' AS rationale, answer ->> 'penance' AS penance,
           exp(logprobs[7].logprob) AS confidence
    FROM checked WHERE status = 'valid'),
judged AS (
    SELECT * REPLACE (if(revocable, penance, NULL) AS penance), is_toxic AS canceled FROM valid)"""

ORDER_BY_LATEST = "ORDER BY replied_at DESC, reply_id DESC"

STATUS = "CASE WHEN canceled THEN 'flagged' WHEN penance IS NULL THEN 'clear' ELSE 'warning' END"

STATISTICS = """
    count(*) FILTER (canceled) AS canceled_count,
    count(*) FILTER (canceled AND revocable) AS revocable_count,
    avg(confidence) AS average_confidence,
    count(*) AS total_count,
    100 * canceled_count / nullif(total_count, 0) AS cancel_ratio,
    100 * revocable_count / nullif(canceled_count, 0) AS revocable_ratio"""

MOVEMENTS = """
log AS (SELECT DISTINCT * FROM ledger_log),
movements AS (
    SELECT seq, (generate_subscripts(ids, 1) - 1)::INT AS entry_no, logged_at,
           lower(sender) AS sender, lower(recipient) AS recipient,
           lower(unnest(ids)) AS token_id, unnest(amounts)::DECIMAL(38, 0) AS amount
    FROM log
    WHERE kind = 'transfer' AND coalesce(sender, recipient) IS NOT NULL
      AND len(ids) = len(amounts) AND len(ids) = list_count(ids)
      AND len(ids) = len([a FOR a IN amounts IF regexp_full_match(a, '[0-9]{1,38}')])),
legs AS (
    SELECT seq, logged_at, token_id, recipient AS account, amount AS received, 0 AS sent
    FROM movements WHERE recipient IS NOT NULL
    UNION ALL
    SELECT seq, logged_at, token_id, sender, 0, amount FROM movements WHERE sender IS NOT NULL),
supplies AS (
    SELECT token_id, sum(if(sender IS NULL, amount, 0)) AS minted,
           sum(if(recipient IS NULL, amount, 0)) AS burned, minted - burned AS supply
    FROM movements GROUP BY token_id)"""


def build_uuid_sql(*keys: str) -> str:
    """Build a SQL expression that derives a name-based UUID from the key columns."""
    digest = f"md5(to_json(struct_pack({', '.join(keys)})))"
    return (
        rf"regexp_replace({digest}, '(.{{8}})(.{{4}}).(...).(...)', '\1-\2-3\3-8\4-')"
    )


def build_upsert_sql(updates: str, *keys: str) -> str:
    """Build a query for the verdicts after upserting ``updates``, a table with one row per key."""
    key_list = ", ".join(keys)
    return f"""
    SELECT coalesce(v.id, {build_uuid_sql(*keys)}) AS id, u.title, u.canceled, u.revocable, u.confidence,
           u.rationale, u.penance, u.dimension,
           if(v.id IS NULL, 'inserted', 'updated') AS change_kind
    FROM {updates} u LEFT JOIN verdicts v USING ({key_list})
    UNION ALL
    SELECT *, 'kept' FROM verdicts ANTI JOIN {updates} USING ({key_list})"""
