"""The audit queries in DuckDB SQL."""

from pagejury.plans.inputs_sql import TARGETS


def _build_rule_sql(table: str, column: str, kind: str, violations: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS rule_kind,
       {violations} AS violations, count(*) AS row_count FROM {table}"""


def _build_not_null_sql(table: str, columns: str) -> list[str]:
    return [
        _build_rule_sql(table, c, "not_null", f"count(*) FILTER ({c} IS NULL)")
        for c in columns.split()
    ]


def _build_unique_sql(table: str, columns: str) -> str:
    return _build_rule_sql(
        table, columns, "unique", f"count(({columns})) - count(DISTINCT ({columns}))"
    )


def _build_foreign_key_sql(
    table: str, column: str, parent_keys: str = "page_id FROM wiki_page"
) -> str:
    orphan_count = f"count({column}) FILTER ({column} NOT IN (SELECT {parent_keys}))"
    return _build_rule_sql(table, column, "foreign_key", orphan_count)


CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        *_build_not_null_sql(
            "news_entries", "id page_id url title full_text markdown_text"
        ),
        *_build_not_null_sql(
            "verdicts", "id title canceled revocable confidence rationale dimension"
        ),
        _build_unique_sql("news_entries", "id"),
        _build_unique_sql("verdicts", "id"),
        _build_unique_sql("verdicts", "title"),
        _build_unique_sql("wiki_page", "page_id"),
        _build_unique_sql("model_replies", "instance_id,page_id"),
        _build_foreign_key_sql("news_entries", "page_id"),
        _build_foreign_key_sql("model_replies", "page_id"),
        _build_foreign_key_sql("categorylinks", "cl_from"),
        _build_foreign_key_sql(
            "categorylinks", "cl_target_id", "lt_id FROM linktarget"
        ),
    ]
)

STALE_VERDICTS = f"""
WITH {TARGETS},
stale AS (
    SELECT id, title,
           CASE WHEN title IN (SELECT title FROM members) THEN 'outranked'
                WHEN title IN (SELECT title FROM articles) THEN 'not_member'
                ELSE 'no_page' END AS reason
    FROM verdicts ANTI JOIN targets USING (title))
SELECT *, (SELECT min(page_id) FROM articles WHERE reason = 'no_page'
           AND lower(trim(articles.title, ' ')) = lower(trim(replace(stale.title, '_', ' '), ' ')))
              AS suggested_page_id
FROM stale
"""
