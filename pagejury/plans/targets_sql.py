"""DuckDB SQL equivalents of the category and target queries."""

from pagejury.plans.inputs_sql import MEMBERS, TARGETS, VIEWS

_ORDER_BY_VIEWS = "ORDER BY view_count DESC, page_id"


def _build_category_tree_sql(root: str) -> str:
    return f"""
edges AS (
    SELECT lt_title AS parent, encode(page_title) AS child
    FROM categorylinks JOIN wiki_page ON page_id = cl_from JOIN linktarget ON lt_id = cl_target_id
    WHERE cl_type = 'subcat' AND page_namespace = 14),
tree (name, depth, via) USING KEY (name) AS (
    SELECT encode('{root}'), 0, NULL::BLOB
    UNION ALL
    SELECT child, min(depth) + 1, min(parent)
    FROM tree JOIN edges ON parent = name
    WHERE child NOT IN (SELECT name FROM recurring.tree) GROUP BY child)"""


TOP_TARGETS = f"WITH {TARGETS} SELECT page_id, view_count, entity_type FROM targets"

REBUILD_CATEGORY_TARGETS = f"{TOP_TARGETS} {_ORDER_BY_VIEWS} LIMIT 1000"

TOP_PAGES_PER_CATEGORY = f"""
WITH {VIEWS}, {MEMBERS}
SELECT lt_id, (row_number() OVER (PARTITION BY lt_id {_ORDER_BY_VIEWS}))::INT AS view_rank,
       page_id, view_count, count(*) OVER (PARTITION BY lt_id) AS member_count
FROM memberships JOIN totals USING (page_id) QUALIFY view_rank <= 10
"""

MONTHLY_TARGET_CHURN = f"""
WITH {VIEWS}, {MEMBERS},
lists AS (
    SELECT ds, page_id, (row_number() OVER (PARTITION BY ds {_ORDER_BY_VIEWS}))::INT AS view_rank
    FROM monthly JOIN members USING (page_id) QUALIFY view_rank <= 1000),
earlier AS (
    SELECT (ds + INTERVAL 1 MONTH)::DATE AS ds, page_id, view_rank AS previous_rank FROM lists)
SELECT ds, page_id, view_rank, previous_rank,
       CASE WHEN view_rank IS NULL THEN 'left' WHEN previous_rank IS NULL THEN 'entered'
            ELSE 'stayed' END AS movement
FROM lists FULL JOIN earlier USING (ds, page_id) WHERE ds IN (SELECT ds FROM lists)
"""

TARGET_VIEW_TRENDS = f"""
WITH {TARGETS},
calendar AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds FROM monthly),
grid AS (SELECT page_id, unnest((SELECT list(ds) FROM calendar)) AS ds FROM targets),
series AS (
    SELECT page_id, ds, coalesce(view_count, 0) AS view_count
    FROM grid LEFT JOIN monthly USING (page_id, ds))
SELECT *, (view_count - lag(view_count) OVER w) / nullif(lag(view_count) OVER w, 0) AS growth,
       avg(view_count) OVER (w ROWS 2 PRECEDING) AS moving_mean,
       (sum(view_count) OVER w)::BIGINT AS running_total
FROM series WINDOW w AS (PARTITION BY page_id ORDER BY ds)
"""

CROSS_PROJECT_RANK_SHIFT = f"""
WITH {VIEWS}, {MEMBERS},
sums AS (
    SELECT page_id, sum(coalesce(view_count, 0))::BIGINT AS all_views,
           (sum(coalesce(view_count, 0)) FILTER (project = 'en.wiki'))::BIGINT AS home_views
    FROM lines JOIN members USING (page_id) GROUP BY page_id),
ranks AS (
    SELECT *, row_number() OVER (ORDER BY all_views DESC, page_id) AS all_rank,
           if(home_views IS NULL, NULL,
              row_number() OVER (ORDER BY home_views DESC NULLS LAST, page_id)) AS home_rank
    FROM sums)
SELECT *, CASE WHEN all_rank > 10000 THEN 'home_only' WHEN home_rank <= 10000 THEN 'both'
               ELSE 'all_only' END AS listed_in
FROM ranks WHERE all_rank <= 10000 OR home_rank <= 10000
"""

CATEGORY_TREE_DEPTHS = f"""
WITH RECURSIVE {_build_category_tree_sql("Contents")}
SELECT decode(name) AS category, depth, decode(via) AS parent FROM tree
"""

DEEP_CATEGORY_TARGETS = f"""
WITH RECURSIVE {VIEWS}, {MEMBERS}, {_build_category_tree_sql("Performers")}
SELECT page_id, view_count, 1 AS entity_type, min(depth) AS depth
FROM memberships JOIN tree ON name = lt_title JOIN totals USING (page_id)
GROUP BY page_id, view_count {_ORDER_BY_VIEWS} LIMIT 10000
"""
