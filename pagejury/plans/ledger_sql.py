"""The ledger queries in DuckDB SQL."""

from pagejury.plans.inputs_sql import MOVEMENTS

LOAD_TOKEN_LEDGER = f"WITH {MOVEMENTS} SELECT * FROM movements"

ISSUE_TOKENS = f"""
WITH {MOVEMENTS},
requests AS (
    SELECT seq, lower(ids[1]) AS token_id, lower(recipient) AS recipient,
           amounts[1]::DECIMAL(38, 0) AS amount
    FROM log
    WHERE kind = 'request' AND recipient IS NOT NULL AND len(ids) = 1 AND ids[1] IS NOT NULL
      AND len(amounts) = 1 AND regexp_full_match(amounts[1], '[0-9]{{1,38}}')),
decided AS (
    SELECT requests.*,
           coalesce(nullif(supply, 0), first_value(nullif(amount, 0) IGNORE NULLS) OVER earlier, 0)
               AS supply_before
    FROM requests LEFT JOIN supplies USING (token_id)
    WINDOW earlier AS (
        PARTITION BY token_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN supply_before = 0 THEN 'accepted' WHEN supply_before <> 0 THEN 'rejected'
               ELSE 'invalid' END AS decision
FROM (SELECT seq FROM log WHERE kind = 'request') LEFT JOIN decided USING (seq)
"""

TOKEN_BALANCES = f"""
WITH {MOVEMENTS}
SELECT account, token_id, sum(received) AS received, sum(sent) AS sent,
       sum(received - sent) AS balance
FROM legs GROUP BY account, token_id
"""

LOOKUP_BALANCES = f"""
SELECT lookup_id, account, token_id, known IS NOT NULL AS seen,
       CASE WHEN known THEN balance WHEN account || token_id IS NOT NULL THEN 0 END AS balance
FROM (SELECT lookup_id, lower(account) AS account, lower(token_id) AS token_id FROM balance_lookups)
LEFT JOIN (SELECT *, true AS known FROM ({TOKEN_BALANCES})) USING (account, token_id)
"""

TOKEN_SUPPLY = f"WITH {MOVEMENTS} SELECT * FROM supplies"

LEDGER_OVERDRAFTS = f"""
WITH {MOVEMENTS},
running AS (
    SELECT *, sum(received - sent) OVER (PARTITION BY account, token_id ORDER BY seq) AS balance
    FROM legs)
SELECT account, token_id, min(seq) FILTER (balance < 0) AS first_seq,
       arg_min(balance, seq) FILTER (balance < 0) AS first_balance,
       min(balance) AS lowest_balance, arg_max(balance, seq) AS final_balance
FROM running GROUP BY account, token_id HAVING min(balance) < 0
"""

DAILY_TOKEN_HISTORY = f"""
WITH {MOVEMENTS},
days AS (
    SELECT token_id, logged_at::DATE AS ledger_date, sum(if(sender IS NULL, amount, 0)) AS minted,
           sum(if(recipient IS NULL, amount, 0)) AS burned,
           sum(if(sender || recipient IS NULL, 0, amount)) AS transferred
    FROM movements GROUP BY ALL),
holdings AS (
    SELECT token_id, ledger_date, sum(received - sent) AS balance
    FROM days JOIN legs USING (token_id) WHERE logged_at::DATE <= ledger_date
    GROUP BY token_id, ledger_date, account)
SELECT days.*, sum(balance) AS closing_supply, count(*) FILTER (balance > 0) AS holder_count
FROM days JOIN holdings USING (token_id, ledger_date) GROUP BY ALL
"""

HOLDINGS_AT_REQUEST = f"""
WITH {MOVEMENTS},
asked AS (
    SELECT seq, lower(recipient) AS account, lower(ids[1]) AS token_id
    FROM log WHERE kind = 'request' AND len(ids) = 1 AND recipient || ids[1] IS NOT NULL)
SELECT asked.*,
       coalesce(sum(received - sent) FILTER (legs.account = asked.account), 0) AS balance,
       coalesce(sum(received - sent), 0) AS supply
FROM asked LEFT JOIN legs ON legs.token_id = asked.token_id AND legs.seq < asked.seq GROUP BY ALL
"""

RECONCILE_TOKENS_WITH_VERDICTS = f"""
WITH {MOVEMENTS},
tokens AS (
    SELECT DISTINCT subject, lower(ids[1]) AS token_id
    FROM log WHERE subject IS NOT NULL AND len(ids) = 1),
issued AS (
    SELECT subject, sum(supply) AS total FROM tokens JOIN supplies USING (token_id)
    GROUP BY subject HAVING total <> 0)
SELECT coalesce(subject, title) AS subject,
       CASE WHEN total IS NULL THEN 'not_issued' WHEN id IS NULL THEN 'no_verdict'
            ELSE 'not_flagged' END AS finding,
       coalesce(total, 0) AS supply, id AS verdict_id
FROM issued FULL JOIN verdicts ON subject = title WHERE (canceled IS TRUE) = (total IS NULL)
"""
