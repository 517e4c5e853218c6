"""Explicit names and schemas for all tables. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as Spark DDL) and partition columns."""

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


PAGEVIEW_FILE_DDL = (
    "project string, page_title string, page_id bigint, access_method string, "
    "view_count bigint, view_sequence string"
)
ANSWER_DDL = (
    "content string, logprobs array<struct<token:string,logprob:double>>, error string"
)

# Raw inputs

PAGEVIEW_LINES = TableSpec(
    "pageview_lines", f"file_name string, arrived_at timestamp_ntz, {PAGEVIEW_FILE_DDL}"
)
WIKI_PAGE = TableSpec(
    "wiki_page", "page_id bigint, page_namespace int, page_title string"
)
CATEGORYLINKS = TableSpec(
    "categorylinks", "cl_from bigint, cl_target_id bigint, cl_type string"
)
LINKTARGET = TableSpec("linktarget", "lt_id bigint, lt_title binary")
DUMP_PAGES = TableSpec("dump_pages", "record_no bigint, page_xml string")
DUMP_INDEX_LINES = TableSpec("dump_index_lines", "line_no bigint, line_text string")
PAGE_SUMMARIES = TableSpec(
    "page_summaries", "page_title string, outcome string, summary string"
)
NEWS_ENTRIES = TableSpec(
    "news_entries",
    "id bigint, page_id bigint, url string, title string, full_text string, markdown_text string",
)
MODEL_REPLIES = TableSpec(
    "model_replies",
    "reply_id bigint, instance_id bigint, model string, dimension string, page_id bigint, "
    f"page_title string, replied_at timestamp_ntz, {ANSWER_DDL}",
)
VERDICTS = TableSpec(
    "verdicts",
    "id string, title string, canceled boolean, revocable boolean, confidence double, "
    "rationale string, penance string, dimension string",
)
EXEMPLARS = TableSpec("exemplars", "title string, label string")
LEDGER_LOG = TableSpec(
    "ledger_log",
    "seq bigint, logged_at timestamp_ntz, kind string, sender string, recipient string, "
    "subject string, ids array<string>, amounts array<string>",
)
DUMP_STREAMS = TableSpec(
    "dump_streams",
    "stream_no bigint, file_name string, stream_offset bigint, stream_bytes binary",
)
DUMP_STREAM_INDEX = TableSpec(
    "dump_stream_index", "line_no bigint, file_name string, line_text string"
)
SUMMARY_UPDATES = PAGE_SUMMARIES.named("summary_updates")
BALANCE_LOOKUPS = TableSpec(
    "balance_lookups", "lookup_id bigint, account string, token_id string"
)

RAW_TABLES = (
    PAGEVIEW_LINES,
    WIKI_PAGE,
    CATEGORYLINKS,
    LINKTARGET,
    DUMP_PAGES,
    DUMP_INDEX_LINES,
    PAGE_SUMMARIES,
    NEWS_ENTRIES,
    MODEL_REPLIES,
    VERDICTS,
    EXEMPLARS,
    LEDGER_LOG,
    DUMP_STREAMS,
    DUMP_STREAM_INDEX,
    SUMMARY_UPDATES,
    BALANCE_LOOKUPS,
)

# Page views and targets

STAGING_PLAN = TableSpec(
    "staging_plan",
    "path string, file_name string, dest_key string, action string, size_bytes bigint",
)
MONTHLY_VIEWS = TableSpec(
    "monthly_views", "ds date, page_id bigint, view_count bigint", ("ds",)
)
TOTAL_VIEWS = TableSpec("total_views", "page_id bigint, view_count bigint")
PROJECT_VIEWS = TableSpec("project_views", f"{TOTAL_VIEWS.ddl}, month_count int")
FILE_VIEWS = TableSpec("file_views", f"{MONTHLY_VIEWS.ddl}, file_name string", ("ds",))
VIEW_LOADS = TableSpec("view_loads", f"{FILE_VIEWS.ddl}, added_views bigint")
BACKFILL_REPORTS = TableSpec(
    "backfill_reports",
    "page_id bigint, views_before bigint, views_after bigint, months_touched int",
)
TARGETS = TableSpec("targets", "page_id bigint, view_count bigint, entity_type int")
DEEP_TARGETS = TableSpec("deep_targets", f"{TARGETS.ddl}, depth int")

# Text content

DUMP_INDEX = TableSpec(
    "dump_index", "stream_offset bigint, page_id bigint, title string"
)
CURRENT_PAGES = TableSpec(
    "current_pages",
    "page_id bigint, title string, page_namespace int, redirect_title string, "
    "revision_count int, revision_id bigint, body string",
)
REJECTED_RECORDS = DUMP_PAGES.named("rejected_records")
PAGE_TEXTS = TableSpec(
    "page_texts", "page_id bigint, body string, markdown_text string"
)
TARGET_TEXTS = TableSpec("target_texts", "page_id bigint, wiki_text string")
BODIES = TableSpec(
    "bodies", "page_id bigint, page_title string, body_source string, page_body string"
)
NEWS = NEWS_ENTRIES.named("news")
REJECTED_NEWS = TableSpec("rejected_news", f"{NEWS.ddl}, load_status string")

# Model replies and verdicts

RAW_REPLIES = TableSpec(
    "raw_replies",
    "page_id bigint, page_title string, page_type string, dimension string, model string, "
    f"request_hash bigint, run string, replied_at timestamp_ntz, {ANSWER_DDL}",
)
FAILED_CALLS = TableSpec(
    "failed_calls",
    "page_id bigint, title string, dimension string, model string, reason string, "
    "content string, error string",
)
FAILED_REPLIES = TableSpec("failed_replies", f"reply_id bigint, {FAILED_CALLS.ddl}")
VALID_REPLIES = TableSpec(
    "valid_replies",
    "reply_id bigint, instance_id bigint, model string, dimension string, page_id bigint, "
    "title string, replied_at timestamp_ntz, is_toxic boolean, revocable boolean, "
    "rationale string, penance string, confidence double",
)
VERDICT_STORE = TableSpec(
    "verdict_store",
    f"{VERDICTS.ddl}, page_title string, replied_at timestamp_ntz, reply_id bigint, "
    "page_id bigint, change_kind string",
)
VERDICT_CHANGES = TableSpec(
    "verdict_changes",
    "title string, operation string, stored_id string, changed_columns array<string>, "
    "canceled boolean, revocable boolean, confidence double, rationale string, penance string, "
    "dimension string",
)
PUBLIC_VERDICTS = TableSpec(
    "public_verdicts",
    "id string, title string, confidence double, canceled boolean, rationale string, "
    "penance string, dimension string",
)
STORE_STATISTICS = TableSpec(
    "store_statistics",
    "store_state string, canceled_count bigint, revocable_count bigint, "
    "average_confidence double, total_count bigint, cancel_ratio double, revocable_ratio double",
)
SUGGESTIONS = TableSpec(
    "suggestions",
    "typed_text string, suggestion_rank int, title string, view_count bigint, match_count bigint",
)
RUNS = TableSpec("runs", "instance_id bigint, instance_name string")
RUN_RESULTS = TableSpec(
    "run_results",
    "id string, instance_id bigint, page_id bigint, canceled boolean, confidence double, "
    "rationale string, revocable boolean, penance string",
    ("instance_id",),
)
TRIAL_BODIES = BODIES.named("trial_bodies")
TRIAL_FAILURES = FAILED_CALLS.named("trial_failures")
MODEL_ACCURACY = TableSpec(
    "model_accuracy", "model string, vote_count bigint, accuracy double"
)
REPLY_HEALTH = TableSpec(
    "reply_health",
    "model string, hour_start timestamp_ntz, reply_count bigint, failed_count bigint, "
    "flagged_count bigint, mean_confidence double",
)

# Ledger

MOVEMENTS = TableSpec(
    "movements",
    "seq bigint, entry_no int, logged_at timestamp_ntz, sender string, recipient string, "
    "token_id string, amount decimal(38,0)",
)
REJECTED_TRANSFERS = TableSpec("rejected_transfers", f"{LEDGER_LOG.ddl}, reason string")
ISSUE_DECISIONS = TableSpec(
    "issue_decisions",
    "seq bigint, logged_at timestamp_ntz, subject string, token_id string, recipient string, "
    "amount decimal(38,0), supply_before decimal(38,0), decision string",
)
ISSUED_MINTS = MOVEMENTS.named("issued_mints")
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    "seq bigint, token_id string, subject string, supply_before decimal(38,0)",
)
BALANCES = TableSpec(
    "balances",
    "account string, token_id string, balance decimal(38,0), last_seq bigint",
)
ACCOUNT_BALANCES = BALANCES.named("account_balances")
SUPPLIES = TableSpec("supplies", "token_id string, supply decimal(38,0)")
