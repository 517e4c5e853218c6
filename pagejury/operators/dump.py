"""Parse raw ``<page>`` records from the XML dump and extract the current text of each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.functions.text import display_title, null_if_empty
from pagejury.operators.categories import ARTICLE_NAMESPACE
from pagejury.operators.parsing import with_pushdown_barrier
from pagejury.operators.ranking import get_latest_per_key
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin

# Read numbers as strings, so an invalid value becomes null instead of marking the record corrupt.
_PAGE_SCHEMA = (
    "title string, ns string, id array<string>, redirect struct<_title:string>, "
    "revision array<struct<id:string, text:string>>, _corrupt string"
)
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_STANDARD_HEADER_PATTERN = (
    r"\A<page>\s*+<title>[^<]*+</title>\s*+<ns>[^<]*+</ns>\s*+<id>([0-9]++)</id>"
)


def parse_pages(records: DataFrame) -> DataFrame:
    """Add each record's page fields and last revision. Invalid records get a null ``page_id``."""
    return with_pushdown_barrier(records, "_page", _parsed_page()).select(
        *records.columns,
        F.when(F.isnull("_page._corrupt"), _extract_page_id(F.col("_page"))).alias(
            "page_id"
        ),
        "_page.title",
        F.col("_page.ns").try_cast("int").alias("page_namespace"),
        F.col("_page.redirect._title").alias("redirect_title"),
        *last_revision(F.col("_page.revision")),
    )


def last_revision(revisions: Column) -> list[Column]:
    """Return the revision count, and the id and text of the last revision in document order."""
    revision = F.try_element_at(revisions, F.lit(-1))
    return [
        F.zeroifnull(F.array_size(revisions)).alias("revision_count"),
        revision["id"].try_cast("long").alias("revision_id"),
        null_if_empty(revision["text"]).alias("body"),
    ]


def current_pages(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``page_id`` and the given columns from each page's latest valid record.

    The columns are projected before the shuffle, so page text is only shuffled when requested.
    """
    valid = parsed.filter("page_id IS NOT NULL").select(
        "page_id", "record_no", *columns
    )
    return get_latest_per_key(valid, ["page_id"], ["record_no"]).drop("record_no")


def drop_superseded(parsed: DataFrame) -> DataFrame:
    """Keep each page's latest valid record. ``parsed`` should be materialized and cheap to reread.

    Few pages have duplicates, so their ids can normally be broadcast and no text is shuffled.
    """
    valid = parsed.filter("page_id IS NOT NULL")
    page_stats = valid.groupBy("page_id").agg(
        F.max("record_no").alias("last"), F.count("*").alias("n")
    )
    duplicates = pin(page_stats.filter("n > 1").drop("n"))
    joined = skew_join(
        valid, duplicates, ["page_id"], spread_by="record_no", how="left"
    )
    return joined.filter("last IS NULL OR record_no = last").drop("last")


def select_pages(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Parse the records of the pages in ``targets`` and return the valid ones.

    The id is extracted from the standard header by regex; other layouts fall back to XML parsing.
    """
    page_id = F.coalesce(
        F.regexp_extract("page_xml", _STANDARD_HEADER_PATTERN, 1).try_cast("long"),
        _extract_page_id(_parsed_page()),
    )
    matches = with_pushdown_barrier(records, "page_id", page_id).join(
        targets, "page_id", "left_semi"
    )
    return parse_pages(matches.drop("page_id")).filter("page_id IS NOT NULL")


def reconcile_dump(dump: DataFrame, index: DataFrame, pages: DataFrame) -> DataFrame:
    """Report each discrepancy between the dump's current pages, its index and the page table."""
    index_titles = index.groupBy("page_id").agg(
        F.min("title").alias("least_title"), F.max("title").alias("greatest_title")
    )
    combined = (
        dump.select("page_id", "title", F.lit(True).alias("dumped"))
        .unionByName(index_titles, allowMissingColumns=True)
        .unionByName(pages, allowMissingColumns=True)
    )
    merged = combined.groupBy("page_id").agg(
        *(F.max(name).alias(name) for name in combined.columns if name != "page_id")
    )

    title = F.col("title")
    in_dump = F.isnotnull("dumped")
    in_index = F.isnotnull("least_title")
    is_article = F.col("page_namespace") == ARTICLE_NAMESPACE
    index_title_matches = F.equal_null(title, "least_title") & F.equal_null(
        title, "greatest_title"
    )
    checks = {
        "not_in_index": in_dump & ~in_index,
        "index_only": in_index & ~in_dump,
        "index_title_differs": in_dump & in_index & ~index_title_matches,
        "not_in_dump": is_article & ~in_dump,
        "deleted": in_dump & F.isnull("page_title"),
        "moved": is_article & in_dump & ~title.eqNullSafe(display_title()),
    }
    problems = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in checks.items()))
    )
    return merged.select("page_id", F.explode(problems).alias("problem"))


def _parsed_page() -> Column:
    return F.from_xml("page_xml", _PAGE_SCHEMA, _XML_OPTIONS)


def _extract_page_id(page: Column) -> Column:
    """Return the first id directly under ``<page>``, which is the one in the header."""
    return F.get(page["id"], 0).try_cast("long")
