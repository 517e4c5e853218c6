"""Load the wiki dump, page summaries and news feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.operators import dump, enrichment
from pagejury.operators.dump_index import seek_ranges
from pagejury.operators.enrichment import SummaryService
from pagejury.operators.markdown import with_markdown
from pagejury.operators.news import classify_news
from pagejury.scratch import pin, short_lived_scratch
from pagejury.sources.dump import read_dump_index, read_dump_ranges
from pagejury.sources.warehouse import Warehouse

CORE_TABLES = (
    schemas.RUNS,
    schemas.PAGE_TEXTS,
    schemas.TARGETS,
    schemas.NEWS,
    schemas.RUN_RESULTS,
)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing core tables, empty but with their schemas, so readers can rely on them."""
    for spec in CORE_TABLES:
        warehouse.table(spec).ensure()


def load_index(
    warehouse: Warehouse, path: str, drop_colon_titles: bool = False
) -> DataFrame:
    """Recreate the index table from the dump's index file."""
    entries = read_dump_index(warehouse.spark, path, drop_colon_titles)
    return warehouse.table(schemas.DUMP_INDEX).replace(entries)


@short_lived_scratch()
def load_dump(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the current pages table and quarantine invalid records."""
    is_invalid = F.isnull("page_id")
    xml_if_invalid = F.when(is_invalid, F.col("page_xml"))
    parsed = pin(dump.parse_pages(records).withColumn("page_xml", xml_if_invalid))
    warehouse.table(schemas.REJECTED_RECORDS).replace(parsed.filter(is_invalid))
    return warehouse.table(schemas.CURRENT_PAGES).replace(dump.drop_superseded(parsed))


def convert_to_markdown(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Overwrite the page texts table with each current page's wikitext and Markdown."""
    return warehouse.table(schemas.PAGE_TEXTS).replace(with_markdown(pages))


def extract_target_texts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Store the current wikitext of every valid dump record that matches a stored target."""
    pages = dump.select_pages(records, warehouse.read(schemas.TARGETS))
    texts = pages.withColumnRenamed("body", "wiki_text")
    return warehouse.table(schemas.TARGET_TEXTS).replace(texts)


@short_lived_scratch()
def seek_target_texts(
    warehouse: Warehouse, dump_dir: str, index: DataFrame
) -> DataFrame:
    """Like ``extract_target_texts``, but decompress only streams where ``index`` lists targets.

    Each index entry must have a ``file_name``. A target is extracted only from its indexed streams.
    """
    targets = warehouse.read(schemas.TARGETS)
    pages = dump.select_pages(
        read_dump_ranges(seek_ranges(index, targets), dump_dir), targets
    )
    texts = pages.filter("array_contains(page_ids, page_id)").withColumnRenamed(
        "body", "wiki_text"
    )
    return warehouse.table(schemas.TARGET_TEXTS).replace(texts)


@short_lived_scratch()
def enrich_targets(
    warehouse: Warehouse,
    wiki: Warehouse,
    service: SummaryService,
    dump_records: DataFrame | None = None,
) -> DataFrame:
    """Fetch and persist the stored targets' texts so downstream jobs need not fetch them.

    Targets without a summary are dropped unless ``dump_records`` provides a fallback.
    """
    pages = wiki.read(schemas.WIKI_PAGE)
    targets = pin(enrichment.titled_targets(pages, warehouse.read(schemas.TARGETS)))
    bodies = enrichment.enrich(targets, service)
    if dump_records is not None:
        bodies = enrichment.fall_back_to_dump(targets, bodies, dump_records)
    return warehouse.table(schemas.BODIES).replace(bodies)


@short_lived_scratch()
def load_news(warehouse: Warehouse, wiki: Warehouse, feed: DataFrame) -> DataFrame:
    """Append valid feed entries to the news table and write the rest to the rejects table.

    Previously rejected entries in the feed are revalidated, since their pages may now exist.
    Returns the union of both tables, distinguished by ``load_status``.
    """
    create_tables(warehouse)
    entries = pin(classify_news(feed, wiki.read(schemas.WIKI_PAGE)))
    is_valid = F.col("load_status") == "loaded"
    news = warehouse.table(schemas.NEWS).append_new(entries.filter(is_valid), ["id"])

    rejects_table = warehouse.table(schemas.REJECTED_NEWS)
    prior_rejects = rejects_table.read_or_empty().join(entries, "id", "left_anti")
    invalid = prior_rejects.unionByName(entries.filter(~is_valid)).join(
        news, "id", "left_anti"
    )
    rejected = rejects_table.replace(invalid)
    return news.withColumn("load_status", F.lit("loaded")).unionByName(rejected)
