"""Tests for the loading jobs: reruns, interruptions and late-arriving data."""

from __future__ import annotations

from datetime import date

import pytest

from pagejury import schemas
from pagejury.jobs import pageviews, staging, texts
from pagejury.operators import categories
from pagejury.operators.targets import Selection
from pagejury.sources.warehouse import Warehouse
from tests.helpers import create_df, rows, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def lines(spark, *records):
    return create_df(spark, schemas.MONTHLY_VIEWS, records)


@pytest.fixture
def wiki(spark, tmp_path):
    """Create wiki tables in which pages 1 to 4 are category members.

    Page 2 is linked twice, page 5 is not an article, and page 6 has the wrong link type.
    """
    links = [(page, 1, "page") for page in range(1, 6)] + [
        (2, 2, "page"),
        (6, 1, "subcat"),
    ]
    wiki_dir = write_tables(
        tmp_path / "wiki",
        wiki_page=[(page, int(page == 5), f"Page_{page}") for page in range(1, 8)],
        categorylinks=[*links, (7, 3, "page")],
        linktarget=[
            (1, b"Living_people"),
            (2, b"Living_people"),
            (3, b"living_people"),
        ],
    )
    return Warehouse(spark, wiki_dir)


def test_reloading_month_overwrites_only_its_partition(spark, warehouse):
    for record in [(JANUARY, 1, 7), (FEBRUARY, 1, 5), (JANUARY, 1, 8)]:
        pageviews.load_months(warehouse, lines(spark, record, (JANUARY, None, 9)))
    assert rows(pageviews.rebuild_totals(warehouse)) == [(1, 13)]


def test_targets_are_most_viewed_category_members(spark, warehouse, wiki):
    view_counts = {1: 4, 2: 4, 3: None, 5: 9, 6: 9, 7: 9}
    views_df = lines(
        spark, *((JANUARY, page, count) for page, count in view_counts.items())
    )
    for _ in range(2):
        targets_df = pageviews.refresh_targets(warehouse, wiki, views_df)
        assert rows(targets_df) == [(1, 4, 1), (2, 4, 1), (3, 0, 1)]
    selection = Selection(top_n=1, entity_type=7)
    assert rows(pageviews.rebuild_targets(warehouse, wiki, selection)) == [(1, 4, 7)]
    assert rows(pageviews.rebuild_targets(warehouse, wiki, Selection("Unknown"))) == []


def test_catalog_rebuild_removes_stale_rows(spark, wiki):
    spark.sql("CREATE DATABASE rebuilt")
    table_names = {"monthly_views": "by_month", "targets": "chosen"}
    catalog = Warehouse(spark, "catalog:rebuilt", names=table_names)
    for spec in (schemas.WIKI_PAGE, schemas.CATEGORYLINKS, schemas.LINKTARGET):
        catalog.table(spec).replace(wiki.read(spec))
    for page in (1, 2):
        views_df = lines(spark, (JANUARY, page, 3), (MARCH, page, 4), (MARCH, 9, 0))
        catalog.table(schemas.MONTHLY_VIEWS).replace(views_df)
        totals_df = pageviews.rebuild_in_catalog(spark, "rebuilt", table_names)
        assert rows(totals_df) == [(page, 7, 1), (9, 0, None)]
        assert rows(spark.table("rebuilt.chosen")) == [(page, 7, 1)]


def test_category_lookup_falls_back_to_join_above_pushdown_limit(wiki, monkeypatch):
    monkeypatch.setattr(categories, "_MAX_PUSHED_IDS", 1)
    members_df = pageviews.read_members(wiki, "Living_people")
    assert rows(members_df, "page_id") == [(1,), (2,), (3,), (4,)]


def test_backfill_is_idempotent_after_interruption(spark, warehouse, monkeypatch):
    pageviews.load_months(warehouse, lines(spark, (JANUARY, 1, 7), (FEBRUARY, 1, 5)))
    pageviews.rebuild_totals(warehouse)
    late_df = lines(spark, (FEBRUARY, 1, 1), (MARCH, 1, 2), (MARCH, 2, None))

    def list_january_files():
        return [
            f
            for f in warehouse.read(schemas.MONTHLY_VIEWS).inputFiles()
            if "2024-01-01" in f
        ]

    def interrupt(_):
        raise InterruptedError

    original_files = list_january_files()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pageviews, "rebuild_totals", interrupt)
        pageviews.backfill(warehouse, 1, late_df)
    for _ in range(2):
        assert rows(pageviews.backfill(warehouse, 1, late_df)) == [
            (1, 12, 15, 2),
            (2, None, 0, 1),
        ]
        assert rows(warehouse.read(schemas.TOTAL_VIEWS)) == [(1, 15), (2, 0)]
    assert list_january_files() == original_files != []


def test_staging_copies_pageviews_once_and_dumps_on_every_run(warehouse, tmp_path):
    source_dir = tmp_path / "down loads"
    dest_dir = tmp_path / "store"
    (source_dir / "pageview").mkdir(parents=True)
    for name in [
        "wiki-2024-index.txt",
        "wiki-2025-index.txt",
        "read-me.txt",
        "pageview/a 5%.bz2",
    ]:
        (source_dir / name).write_text(name)

    def run_staging(**kwargs):
        plan_df = staging.stage_files(
            warehouse, str(source_dir), str(dest_dir), **kwargs
        )
        return rows(plan_df, "file_name", "dest_key", "action")

    other_rows = [
        ("read-me.txt", None, "skip"),
        ("wiki-2024-index.txt", "wiki-index.txt", "load"),
        ("wiki-2025-index.txt", "wiki-index.txt", "load"),
    ]
    assert (
        run_staging(dry_run=True)
        == run_staging()
        == [("a 5%.bz2", "pageviews/a 5%.bz2", "load"), *other_rows]
    )
    assert run_staging() == [("a 5%.bz2", "pageviews/a 5%.bz2", "keep"), *other_rows]
    assert (dest_dir / "wiki-index.txt").read_text() == "wiki-2025-index.txt"
    assert (dest_dir / "pageviews/a 5%.bz2").read_text() == "pageview/a 5%.bz2"


def test_rejected_news_is_loaded_once_its_page_exists(spark, warehouse, wiki, tmp_path):
    entries = [
        (1, 1, "u", "", "t", "m"),
        (2, 8, "u", "h", "t", "m"),
        (3, 8, None, "h", "t", "m"),
    ]
    feed_df = create_df(spark, schemas.NEWS_ENTRIES, entries * 2)
    first_run = rows(texts.load_news(warehouse, wiki, feed_df), "id", "load_status")
    assert first_run == [(1, "loaded"), (2, "unknown_page"), (3, "null_field")]

    updated_wiki = Warehouse(
        spark, write_tables(tmp_path / "grown", wiki_page=[(8, 1, "New")])
    )
    second_run = rows(
        texts.load_news(warehouse, updated_wiki, feed_df.filter("id < 3")),
        "id",
        "load_status",
    )
    assert second_run == [(1, "loaded"), (2, "loaded"), (3, "null_field")]
    assert all(warehouse.read(spec).schema == spec.schema for spec in texts.CORE_TABLES)
