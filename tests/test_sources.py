"""Tests for readers, tables and web clients."""

from __future__ import annotations

import bz2
import io
import json
import random
import re
from datetime import date
from itertools import accumulate, pairwise
from pathlib import Path
from urllib.parse import parse_qs, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions.replies import ANSWER_JSON_SCHEMA
from pagejury.jobs import texts
from pagejury.scratch import pin, short_lived_scratch
from pagejury.session import setting
from pagejury.sources import commits, storage, web
from pagejury.sources.dump import read_dump_index, read_dump_pages
from pagejury.sources.exemplars import read_exemplars
from pagejury.sources.files import list_files
from pagejury.sources.json_lines import export_json, read_json
from pagejury.sources.pageviews import read_monthly_pageviews, read_pageviews
from pagejury.sources.warehouse import Warehouse
from tests.awkward_tables import page_xml
from tests.helpers import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    rows,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_pageview_reader_treats_quotes_as_literals(spark, tmp_path):
    lines = (
        'en "Quoted 1 desktop 3 A3\n# a\\ null null null \\1\nen  5000000000 app 4 B4\n'
    )
    (tmp_path / "pageviews-202401-user.bz2").write_bytes(bz2.compress(lines.encode()))
    (tmp_path / "pageviews-20240215-user.csv").write_text(
        "de É 2 app 1 A1\n", encoding="utf-8"
    )
    (tmp_path / "pageviews-202413-user.bz2").write_text("not even bzip2")
    assert_rows_equal(
        read_pageviews(spark, str(tmp_path)).drop("file_name"),
        [
            ("en", '"Quoted', 1, "desktop", 3, "A3", JANUARY),
            ("#", "a\\", None, None, None, "\\1", JANUARY),
            ("en", None, 5000000000, "app", 4, "B4", JANUARY),
            ("de", "É", 2, "app", 1, "A1", FEBRUARY),
        ],
    )


def test_monthly_reader_accepts_explicit_month_per_file(spark, tmp_path):
    path = tmp_path / "views.txt"
    path.write_text("en A 1 app 3 A3\n")
    views_df = read_monthly_pageviews(
        spark, [(month, str(path)) for month in ("202401", "202402", "202499")]
    )
    assert rows(views_df, "ds", "view_count") == [(JANUARY, 3), (FEBRUARY, 3)]


def test_listed_files_are_read_in_one_scan(spark, tmp_path):
    paths = [tmp_path / name for name in ("a b.txt", "c+d%20.txt", "é.txt")]
    for count, path in enumerate(paths):
        path.write_text(f"en A 1 app {count} A3\n")
    views_df = read_monthly_pageviews(
        spark, [("202401", str(path)) for path in [*paths, paths[0]]]
    )
    assert get_physical_plan(views_df).count("FileScan") == 1
    assert rows(views_df, "view_count") == [(0,), (0,), (1,), (2,)]
    with pytest.raises(PySparkException, match="listed by its own name"):
        read_monthly_pageviews(spark, [("202401", str(tmp_path))]).collect()


def test_file_listing_is_lazy_and_includes_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    manifest_df = list_files(spark, [str(tmp_path), str(tmp_path / "missing")])
    for name, text in {"empty": "", "_hidden": "ab", "folder/below": "c"}.items():
        (tmp_path / name).write_text(text)
    expected = [(f"file:{tmp_path}/_hidden", 2), (f"file:{tmp_path}/empty", 0)]
    assert rows(manifest_df, "path", "length") == expected


def test_load_dump_deduplicates_pages_keeping_last_file(spark, warehouse, tmp_path):
    (tmp_path / "a dump").mkdir()
    parts = [[(1, "old"), (3, "only" * 99), (2, "old")], [(1, "new"), (2, "new")]]
    for part_index, part in enumerate(parts):
        records = "".join(page_xml(page, "T", text) for page, text in part)
        (tmp_path / "a dump" / f"part{part_index}.xml").write_text(records)
    pages_df = texts.load_dump(
        warehouse, read_dump_pages(spark, str(tmp_path / "a dump"))
    )
    assert rows(pages_df, "page_id", "body") == [
        (1, "new"),
        (2, "new"),
        (3, "only" * 99),
    ]


def test_only_indexed_streams_are_decompressed(spark, warehouse, tmp_path):
    def compress_pages(*pages):
        return bz2.compress(
            "".join(page_xml(page, "T", f"é{page}") for page in pages).encode()
        )

    # The third stream is deliberately corrupt, and the last one has no index entry.
    streams = [
        compress_pages(1, 2),
        compress_pages(3, 4),
        b"BZh9 damaged",
        compress_pages(6),
        compress_pages(7),
    ]
    (tmp_path / "a.bz2").write_bytes(b"".join(streams))
    (tmp_path / "b.bz2").write_bytes(compress_pages(8))
    offsets = [0, *accumulate(map(len, streams))]
    page_offsets = [(1, 0), (3, 0), (4, offsets[1]), (5, offsets[2]), (7, offsets[3])]
    entries = [("a.bz2", *entry) for entry in page_offsets] + [
        ("b.bz2", 8, 0),
        ("b.bz2", 9, 10**6),
    ]
    index_df = create_df(
        spark, "file_name string, page_id bigint, stream_offset bigint", entries * 2
    )
    targets = [(page, 1, 1) for page in (1, 3, 4, 6, 7, 8, 9)]
    warehouse.table(schemas.TARGETS).replace(create_df(spark, schemas.TARGETS, targets))
    texts_df = texts.seek_target_texts(warehouse, str(tmp_path), index_df)
    assert rows(texts_df) == [(page, f"é{page}") for page in (1, 4, 7, 8)]


def test_dump_index_keeps_titles_with_colons_by_default(spark, tmp_path):
    path = tmp_path / "index.txt"
    path.write_text(
        f"600:10: A \n5000000000:11:B: 2\n7:8:\njunk\n\n1:2\n-1:2:x\n{'9' * 19}:1:x\n"
    )
    rows_without_colons = [(600, 10, " A "), (7, 8, "")]
    assert_rows_equal(
        read_dump_index(spark, str(path)),
        [*rows_without_colons, (5000000000, 11, "B: 2")],
    )
    assert_rows_equal(
        read_dump_index(spark, str(path), drop_colon_titles=True), rows_without_colons
    )


@pytest.mark.parametrize("split_bytes", [5_000, 33_333])
def test_multistream_dump_is_fully_read_across_partitions(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    records = [
        page_xml(page, "É", rng.randbytes(rng.choice([0, 40, 200])).hex() + "</page>")
        for page in range(3000)
    ]
    records[1234] = page_xml(1234, "Long", rng.randbytes(150_000).hex())
    streams = [
        "\n".join(records[start : start + 100]) + "\n" for start in range(0, 3000, 100)
    ]
    path = tmp_path / "dump.xml.bz2"
    parts = ["<mediawiki><siteinfo/>\n", *streams, "</mediawiki>"]
    path.write_bytes(b"".join(bz2.compress(part.encode(), 1) for part in parts))

    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        actual = sorted(
            rows(read_dump_pages(spark, str(path)), "*", F.spark_partition_id())
        )
    assert [xml for _, xml, _ in actual] == records
    assert len({partition_id for _, _, partition_id in actual}) > 5


@pytest.mark.parametrize("name", ["dump.xml.bz2", "dump.xml"])
@pytest.mark.parametrize("separator", ["", "\n"])
def test_dump_reader_handles_split_boundary_inside_closing_tag(
    spark, tmp_path, name, separator
):
    records = [page_xml(page, "T" * (page % 5), "text") for page in range(36)]
    xml_bytes = separator.join(records).encode()
    tag_offsets = [match.start() for match in re.finditer(b"</page>", xml_bytes)]
    boundaries = [
        0,
        *(offset + i - 2 for i, offset in enumerate(tag_offsets[1::3])),
        len(xml_bytes),
    ]
    streams = [
        bz2.compress(xml_bytes[start:end]) for start, end in pairwise(boundaries)
    ]
    (tmp_path / name).write_bytes(
        b"".join(streams) if name.endswith("bz2") else xml_bytes
    )

    with setting(spark, "spark.sql.files.maxPartitionBytes", "53"):
        actual = sorted(rows(read_dump_pages(spark, str(tmp_path / name))))
    assert [xml for _, xml in actual] == records


def test_json_export_overwrites_previous_export_and_preserves_nulls(spark, tmp_path):
    spec = schemas.TableSpec("rows", "text string, value double")
    output_dir = str(tmp_path / "out")
    records = [('"a"\\\r\n\u2028🎻 ', 0.1), ("", None), (None, 1e-300)]
    export_json(create_df(spark, spec, [("old", 1.0)]), output_dir)
    export_json(create_df(spark, spec, records), output_dir)
    assert_rows_equal(
        read_json(spark, output_dir, spec), [(*record, 2) for record in records]
    )


def test_json_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        export_json(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_exemplars_are_read_as_strings(spark, tmp_path):
    path = tmp_path / "labels.yaml"
    path.write_text(
        "models: [a]\npeople:\n  canceled: [1984]\n  safe: [No, A B]\n  other:\n"
    )
    expected = [("1984", "canceled"), ("No", "safe"), ("A B", "safe")]
    assert_rows_equal(read_exemplars(spark, str(path)), expected)


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_folder_and_catalog_tables_behave_consistently(spark, warehouse, kind):
    target_warehouse = (
        warehouse if kind == "folder" else Warehouse(spark, "catalog:default")
    )
    table = target_warehouse.table(schemas.MONTHLY_VIEWS)

    def create_views_df(*records):
        return create_df(spark, schemas.MONTHLY_VIEWS, records)

    assert rows(table.read_or_empty()) == []
    table.replace(create_views_df((JANUARY, 1, 7), (FEBRUARY, 1, 5)))
    table.ensure()
    table.replace_partitions(create_views_df((JANUARY, 2, 8)))
    stored_df = table.append_new(
        create_views_df((JANUARY, 2, 0), (JANUARY, 3, 1)), ["ds", "page_id"]
    )
    assert rows(stored_df) == [(JANUARY, 2, 8), (JANUARY, 3, 1), (FEBRUARY, 1, 5)]
    table.ensure(recreate=True)
    assert (
        rows(table.read()) == [] and table.read().schema == schemas.MONTHLY_VIEWS.schema
    )


@pytest.mark.parametrize(
    "spec", [schemas.MONTHLY_VIEWS, schemas.RUN_RESULTS, schemas.NEWS]
)
def test_empty_table_persists_schema(spark, warehouse, spec):
    table = warehouse.table(spec)
    for recreate in (False, True):
        table.ensure(recreate)
        stored_df = spark.read.parquet(table.path)
        assert stored_df.schema == spec.schema and stored_df.count() == 0


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, kind):
    target_warehouse = (
        warehouse if kind == "folder" else Warehouse(spark, "catalog:default")
    )
    table = target_warehouse.table(schemas.TOTAL_VIEWS.named("replaced"))
    table.replace(create_df(spark, table.spec, [(1, 1)]))
    failing_expr = "if(id < 7, 2, raise_error('stop')) AS view_count"
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).selectExpr("id AS page_id", failing_expr))
    for count in (2, 4):
        doubled_df = table.read().withColumn("view_count", 2 * F.col("view_count"))
        assert rows(table.replace(doubled_df)) == [(1, count)]


def test_interrupted_directory_swap_is_recovered_on_read(spark, warehouse, monkeypatch):
    table = warehouse.table(schemas.TOTAL_VIEWS)
    table.replace(create_df(spark, table.spec, [(1, 1)]))
    original_rename = storage.rename

    def rename_and_fail(*args):
        original_rename(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", rename_and_fail)
        table.replace(create_df(spark, table.spec, [(2, 2)]))
    assert rows(table.read_or_empty()) == [(2, 2)]


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    table = warehouse.table(schemas.TOTAL_VIEWS)
    task_output_dir = Path(table.path, "_temporary/0/task_202501010000_0001_m_000000")
    task_output_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(table.spec, [(1, 7)]), task_output_dir / "part-00000.parquet"
    )
    assert rows(
        table.append_new(create_df(spark, table.spec, [(1, 7)]), ["page_id"])
    ) == [(1, 7)]


def test_jdbc_options_apply_per_table(spark):
    options = {"wiki_page": {"partitionColumn": "page_id", "batchsize": "10"}}
    database = Warehouse(spark, "jdbc:example://host/wiki", options)
    connection = database.table(schemas.WIKI_PAGE).connection
    assert (
        connection.items() >= {"dbtable": "wiki_page", **options["wiki_page"]}.items()
    )
    assert "partitionColumn" not in database.table(schemas.LINKTARGET).connection
    with pytest.raises(ValueError, match="folder"):
        database.log(schemas.RAW_REPLIES)


def test_keyed_table_upserts_are_consistent_across_snapshots(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(commits, "SNAPSHOT_INTERVAL", 3)
    expected = {9: 9}
    initial_df = create_df(spark, schemas.TOTAL_VIEWS, expected.items())
    table = warehouse.keyed(schemas.TOTAL_VIEWS, ["page_id"], initial_df)
    for changes in [{1: 1, 2: 1}, {2: None}, {2: 3, 3: 3}, {}, {1: 5, 9: 5}]:
        table.commit(create_df(spark, schemas.TOTAL_VIEWS, changes.items()))
        expected |= changes
        assert dict(rows(table.read().drop("version"))) == expected


def test_failed_commit_leaves_table_unchanged(spark, warehouse):
    table = warehouse.keyed(schemas.TOTAL_VIEWS, ["page_id"])
    table.commit(create_df(spark, schemas.TOTAL_VIEWS, [(1, 1)]))
    failing_expr = "if(id < 7, 2, raise_error('stop')) AS view_count"
    failing_df = spark.range(8).selectExpr("id AS page_id", failing_expr)
    with pytest.raises(PySparkException):
        table.commit(failing_df)
    assert rows(table.read()) == [(1, 1, 0)]
    table.commit(create_df(spark, schemas.TOTAL_VIEWS, [(2, 2)]))
    assert rows(table.read()) == [(1, 1, 0), (2, 2, 1)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in pin(spark.range(3)).inputFiles())


def test_short_lived_scratch_removes_only_its_own_directories(spark):
    before_df = pin(spark.range(3))
    with short_lived_scratch() as retain:
        scoped_df = pin(spark.range(3))
        retained_df = retain(scoped_df)
    assert retained_df.count() == 3
    after_df = pin(spark.range(3))
    files_exist = [
        storage.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


@pytest.fixture
def respond(monkeypatch):
    """Return a helper that stubs HTTP responses with a JSON body and records the requests."""

    def install_stub(body):
        calls = []

        def fake_urlopen(http_request, timeout):
            calls.append((http_request, timeout))
            return io.BytesIO(json.dumps(body).encode())

        monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
        return calls

    return install_stub


def test_chat_client_sends_schema_and_limits(respond):
    calls = respond(
        {"message": {"content": "{}"}, "logprobs": [{"token": "{", "logprob": -0.5}]}
    )
    messages = [{"role": "user", "content": "a made-up message"}]
    backend = web.OllamaBackend("http://models.example/")
    request = web.ChatRequest(
        "m", messages, ANSWER_JSON_SCHEMA, max_tokens=7, timeout_s=9
    )
    assert backend(request) == ("{}", [("{", -0.5)])
    [(http_request, timeout)] = calls
    payload = json.loads(http_request.data)
    assert (http_request.full_url, timeout) == ("http://models.example/api/chat", 9)
    assert (payload["messages"], payload["options"]) == (messages, {"num_predict": 7})
    assert payload["format"]["required"] == [
        "is_toxic",
        "revocable",
        "rationale",
        "penance",
    ]


def test_summary_client_distinguishes_missing_and_empty_pages(respond):
    fetch = web.MediaWikiFetcher("http://wiki.example/w/api.php", "tests")
    calls = respond({"query": {"pages": [{"extract": ""}]}})
    assert fetch("R&D_50%") == ""
    assert parse_qs(urlparse(calls[0][0].full_url).query)["titles"] == ["R&D_50%"]
    respond({"query": {"pages": [{"missing": True}]}})
    assert fetch("Nobody") is None
