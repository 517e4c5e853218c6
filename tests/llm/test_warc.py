"""Tests for writing WARC archives and reading them back by index. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest
from pyspark.errors import AnalysisException, PythonException

from pagejury.llm.tables import PAGES
from pagejury.llm.warc import WarcArchive, coalesce_ranges
from tests.helpers import assert_rows_equal, create_df, rows
from tests.llm.corpus import generate_text, with_clashing_columns

EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
RECORDS = [
    *(
        (id_, f"http://a.example/{id_}", generate_text(id_, 30))
        for id_ in range(100, 160)
    ),
    *((id_, f"http://b.example/{id_}", "é" * 500) for id_ in (None, -1, 0)),
    *((id_, "http://c.example/", "x" * 999) for id_ in (1, 2)),
    *((id_, "http://d.example/", generate_text(1, 300_000)) for id_ in (3, 4, 4)),
    *[
        (5, None, None),
        (6, "", ""),
        (7, "http://e.example/a b\r\nX: ü", EMBEDDED_WARC_HEADER),
    ],
]
REFERS_TO = {None: 0, -1: 0, 3: 4}


@pytest.fixture
def archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "crawl 1"))
    archive.write(
        with_clashing_columns(create_df(spark, PAGES, RECORDS)).repartition(2),
        file_bytes=8000,
    )
    return archive


def test_payloads_round_trip(as_if_large, archive):
    payloads = [(id_, (html or "").encode()) for id_, _, html in RECORDS]
    expected = [
        (
            id_,
            len(data),
            hashlib.sha1(data).hexdigest(),
            id_ in REFERS_TO,
            REFERS_TO.get(id_),
        )
        for id_, data in payloads
    ]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type = 'revisit'",
        "refers_to",
    )
    assert_rows_equal(archive.audit().selectExpr(*columns), expected)
    response_entries = archive.responses_for(
        archive.index().filter("page_id IN (-1, 5, 7)")
    )
    assert rows(archive.read(response_entries), "page_id", "url", "payload") == [
        (0, "http://b.example/0", "é".encode() * 500),
        (5, "about:blank", b""),
        (6, "about:blank", b""),
        (7, "http://e.example/a%20b%0D%0AX:%20ü", EMBEDDED_WARC_HEADER.encode()),
    ]


def test_files_are_readable_without_index(archive, tmp_path):
    headers = []
    for file in tmp_path.glob("*/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            end = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[end : end + 4] == b"\r\n\r\n"
            )
            remaining = remaining[end + 4 :]
    record_types = [header["WARC-Type"] for header in headers]
    assert record_types.count("warcinfo") > 2 and len(
        record_types
    ) - record_types.count("warcinfo") == len(RECORDS)
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert [
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if "WARC-Profile" in header
    ] == [True] * 3


def test_read_decompresses_only_selected_records(archive, tmp_path):
    corrupt_entry = archive.index().filter("page_id = 130").first()
    with (tmp_path / "crawl 1" / corrupt_entry.file).open("r+b") as file:
        # Deliberately corrupt this record's compressed data.
        file.seek(corrupt_entry.offset + 30)
        file.write(b"damage")
    assert (
        archive.read(archive.index().filter("page_id > 99 AND page_id != 130")).count()
        == 59
    )
    with pytest.raises(PythonException, match="zlib.error"):
        archive.read(archive.index().filter("page_id = 130")).count()


def test_empty_archive_can_be_written_but_not_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    assert (
        rows(archive.write(create_df(spark, PAGES, []))) == rows(archive.audit()) == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write(create_df(spark, PAGES, RECORDS[:1]))


def test_coalesces_nearby_ranges():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210)]
    assert list(coalesce_ranges(ranges, 5, 100)) == [
        ranges[:3],
        ranges[3:4],
        ranges[4:5],
        ranges[5:],
    ]
