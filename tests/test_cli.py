"""End-to-end CLI tests, from input files to output tables."""

from __future__ import annotations

import pytest

from pagejury import schemas
from pagejury.cli import build_parser, main, options
from pagejury.jobs.verdict_store import VerdictStore
from tests.awkward_tables import page_xml
from tests.fakes import fake_judge
from tests.helpers import rows, verdict, write_tables


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        wiki_page=[(1, 0, "Ada_Lin"), (2, 0, "Bo")],
        categorylinks=[(1, 1, "page"), (2, 1, "page")],
        linktarget=[(1, b"Living_people")],
        page_summaries=[("Ada_Lin", "ok", "bad")],
        verdicts=[verdict("a_b"), verdict("acb")],
    )


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a CLI command against the warehouse and returns its stdout."""

    def run_command(command):
        main([*command.split(), "--warehouse", warehouse.location])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def files(tmp_path):
    (tmp_path / "views").write_text("en A 1 app 5 A5\nen B 2 app 3 A3\n")
    (tmp_path / "dump.xml").write_text(
        f"<mediawiki>{page_xml(2, 'Bo', 'dumped')}</mediawiki>"
    )
    (tmp_path / "index.txt").write_text("10:2:Bo\n")
    return tmp_path


@pytest.fixture
def model(tmp_path, monkeypatch):
    """Patch in a fake model backend and return its CLI options."""
    prompts = tmp_path / "prompts.yaml"
    prompts.write_text('tact: {system: s, task: "t\\n"}\nother: {}\n')
    backend = fake_judge(tmp_path / "calls").model.backend_factory()
    monkeypatch.setattr(options, "OllamaBackend", lambda url: backend)
    return (
        f"--model m --model-url unused --prompts {prompts} --dimension tact --pause 0"
    )


def test_commands_build_searchable_verdict_store(warehouse, run, files, data, model):
    run(f"load-pageviews --file 202401={files}/views --data {data}")
    assert "dumped" in run(f"extract-texts {files}/dump.xml")
    run(f"enrich --dump {files}/dump.xml --data {data}")
    run(f"judge {model} --data {data} --initial {data}")
    verdicts_df = VerdictStore(warehouse).read().filter("dimension = 'tact'")
    assert rows(verdicts_df, "title", "rationale") == [
        ("Ada Lin", "bad"),
        ("Bo", "dumped"),
    ]
    output = run("search a")
    assert "Ada Lin" in output and "acb" in output and "dumped" not in output
    assert "Ada Lin" in run("pick --dimension tact")
    assert "Ada Lin" in run(f"copy-verdicts {files}/served")


def test_refresh_reports_before_and_after(run, files, data, model):
    output = run(
        f"refresh --file 202401={files}/views --run monday --data {data} {model}"
    )
    assert "before" in output and "after" in output


def test_loads_dump_and_index(warehouse, run, files):
    run(f"load-index {files}/index.txt")
    run(f"load-dump {files}/dump.xml --markdown")
    assert rows(warehouse.read(schemas.DUMP_INDEX)) == [(10, 2, "Bo")]
    assert rows(warehouse.read(schemas.PAGE_TEXTS)) == [(2, "dumped", "dumped")]


def test_named_query_accepts_typed_parameters(spark, data, tmp_path):
    command = (
        f"query search_verdicts --data {data} --output {tmp_path}/found --set term=a_"
    )
    main([*command.split(), "--set", "literal=true"])
    assert rows(spark.read.parquet(f"{tmp_path}/found"), "title") == [("a_b",)]
    with pytest.raises(SystemExit, match="takes term, dimension, literal"):
        main([*command.split(), "--set", "colour=red"])


def test_jdbc_options_apply_to_named_table(spark):
    args = build_parser().parse_args(
        "holding t --data jdbc:x --jdbc ledger_log.a.b=1=2".split()
    )
    assert (
        options.build_inputs(spark, args).table(schemas.LEDGER_LOG).connection["a.b"]
        == "1=2"
    )


def test_help_lists_commands():
    assert "stream-balances" in build_parser().format_help()
