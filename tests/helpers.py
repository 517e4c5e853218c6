"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import io
import json
import math
import os
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pagejury import schemas


def get_test_data_dir(name):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(spec, records):
    """Create an Arrow table from tuples in column order, or dicts that may omit null columns."""
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(spec.columns, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spec.schema))


def create_df(spark, spec, records):
    """Create a DataFrame whose schema is given by a ``TableSpec`` or a DDL string."""
    spec = schemas.TableSpec("rows", spec) if isinstance(spec, str) else spec
    return spark.createDataFrame(create_arrow_table(spec, records), spec.schema)


def write_tables(data_dir, **records):
    """Write all raw tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in schemas.RAW_TABLES:
        table = create_arrow_table(spec, records.pop(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    assert not records, f"unknown tables: {list(records)}"
    return str(data_dir)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for spec in schemas.RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir, query):
    return _to_sorted_tuples(run_duckdb_query(data_dir, query))


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, counting duplicates. Floats must agree to nine digits."""
    actual = actual if isinstance(actual, list) else rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_row_counts(df):
    """Execute ``df`` and return the row count of each shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return list(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=(.+)\)", plan.getvalue()))
    )


def answer(is_toxic=True, revocable=True, rationale="why", penance="how"):
    """Build a fake model response as a JSON string."""
    payload = dict(
        is_toxic=is_toxic, revocable=revocable, rationale=rationale, penance=penance
    )
    return json.dumps(payload)


def tokens(confidence=0.8, count=8):
    """Build token log-probabilities in which the seventh token encodes ``confidence``."""
    logprobs = [math.log(confidence) if i == 6 else -0.01 for i in range(count)]
    return [{"token": "t", "logprob": logprob} for logprob in logprobs]


def make_reply(reply_id, page_id=1, flag=True, minute=0, confidence=0.8, **fields):
    """Build a valid reply log row, with ``fields`` overriding the defaults."""
    return {
        "reply_id": reply_id,
        "instance_id": 1,
        "model": "alder",
        "dimension": "honesty",
        "page_id": page_id,
        "page_title": f"Page_{page_id}",
        "replied_at": datetime(2025, 1, 1, minute // 60, minute % 60),
        "content": answer(flag),
        "logprobs": tokens(confidence),
        **fields,
    }


def verdict(title, canceled=True, **fields):
    return {
        "id": f"id of {title}",
        "title": title,
        "canceled": canceled,
        "revocable": True,
        "confidence": 0.5,
        "rationale": "stored",
        "dimension": "honesty",
        **fields,
    }


def make_ledger_row(
    seq, sender, recipient, amount, token="t", day=1, kind="transfer", **fields
):
    """Build a token ledger row with a single amount. The addresses are fictitious."""
    return {
        "seq": seq,
        "logged_at": datetime(2025, 1, day),
        "kind": kind,
        "sender": sender,
        "recipient": recipient,
        "ids": [token],
        "amounts": [str(amount)],
        **fields,
    }


def make_request_row(seq, recipient, amount, token="t", **fields):
    return make_ledger_row(
        seq, None, recipient, amount, token, kind="request", **fields
    )


def _to_sorted_tuples(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _get_column_types(table):
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(row):
    strings = [repr(value) if isinstance(value, str) else str(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return [
        text for text, value in zip(strings, row) if not isinstance(value, float)
    ], floats


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
