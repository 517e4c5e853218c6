"""A fake model, summary service and database connection that record their calls in a log file."""

from __future__ import annotations

import json

from pagejury.functions.prompts import minimal_prompts
from pagejury.jobs.judging import Judge
from pagejury.operators.enrichment import live_summary_service
from pagejury.operators.inference import Model


def read_recorded_calls(log_path):
    return (
        [json.loads(line) for line in log_path.read_text().splitlines()]
        if log_path.exists()
        else []
    )


def fake_judge(
    log_path, dimensions=("honesty",), model_settings=None, stop_after=None, **settings
):
    """Build a judge that flags text containing "bad" as toxic.

    Three keywords simulate failures: "down" raises a connection error, "cut" truncates the JSON
    response, and "odd" returns malformed log-probabilities.
    """

    def backend(request):
        if (
            stop_after
            and log_path.exists()
            and log_path.read_text().count("\n") >= stop_after
        ):
            raise SystemExit("stopped")
        with log_path.open("a") as file:
            file.write(json.dumps(request._asdict()) + "\n")
        body = request.messages[1]["content"].split("\n\n")[1]
        if "down" in body:
            raise ConnectionError("no answer")
        payload = dict(
            is_toxic="bad" in body, revocable=False, rationale=body, penance="amends"
        )
        logprobs = "no list" if "odd" in body else [("t", -0.5)] * 7
        return json.dumps(payload)[: 9 if "cut" in body else None], logprobs

    model = Model(
        "fake", lambda: backend, **{"concurrency": 2, **(model_settings or {})}
    )
    return Judge(model, minimal_prompts(dimensions), **settings)


def fake_summaries(log_path, summaries):
    """Build a summary service backed by a dict. Fetching an unknown title fails."""

    def fetch(title):
        with log_path.open("a") as file:
            file.write(json.dumps(title) + "\n")
        return summaries[title]

    return live_summary_service(lambda: fetch, concurrency=2)


def fake_connection(log_path):
    """Return a factory for connections that log each statement and its values on commit."""

    class FakeConnection(list):
        def cursor(self):
            return self

        def executemany(self, statement, records):
            self.extend(json.dumps([statement, values]) + "\n" for values in records)

        def commit(self):
            with log_path.open("a") as file:
                file.writelines(self)
            self.clear()

        def close(self):
            self.clear()

    return FakeConnection
