"""Run LLM inference on page contexts."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagejury.functions.hashing import DEFAULT_SEED, deterministic_rand
from pagejury.functions.prompts import Prompt, build_messages, render_context
from pagejury.functions.replies import ANSWER_JSON_SCHEMA, FLAG_TOKEN_INDEX
from pagejury.schemas import ANSWER_DDL
from pagejury.sources.web import Backend, ChatRequest

MAX_TOKENS = 2048
TIMEOUT_S = 600.0

_LOGPROBS_TYPE = pa.list_(pa.struct({"token": pa.string(), "logprob": pa.float64()}))
_ANSWER_TYPE = pa.struct(
    {"content": pa.string(), "logprobs": _LOGPROBS_TYPE, "error": pa.string()}
)


@dataclass(frozen=True)
class Model:
    """A model and its inference settings.

    Each of the ``concurrency`` tasks (one per core by default) creates its own backend and sends
    requests sequentially, sleeping ``pause_s`` after each. ``seed`` determines the request order.
    ``flag_index`` is the token position of the flag's value under this model's tokenizer.
    """

    name: str
    backend_factory: Callable[[], Backend]
    max_tokens: int = MAX_TOKENS
    timeout_s: float = TIMEOUT_S
    pause_s: float = 0.0
    concurrency: int | None = None
    seed: int = DEFAULT_SEED
    flag_index: int = FLAG_TOKEN_INDEX


def build_requests(contexts: DataFrame, prompts: Mapping[str, Prompt]) -> DataFrame:
    """Build one request with chat ``messages`` per context and dimension in ``prompts``."""
    if not prompts:
        raise ValueError("At least one dimension needs prompts")
    context = render_context("title", "page_body", "recent_news")
    return contexts.withColumn("dimension", F.explode(F.lit(list(prompts)))).select(
        "page_id",
        "page_title",
        "page_type",
        "dimension",
        build_messages(context, F.col("dimension"), prompts).alias("messages"),
    )


def infer(requests: DataFrame, model: Model) -> DataFrame:
    """Replace each request's ``messages`` with the model's ``content``, ``logprobs`` and ``error``.

    Requests are processed in random order, and a call that raises fails only its own row. Every
    action on the result calls the model again, so materialize it before use.
    """
    schema = StructType(
        [*requests.drop("messages").schema, *StructType.fromDDL(ANSWER_DDL)]
    )
    return repartition_requests(requests, model).mapInArrow(
        lambda batches: map(caller(model), batches), schema
    )


def repartition_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Shuffle requests into one partition per concurrent task, in a reproducible random order."""
    shuffle_key = deterministic_rand(model.seed, "page_title", "dimension")
    num_partitions = (
        model.concurrency or requests.sparkSession.sparkContext.defaultParallelism
    )
    return requests.repartition(num_partitions, shuffle_key).sortWithinPartitions(
        shuffle_key, "page_id", "messages"
    )


def caller(model: Model) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Create a backend and return a function that replaces a batch's messages with responses."""
    backend = model.backend_factory()

    def infer_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        responses = [
            _call_model(backend, model, messages)
            for messages in batch["messages"].to_pandas()
        ]
        result = batch.drop_columns(["messages"])
        for field, values in zip(_ANSWER_TYPE, _as_arrow(responses).flatten()):
            result = result.append_column(field, values)
        return result

    return infer_batch


def _call_model(
    backend: Backend, model: Model, messages: Iterable[dict[str, str]]
) -> tuple:
    """Send one request and return ``(content, logprobs, error)``."""
    limits = model.max_tokens, model.timeout_s
    try:
        request = ChatRequest(model.name, list(messages), ANSWER_JSON_SCHEMA, *limits)
        return *backend(request), None
    except Exception as error:
        return None, None, repr(error)
    finally:
        if model.pause_s:
            time.sleep(model.pause_s)


def _as_arrow(responses: list[tuple]) -> pa.StructArray:
    """Convert responses to Arrow in bulk, bisecting on failure to mark malformed ones as errors."""
    try:
        return pa.array(responses, _ANSWER_TYPE)
    except (TypeError, ValueError, OverflowError) as error:
        if mid := len(responses) // 2:
            return pa.concat_arrays(
                [_as_arrow(responses[:mid]), _as_arrow(responses[mid:])]
            )
        return pa.array([(None, None, ascii(error))], _ANSWER_TYPE)
