"""Ollama and MediaWiki HTTP clients. They run on executors, one instance per task."""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class ChatRequest(NamedTuple):
    """A chat request to a model. The response must conform to ``json_schema``."""

    model: str
    messages: Sequence[Mapping[str, str]]
    json_schema: Mapping[str, Any]
    max_tokens: int
    timeout_s: float


class ChatReply(NamedTuple):
    """A model's response text and its (token, log-probability) pairs."""

    content: str | None
    logprobs: Sequence[tuple[str | None, float | None]] | None


# A backend returns the reply to a request, or raises on failure.
Backend = Callable[[ChatRequest], ChatReply]
# A fetcher returns the summary for a title (None if the page does not exist), or raises on failure.
Fetcher = Callable[[str], str | None]


@dataclass(frozen=True)
class OllamaBackend:
    """Client for the chat endpoint of an Ollama server."""

    base_url: str

    def __call__(self, request: ChatRequest) -> ChatReply:
        payload = {
            "model": request.model,
            "messages": request.messages,
            "format": request.json_schema,
            "options": {"num_predict": request.max_tokens},
            "logprobs": True,
            "stream": False,
        }
        http_request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/api/chat",
            data=json.dumps(payload).encode(),
            headers={"Content-Type": "application/json"},
        )
        response = _fetch_json(http_request, request.timeout_s)
        logprobs = [
            (entry["token"], entry["logprob"])
            for entry in response.get("logprobs") or ()
        ]
        return ChatReply(response["message"]["content"], logprobs)


@dataclass(frozen=True)
class MediaWikiFetcher:
    """Client that fetches a page's plain-text introduction from a wiki's ``api.php``."""

    api_url: str
    user_agent: str
    timeout_s: float = 30.0

    def __call__(self, title: str) -> str | None:
        params = {
            "action": "query",
            "prop": "extracts",
            "exintro": 1,
            "explaintext": 1,
            "redirects": 1,
            "format": "json",
            "formatversion": 2,
            "titles": title,
        }
        http_request = urllib.request.Request(
            f"{self.api_url}?{urllib.parse.urlencode(params)}",
            headers={"User-Agent": self.user_agent},
        )
        return _fetch_json(http_request, self.timeout_s)["query"]["pages"][0].get(
            "extract"
        )


def _fetch_json(
    http_request: urllib.request.Request, timeout_s: float
) -> dict[str, Any]:
    with urllib.request.urlopen(http_request, timeout=timeout_s) as response:
        return json.load(response)
