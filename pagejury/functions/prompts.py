"""Build the prompts and chat messages sent to a model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = ("honesty", "fair_play", "stewardship")

# Separates the page text from the news headlines in a context.
NEWS_HEADING = "# Recent News:"


class Prompt(NamedTuple):
    """Prompt for one dimension: the system message and the task prepended to the context."""

    system: str
    task: str


def minimal_prompts(dimensions: Iterable[str] = DIMENSIONS) -> dict[str, Prompt]:
    """Build one-line placeholder prompts for dry runs. Production runs supply their own."""
    return {
        name: Prompt(f"You review {name}.", f"Judge {name}.\n") for name in dimensions
    }


def render_context(
    title: Column | str, body: Column | str, news: Column | str
) -> Column:
    """Concatenate the title, body and headlines. The news heading is always included."""
    heading = F.lit(f"\n\n{NEWS_HEADING}\n")
    return F.concat(title, F.lit("\n\n"), body, heading, F.array_join(news, "\n"))


def build_messages(
    context: Column, dimension: Column, prompts: Mapping[str, Prompt]
) -> Column:
    """Build the system and user messages for a context and dimension."""
    names = F.lit(list(prompts))
    system = F.map_from_arrays(names, F.lit([p.system for p in prompts.values()]))[
        dimension
    ]
    task = F.map_from_arrays(names, F.lit([p.task for p in prompts.values()]))[
        dimension
    ]
    return F.array(
        _message("system", system), _message("user", F.concat(task, context))
    )


def _message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))
