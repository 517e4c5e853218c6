"""Convert wiki markup to Markdown using Spark's built-in string functions.

Headings, emphasis, links, lists, tables and redirects are converted. Formulas and code are kept
verbatim, and templates are replaced with their arguments. Footnotes, comments, images and category
tags have no meaning outside the wiki and are dropped.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rewrite = Callable[[Column], Column]

_MARKDOWN_SPECIAL_CHARS = ["\\", "*", "_", "`"]
_URL_PATTERN = r"://[^\s\[\]<>|]++"
_INNERMOST_TEMPLATE_PATTERN = r"\{\{(?:[^{}]++|\{(?!\{)|\}(?!\}))*+\}\}"
_TEMPLATE_ARGUMENT_PATTERN = r"\|((?:\[\[[^\[\]]*+\]\]|[^|])*+)"
_VERBATIM_PATTERN = (
    r"(?is)<(math|code|pre|source|syntaxhighlight)\b[^<>]*+>(.*?)</\1\s*+>"
)
# XML cannot contain a null character, so it is a safe delimiter for encoded verbatim sections.
_ENCODED_VERBATIM_PATTERN = r"\x00[0-9A-F]++\x00"


class RewriteStep(NamedTuple):
    """A rewrite that is applied only if the text contains at least one of its ``triggers``."""

    triggers: list[str]
    rewrite: Rewrite


def _make_regex_rewrite(*rules: tuple[str, str]) -> Rewrite:
    """Build a rewrite that applies (pattern, replacement) rules in order."""
    return lambda text: reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), rules, text
    )


def _make_literal_rewrite(*rules: tuple[str, str]) -> Rewrite:
    """Like ``_make_regex_rewrite``, but replace literal strings without regex matching."""
    return lambda text: reduce(
        lambda acc, rule: F.replace(acc, *map(F.lit, rule)), rules, text
    )


def _escape_nowiki(text: Column) -> Column:
    """Escape markup characters inside ``<nowiki>`` as HTML entities so later steps ignore them."""
    escape_markup = _make_regex_rewrite(
        *((rf"\{char}", f"&#{ord(char)};") for char in "#'*:<=[]{|}")
    )
    segments = F.split(text, "</?nowiki>")
    escaped_segments = F.transform(
        segments,
        lambda segment, index: F.when(index % 2 == 1, escape_markup(segment)).otherwise(
            segment
        ),
    )
    return F.array_join(escaped_segments, "")


def _identity(text: Column) -> Column:
    return text


def _make_split_rewrite(
    pattern: str, inside: Rewrite = _identity, outside: Rewrite = _identity
) -> Rewrite:
    """Build a rewrite that applies ``inside`` to pattern matches and ``outside`` to the rest."""

    def rewrite(text: Column) -> Column:
        matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), inside)
        non_matches = F.transform(F.split(text, pattern), outside)
        return F.array_join(
            F.zip_with(non_matches, matches, lambda a, b: F.concat_ws("", a, b)), ""
        )

    return rewrite


def _encode_verbatim(element: Column) -> Column:
    """Render a formula or code element as Markdown and hex-encode it so later steps ignore it."""
    tag, content = (
        F.regexp_extract(element, _VERBATIM_PATTERN, group) for group in (1, 2)
    )
    fence = F.when(F.lower(tag) == "math", "$").when(F.lower(tag) == "code", "`")
    fence = fence.otherwise("\n```\n")
    return F.concat(F.lit("\0"), F.hex(F.concat(fence, content, fence)), F.lit("\0"))


def _decode_verbatim(digits: Column) -> Column:
    return F.unhex(F.btrim(digits, F.lit("\0"))).cast("string")


def _render_template_arguments(template: Column) -> Column:
    """Render arguments as space-separated values, or as a bullet list for a multiline template."""
    # Drop the first argument of a language template: it is a language code and is not displayed.
    template_body = F.regexp_replace(
        template, r"(?i)\A\{\{(?:lang\|[^|]*+)?|\}\}\z", ""
    )
    arguments = F.regexp_extract_all(template_body, F.lit(_TEMPLATE_ARGUMENT_PATTERN))
    non_empty_args = F.filter(
        arguments, lambda arg: ~arg.rlike(r"\A(?:[\w\s-]++=)?\s*+\z")
    )
    format_value = _make_regex_rewrite((r"\A(?:[\w -]++=)? *+", ""))
    format_item = _make_regex_rewrite(
        (r"\s++", " "), (r"\A([\w -]+?) ?= ?", "$1: "), (r"\A ?", "\n* ")
    )
    values, items = (
        F.transform(non_empty_args, lambda arg: F.rtrim(formatter(arg)))
        for formatter in (format_value, format_item)
    )
    return F.when(template_body.contains("\n"), F.array_join(items, "")).otherwise(
        F.array_join(values, " ")
    )


def _unwrap_templates(text: Column) -> Column:
    """Replace the innermost ``{{...}}`` templates until none remain, one nesting level per pass."""

    def unwrap_innermost(state: Column, _: Column) -> Column:
        unwrapped = _make_split_rewrite(
            _INNERMOST_TEMPLATE_PATTERN, _render_template_arguments
        )(state["text"])
        is_done = ~state["text"].rlike(_INNERMOST_TEMPLATE_PATTERN)
        next_state = F.struct(unwrapped.alias("text"), is_done.alias("done"))
        return F.when(state["done"], state).otherwise(next_state)

    passes = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"\{\{")))
    initial_state = F.struct(text.alias("text"), F.lit(False).alias("done"))
    return F.aggregate(passes, initial_state, unwrap_innermost)["text"]


_convert_table_rows = _make_regex_rewrite(
    (r"(?m)^\{\|.*+|\n\|\+.*+|\n\|\}", ""),  # opening line, caption and closing line
    (r" *+(?:\n[|!](?!-)|\|\||!!) *+", " | "),  # the start of a cell
    (r"\n(?!\|-)", " "),  # a line break within a cell
    (r"\n\|-[^|\n]*+", "\n"),  # the start of a row
    (r"\A\s++|(?<=\n)\s++|\s++\z", ""),  # empty rows
    (r"(?m)$", " |"),  # the end of a row
)


def _convert_tables(text: Column) -> Column:
    def render_table(table: Column) -> Column:
        rows = _convert_table_rows(table)
        header = F.substring_index(rows, "\n", 1)
        separator = F.repeat(F.lit(" --- |"), F.regexp_count(header, F.lit(r"\|")) - 1)
        return F.concat(
            header, F.lit("\n|"), separator, F.substr(rows, F.length(header) + 1)
        )

    segments = F.split(text, r"(?m)(?=^\{\|)|(?<=^\|\})")
    converted = F.transform(
        segments,
        lambda segment: F.when(
            segment.startswith("{|"), render_table(segment)
        ).otherwise(segment),
    )
    return F.array_join(converted, "")


# The input is padded with a newline at both ends, so every line starts and ends with one.
# Order matters: list conversion and escaping must run before headings and emphasis emit # and *.
_REWRITE_STEPS = {
    "literal passages": RewriteStep(["<nowiki>"], _escape_nowiki),
    "formulas and code": RewriteStep(
        ["</"], _make_split_rewrite(_VERBATIM_PATTERN, _encode_verbatim)
    ),
    "comments, footnotes and layout tags": RewriteStep(
        ["<"],
        _make_regex_rewrite(
            (r"(?s)<!--.*?(?:-->|(?=\n\z))", ""),
            (r"(?is)<(ref|includeonly|gallery)\b[^<>]*+(?<!/)>.*?</\1\s*+>", ""),
            (r"(?i)</?(?:ref\w*+|noinclude|onlyinclude|nowiki|div|span)\b[^<>]*+>", ""),
        ),
    ),
    "templates": RewriteStep(["{{"], _unwrap_templates),
    "switches such as __TOC__": RewriteStep(
        ["__"], _make_regex_rewrite((r"__[A-Z]++__", ""))
    ),
    "redirects": RewriteStep(
        ["\n#"],
        _make_regex_rewrite((r"(?i)\A\s++#REDIRECT\s*+:?\s*+", "\nRedirect to ")),
    ),
    "outer list markers, as indentation": RewriteStep(
        [f"\n{outer}{inner}" for outer in "*#:" for inner in "*#:"],
        _make_regex_rewrite((r"[*#:](?<=\n.|\G.)(?=[*#:])", "    ")),
    ),
    "bullets": RewriteStep(["*"], _make_regex_rewrite((r"\n( *+)\* *+", "\n$1- "))),
    "numbered items": RewriteStep(
        ["\n#", " #"], _make_regex_rewrite((r"\n(?<pad> *+)# *+", "\n${pad}1. "))
    ),
    "indented lines": RewriteStep(
        ["\n:", " :"], _make_regex_rewrite((r"\n( *+): *+", "\n$1> "))
    ),
    "Markdown's own marks": RewriteStep(
        _MARKDOWN_SPECIAL_CHARS,
        _make_split_rewrite(
            _URL_PATTERN,
            outside=_make_literal_rewrite(
                *((char, f"\\{char}") for char in _MARKDOWN_SPECIAL_CHARS)
            ),
        ),
    ),
    "defined terms": RewriteStep(
        ["\n;"], _make_regex_rewrite((r"\n; *+(.*\S)", "\n**$1**"))
    ),
    "horizontal rules": RewriteStep(
        ["\n----"], _make_regex_rewrite((r"\n-{4,}+", "\n\n---"))
    ),
    "headings": RewriteStep(
        ["\n="],
        _make_regex_rewrite(
            (
                r"\n=(?!.+= *+\n)",
                "\n\\\\=",
            ),  # escape an unclosed =, which is not a heading
            (
                r"\n(={1,6}) *+(.+?) *+\1 *+(?=\n)",
                "\n$1 $2",
            ),  # strip the closing = signs
            (r"=(?<=\n=|\G=)", "#"),  # replace each opening = with #
        ),
    ),
    "emphasis": RewriteStep(["''"], _make_literal_rewrite(("'''", "**"), ("''", "*"))),
    "web links": RewriteStep(
        ["://"],
        _make_regex_rewrite(
            (r"\[(\w++://[^\s\[\]]++) ++([^\[\]]++)\]", "[$2](<$1>)"),
            (r"\[(\w++://[^\s\[\]]++)\](?!\()", "<$1>"),
        ),
    ),
    "category tags, and images with their captions": RewriteStep(
        [":"],
        _make_regex_rewrite(
            (r"\[\[(?i:category|file|image):(?:[^\[\]]|\[\[[^\[\]]*+\]\])*+\]\]", "")
        ),
    ),
    "labelled links": RewriteStep(
        ["|"],
        _make_regex_rewrite((r"\[\[:?([^\[\]|]++)\|([^\[\]]++)\]\]", "[$2](<./$1>)")),
    ),
    "plain links": RewriteStep(
        ["[["], _make_regex_rewrite((r"\[\[:?([^\[\]|]++)\|?\]\]", "[$1](<./$1>)"))
    ),
    "tables": RewriteStep(["\n{|"], _convert_tables),
    "what was set aside": RewriteStep(
        ["\0"], _make_split_rewrite(_ENCODED_VERBATIM_PATTERN, _decode_verbatim)
    ),
}


def with_markdown(
    pages: DataFrame, input_col: str = "body", output_col: str = "markdown_text"
) -> DataFrame:
    """Add a Markdown version of a wikitext column, preserving nulls and never truncating text."""
    text, newline = F.col(output_col), F.lit("\n")
    converted = pages.withColumn(output_col, F.concat(newline, input_col, newline))
    for triggers, rewrite in _REWRITE_STEPS.values():
        has_trigger = reduce(operator.or_, map(text.contains, triggers))
        converted = converted.withColumn(
            output_col, F.when(has_trigger, rewrite(text)).otherwise(text)
        )
    return converted.withColumn(
        output_col, F.substr(text, F.lit(2), F.length(text) - 2)
    )
