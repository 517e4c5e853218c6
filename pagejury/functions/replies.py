"""Parse the JSON content and token log-probabilities of a model's answer.

Input columns are passed by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four keys of an answer, with the JSON types allowed for each.
ANSWER_TYPES = {
    "is_toxic": ["boolean"],
    "revocable": ["boolean"],
    "rationale": ["string"],
    "penance": ["string", "null"],
}

ANSWER_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        key: {"type": types if len(types) > 1 else types[0]}
        for key, types in ANSWER_TYPES.items()
    },
    "required": list(ANSWER_TYPES),
}

# Typical zero-based index of the flag's value in the generated tokens.
FLAG_TOKEN_INDEX = 6

# Maps JSON types to Spark variant type names.
_VARIANT_TYPES = {"boolean": "'BOOLEAN'", "string": "'STRING'", "null": "'VOID'"}
_STRICT_JSON = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)


def parse_object(content: str) -> Column:
    """Parse the answer fields as variants. Null unless the column holds exactly one JSON object.

    Spark's parsers ignore anything after the first value. To detect trailing data, the content is
    wrapped in an array and followed by a sentinel that must parse as the second element. The
    sentinel is a hash of the content, so the content cannot spoof it.
    """
    sentinel = f"string(xxhash64({content}))"
    wrapped_json = (
        f"""concat('{{"items":[', {content}, ',{{"_end":"', {sentinel}, '"}}]}}')"""
    )
    fields = ", ".join(f"{key} variant" for key in ANSWER_TYPES)
    schema = f"items array<struct<{fields}, _end string>>, corrupt string"
    return F.expr(f"""transform(
                array(from_json({wrapped_json}, '{schema}', {_STRICT_JSON})),
                frame -> if(frame.corrupt IS NULL AND get(frame.items, 1)._end = {sentinel},
                            get(frame.items, 0), NULL))[0]""")


def has_nested_value(content: str) -> Column:
    """Check whether the column holds one JSON object with an array or object in an answer field.

    ``parse_object`` cannot parse nested values with duplicate keys, although they are valid JSON.
    """
    nested_pattern = rf'(?s)\A\s*+\{{.*"(?:{"|".join(ANSWER_TYPES)})"\s*+:\s*+[\[{{]'
    is_single_value = F.expr(f"json_array_length(concat('[', {content}, ',0]')) = 2")
    return F.col(content).rlike(nested_pattern) & is_single_value


def has_answer_types(parsed: str) -> Column:
    """Check that every answer field is present with an allowed JSON type, without coercion."""
    type_checks = [
        f"schema_of_variant({parsed}.{key}) IN ({', '.join(map(_VARIANT_TYPES.get, types))})"
        for key, types in ANSWER_TYPES.items()
    ]
    return F.expr(f"({' AND '.join(type_checks)}) IS TRUE")


def answer_values(parsed: str) -> dict[str, Column]:
    """Cast each field of a parsed answer to its expected type."""
    return {
        key: F.expr(f"try_cast({parsed}.{key} AS {data_type})")
        for key, (data_type, *_) in ANSWER_TYPES.items()
    }


def token_confidence(logprobs: str, index: Column | int = FLAG_TOKEN_INDEX) -> Column:
    """Return the probability of the token at ``index``, or null if there is no such token."""
    return F.exp(F.get(f"{logprobs}.logprob", index))


def flag_token_index(logprobs: str) -> Column:
    """Find the 0-based index of the first boolean token after the flag key, ignoring whitespace."""

    def remove_whitespace(text: str) -> str:
        return reduce("replace({}, '{}')".format, " \t\r\n", text)

    prefix = f"array_join(slice({logprobs}.token, 1, place), '')"
    is_flag = f"""
        contains(token, 'e') AND {remove_whitespace("token")} IN ('true', 'false')
        AND endswith({remove_whitespace(prefix)}, '"is_toxic":')"""
    position = f"array_position(transform({logprobs}.token, (token, place) -> {is_flag}), true)"
    return F.expr(f"int(nullifzero({position}) - 1)")
