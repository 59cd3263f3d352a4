"""Strict parsing of numbers, timestamps and glob patterns from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a BIGINT.
NUMBER_PATTERN = "[0-9]{1,18}"
CANONICAL_NUMBER_PATTERN = "0|[1-9][0-9]{0,17}"
# Checks the format only. The subsequent cast validates the date and time values.
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_ASCENDING_RANGE = "|".join(f"{low}-[{low}-9]" for low in range(10))
_GLOB_TOKEN = rf"(?s)\*+|\[(?:{_ASCENDING_RANGE}|[0-9])++\]|."


def parse_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a BIGINT. Return null for anything else, including signs, spaces and decimals."""
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("bigint"))


def parse_route(text: Column) -> Column:
    """Parse a user-entered route ID. Return null unless it is in canonical decimal form."""
    route = text.try_cast("bigint")
    return F.when(route.cast("string") == text, route)


def glob_to_regex(glob: Column) -> Column:
    """Convert a route glob pattern to an anchored regular expression.

    ``*`` matches any sequence of characters, ``?`` any single character, and ``[135]`` or ``[2-4]`` one of
    those digits. All other characters, including any other use of brackets, are matched literally.
    """

    def translate_token(token: Column) -> Column:
        return (
            F.when(token.startswith("*"), ".*")
            .when(token == "?", ".")
            .when(F.length(token) > 1, token)
            .otherwise(F.concat(F.lit(r"\Q"), token, F.lit(r"\E")))
        )

    tokens = F.regexp_extract_all(glob, F.lit(_GLOB_TOKEN), 0)
    return F.concat(
        F.lit(r"(?s)\A"),
        F.array_join(F.transform(tokens, translate_token), ""),
        F.lit(r"\z"),
    )
