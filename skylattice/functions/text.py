"""Strict parsers for text fields. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, lit, substring, when

from skylattice.functions.numbers import finite_or_null

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_NUMBER_PATTERN = r"\A[-+]?[0-9.]+([eE][-+]?[0-9]+)?\z"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Route formatting: the separator between airports and the placeholder for a missing route.
ROUTE_ARROW = " → "
NO_ROUTE = "No route found"


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_finite_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, such as ``.5`` or ``1.0E7``."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def parse_date_prefix(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from the start of ``text``, ignoring any suffix."""
    return when(
        text.rlike(_DATE_PREFIX_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def format_route(path: Column) -> Column:
    """Join an array of airport codes with arrows, or return ``NO_ROUTE`` if the path is null."""
    return coalesce(array_join(path, ROUTE_ARROW), lit(NO_ROUTE))
