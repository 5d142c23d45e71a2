"""Legacy catalogue-number (OCLC) text, as Column expressions.

The legacy ``oclc`` field is text: null, a bare value such as
``(OCoLC)ocm00012345``, or the text of a JSON array such as
``["ocm0012","12"]`` whose string elements are candidate values.  A value's
number is its longest all-digit suffix starting with 1-9, when at least two
characters long.  All of it runs in the JVM, using Spark's VARIANT type to
tell string elements from numbers and nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The trailing number of a whole value: the earliest (so longest) run that
# starts with 1-9, has at least one more ASCII digit and reaches the very end.
NUMBER_PATTERN = r"(?s)\A.*?([1-9][0-9]+)\z"

# Reasons a non-null oclc text yields no number.
REASON_EMPTY = "empty"
REASON_BAD_ARRAY = "bad_array"
REASON_NO_VALUE = "no_value"
REASON_NO_NUMBER = "no_number"


def _is_array_text(oclc: Column) -> Column:
    return oclc.startswith("[")


def array_strings(oclc: Column) -> Column:
    """String elements of a JSON array text; null when the text is not a JSON array."""
    elements = F.try_variant_get(F.try_parse_json(oclc), "$", "array<variant>")
    strings = F.filter(elements, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    return F.transform(strings, lambda e: F.variant_get(e, "$", "string"))


def candidate_values(oclc: Column) -> Column:
    """Candidate number values of one oclc text, as an array.

    A text starting with ``[`` gives its JSON array's string elements (null
    when it is not a valid array); the empty string gives an empty array; any
    other text gives itself.  A null text gives null.
    """
    return (
        F.when(oclc.isNull(), F.lit(None))
        .when(_is_array_text(oclc), array_strings(oclc))
        .when(oclc == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.array(oclc))
    )


def normalized_number(value: Column) -> Column:
    """The trailing number of one value without leading zeros, else null."""
    return F.nullif(F.regexp_extract(value, NUMBER_PATTERN, 1), F.lit(""))


def distinct_numbers(oclc: Column) -> Column:
    """Each distinct valid number of one oclc text once, as an array (empty when none)."""
    return distinct_valid(candidate_values(oclc))


def distinct_valid(values: Column) -> Column:
    """Each distinct valid number of an array of candidate values once (empty for a null array)."""
    numbers = F.transform(F.coalesce(values, F.array().cast("array<string>")), normalized_number)
    return F.array_distinct(F.filter(numbers, lambda n: n.isNotNull()))


def number_failure(oclc: Column) -> Column:
    """Why a non-null oclc text yields no number; null when it yields one (or is null)."""
    values = candidate_values(oclc)
    return (
        F.when(oclc.isNull(), F.lit(None))
        .when(oclc == F.lit(""), F.lit(REASON_EMPTY))
        .when(_is_array_text(oclc) & values.isNull(), F.lit(REASON_BAD_ARRAY))
        .when(F.size(values) == 0, F.lit(REASON_NO_VALUE))
        .when(F.size(distinct_numbers(oclc)) == 0, F.lit(REASON_NO_NUMBER))
    )
