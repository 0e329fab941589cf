"""Column expressions that validate the checksums of payment card and bank numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    transform,
    when,
)

from callmetry.llm.expressions import bind


def has_digit_count_between(text: Column, min_digits: int, max_digits: int) -> Column:
    """Check whether the number of digits in ``text`` is within the inclusive bounds."""
    return regexp_count(text, lit("[0-9]")).between(min_digits, max_digits)


def passes_luhn(text: Column) -> Column:
    """Check whether the digits in ``text``, such as a card number, have a valid Luhn checksum."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(index_from_right % 2 == 0, digit).otherwise(doubled)

    return (
        _array_sum(transform(reverse(_symbol_values(text, "[0-9]")), weight_digit)) % 10
        == 0
    )


def passes_mod_97(text: Column) -> Column:
    """Check whether an IBAN, with or without spaces, has a valid mod-97 checksum."""

    def compute_remainder(values: Column) -> Column:
        rotated = concat(F.slice(values, 5, size(values)), F.slice(values, 1, 4))
        return aggregate(
            rotated,
            lit(0),
            lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
        )

    return bind(_symbol_values(text, "[0-9A-Z]"), compute_remainder) == 1


def passes_routing_check(text: Column) -> Column:
    """Check whether a US routing number's digits, weighted 3, 7, 1, sum to a multiple of 10."""
    weighted = transform(
        _symbol_values(text, "[0-9]"),
        lambda digit, index: digit * lit([3, 7, 1])[index % 3],
    )
    return _array_sum(weighted) % 10 == 0


def _symbol_values(text: Column, pattern: str) -> Column:
    """Parse each character matching ``pattern`` as a base-36 digit, so A to Z become 10 to 35."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    return transform(matches, lambda char: conv(char, 36, 10).cast("int"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, value: acc + value)
