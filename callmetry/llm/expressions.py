"""Column expressions on texts and arrays that stay cheap for very long documents."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    sqrt,
    struct,
    substr,
    transform,
    translate,
)


def empty_if_null(text: Column | str) -> Column:
    """The text, or the empty one for null."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Put A to Z in lower case, and leave all other letters alone."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in ``body``.

    An expression that is written inside an array function is computed anew for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, followed by the result of folding in each integer of a non-empty array.

    Appending to an array copies it, so results are gathered block by block.
    """

    def extended(results: Column, block: Column) -> Column:
        added = aggregate(
            block,
            array(_last_element(results)),
            lambda found, value: array_append(
                found, combine(_last_element(found), value)
            ),
        )
        return concat(results, F.slice(added, 2, F.size(block)))

    return aggregate(bind(values, _split_into_blocks), array(lit(0)), extended)


def substrings(text: Column, ranges: Column) -> Column:
    """The parts of a text for a non-empty array of :func:`text_range` with rising bounds.

    Finding a position takes a walk from the start of a text, so each block of ranges first cuts
    out the stretch that it needs.
    """

    def cut(block: Column) -> Column:
        first = block[0]["start"]
        return bind(
            substr(text, first + 1, _last_element(block)["end"] - first),
            lambda stretch: transform(
                block,
                lambda at: substr(
                    stretch, at["start"] - first + 1, at["end"] - at["start"]
                ),
            ),
        )

    return flatten(transform(bind(ranges, _split_into_blocks), cut))


def text_range(start: Column, end: Column) -> Column:
    """The code points ``[start, end)``, counted from 0."""
    return struct(start.alias("start"), end.alias("end"))


def _split_into_blocks(values: Column) -> Column:
    size = ceil(sqrt(F.size(values))).cast("int")
    firsts = sequence(lit(1), F.size(values), size)
    return transform(firsts, lambda first: F.slice(values, first, size))


def _last_element(values: Column) -> Column:
    return element_at(values, -1)
