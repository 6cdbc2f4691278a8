"""Column expressions that find email addresses, IP addresses, card numbers and phone numbers, with their offsets."""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

_BLOCK_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        numbers,
        lambda arr: aggregate(
            sequence(lit(0), F.length(F.bin(size(arr))) - 1), arr, scan_step
        ),
    )


def split_into_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks, so substring lookups scan from the start of a block, not of the text."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return code points [`start`, `end`) of a text split into blocks, or an empty string if there are none."""
    start = greatest(start, lit(0))
    length = greatest(end - start, lit(0))
    covering_blocks = F.slice(
        blocks,
        (start / _BLOCK_SIZE).cast("int") + 1,
        (length / _BLOCK_SIZE).cast("int") + 2,
    )
    return substring(array_join(covering_blocks, ""), start % _BLOCK_SIZE + 1, length)


def matches(text: Column, pattern: Column, rank: int) -> Column:
    """Return the leftmost non-overlapping matches as (start, rank, end, value), in code points, end exclusive."""

    def locate_matches(values: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            fields = {
                "start": end - F.length(value),
                "rank": lit(rank),
                "end": end,
                "value": value,
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        gaps = F.slice(split(text, pattern), 1, size(values))
        end_deltas = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return when(
            size(values) > 0, zip_with(values, prefix_scan(end_deltas, add), build_span)
        ).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def apply_luhn_weight(digit: Column, position: Column) -> Column:
            return (
                when(position % 2 == 0, digit)
                .otherwise(translate(digit, "0123456789", "0246813579"))
                .cast("int")
            )

        return (
            aggregate(
                transform(split(reverse(digits), ""), apply_luhn_weight),
                lit(0),
                lambda acc, x: acc + x,
            )
            % 10
            == 0
        )

    return let(
        _digits(value),
        lambda digits: when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


class _IdentifierKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
KINDS = {
    "email": _IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _IdentifierKind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": _IdentifierKind(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _IdentifierKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
    ),
}


def find_identifiers(text: Column) -> Column:
    """Return the valid matches of all kinds, sorted by start, then kind. `rank` is the kind's index in `KINDS`."""
    matches_by_kind = (
        F.filter(
            matches(text, lit(kind.pattern), rank),
            lambda match: kind.is_valid(match["value"]),
        )
        for rank, kind in enumerate(KINDS.values())
    )
    return when(text.rlike("[0-9@]"), sort_array(concat(*matches_by_kind))).otherwise(
        array()
    )
