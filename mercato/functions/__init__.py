"""Column-level helpers built only from Spark's JVM-side functions (no Python UDFs)."""

from mercato.functions.parsing import (
    blank_to_null,
    normalise_state,
    parse_int,
    parse_money,
    parse_timestamp,
    round_half_up,
)

__all__ = [
    "blank_to_null",
    "normalise_state",
    "parse_int",
    "parse_money",
    "parse_timestamp",
    "round_half_up",
]
