"""Column expressions: time zones, strict parsing, text and value domains."""

from leadflow.functions.domains import STATE_CODES, outside_domain, remap
from leadflow.functions.temporal import (CENTRAL, duration_seconds,
                                         instant_to_wall_clock, parse_date, parse_wall_clock,
                                         wall_clock_to_instant, with_clock_change)
from leadflow.functions.text import (empty_to_null, file_name, glob_to_regex,
                                     matches_glob, phone_digits, strict_integer)

__all__ = ["CENTRAL", "STATE_CODES", "duration_seconds", "empty_to_null", "file_name",
           "glob_to_regex", "instant_to_wall_clock", "matches_glob", "outside_domain",
           "parse_date", "parse_wall_clock", "phone_digits", "remap", "strict_integer",
           "wall_clock_to_instant", "with_clock_change"]
