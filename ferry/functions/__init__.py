"""Column expressions used across the jobs. All are built-in Spark expressions."""
from ferry.functions.times import parse_utc, utc_date, utc_hour, micros_between
from ferry.functions.sizes import size_mb

__all__ = [
    "parse_utc",
    "utc_date",
    "utc_hour",
    "micros_between",
    "size_mb",
]
