import pytest

from ferry.plans import changes
from tests.support import assert_same

CASES = [
    (changes.dedupe_job_changes, changes.DEDUPE_JOB_CHANGES_SQL),
    (changes.parse_job_times, changes.PARSE_JOB_TIMES_SQL),
    (changes.size_in_mb, changes.SIZE_IN_MB_SQL),
    (changes.download_names, changes.DOWNLOAD_NAMES_SQL),
    (changes.accept_parquet_names, changes.ACCEPT_PARQUET_NAMES_SQL),
    (changes.normalized_file_names, changes.NORMALIZED_FILE_NAMES_SQL),
    (changes.orphan_job_updates, changes.ORPHAN_JOB_UPDATES_SQL),
    (changes.version_gaps, changes.VERSION_GAPS_SQL),
    (changes.status_transitions, changes.STATUS_TRANSITIONS_SQL),
    (changes.job_status_paths, changes.JOB_STATUS_PATHS_SQL),
    (changes.failure_reasons, changes.FAILURE_REASONS_SQL),
    (changes.daily_success_rates, changes.DAILY_SUCCESS_RATES_SQL),
    (changes.rows_converted_hourly, changes.ROWS_CONVERTED_HOURLY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)


def test_size_mb_halves(spark):
    from ferry.functions.sizes import size_mb
    df = spark.createDataFrame([(131072,), (0,), (1048576,), (5242,)], "b long")
    got = [str(r[0]) for r in df.select(size_mb("b")).collect()]
    assert got == ["0.13", "0.00", "1.00", "0.00"]


def test_parse_utc_forms(spark):
    from ferry.functions.times import parse_utc, micros_between
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [("2025-12-01T16:10:48.123Z",), ("2025-12-01T16:10:48.123456",), ("2025-12-01T16:10:48",),
         ("x",), (None,), ("2025-12-01 16:10:48",)], "s string")
    base = F.lit("2025-12-01T16:10:48Z")
    got = [r[0] for r in df.select(micros_between(parse_utc(base), parse_utc("s"))).collect()]
    assert got == [123000, 123456, 0, None, None, None]
