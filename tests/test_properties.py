"""Properties of the ledger fold and independence from the session time zone."""
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from ferry.operators.ledger import fold_jobs
from ferry.plans import changes, jobs, runs

STATUSES = ["PENDING", "RUNNING", "COMPLETED", "FAILED"]
change = st.tuples(st.sampled_from(["j1", "j2", "J1"]), st.integers(1, 6), st.sampled_from(STATUSES),
                   st.one_of(st.none(), st.sampled_from(["a.parquet", "b.parquet"])),
                   st.one_of(st.none(), st.sampled_from(["boom", "late"])),
                   st.one_of(st.none(), st.integers(0, 9)))


def _brute_fold(rows):
    out = {}
    for job in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == job), key=lambda r: (r[2], r[0]))
        def last(i):
            vals = [r[i] for r in mine if r[i] is not None]
            return vals[-1] if vals else None
        out[job] = (mine[-1][5], last(6), last(12), last(14))
    return out


def _epochs(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.unix_date(f.name).alias(f.name) if isinstance(f.dataType, DateType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    queries = [jobs.current_jobs, runs.hourly_backlog, runs.peak_concurrency,
               changes.daily_success_rates, jobs.stuck_jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = {}
        for tz in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for q in queries:
                seen.setdefault(q.__name__, []).append(_epochs(q(spark, odd)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for name, results in seen.items():
        assert all(r == results[0] for r in results), name
