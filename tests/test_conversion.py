import os

import pytest
from ferry.plans import payload
from tests.support import duck


def test_null_profile(spark, odd):
    got = payload.payload_null_profile(spark, odd)
    rows = {(r.source_key, r.column_name): r for r in got.collect()}
    cols, stats = duck(odd, """
        UNPIVOT (SELECT source_key, count(*) AS n,
                   count(*) - count(trip_distance) AS trip_distance_nulls,
                   count(*) - count(passenger_count) AS passenger_count_nulls,
                   count(*) - count(ehail_fee) AS ehail_fee_nulls
                 FROM trip_records GROUP BY source_key)
        ON trip_distance_nulls, passenger_count_nulls, ehail_fee_nulls INTO NAME col VALUE nulls""")
    assert len(rows) == 21 * len({s[0] for s in stats})
    for source_key, n, col, nulls in stats:
        r = rows[(source_key, col.replace("_nulls", ""))]
        assert (r.rows, r.nulls) == (n, nulls)
    _, mm = duck(odd, "SELECT source_key, min(trip_distance), max(pickup_at), min(store_and_fwd_flag) "
                      "FROM trip_records GROUP BY source_key")
    for source_key, lo, hi, flag in mm:
        assert float(rows[(source_key, "trip_distance")].min_text) == lo
        assert rows[(source_key, "pickup_at")].max_text.replace(" ", "T").startswith(
            hi.isoformat()[:19])
        assert rows[(source_key, "store_and_fwd_flag")].min_text == flag
    assert all(r.min_text is None and r.max_text is None
               for k, r in rows.items() if k[1] == "ehail_fee")


CONVERT_PENDING_SQL = """
WITH fold AS (
  SELECT job_id, arg_max(status, {'v': version, 'c': change_id}) AS status,
         arg_max(input_key, {'v': version, 'c': change_id}) FILTER (WHERE input_key IS NOT NULL) AS input_key
  FROM job_changes GROUP BY job_id
),
p AS (SELECT * FROM fold WHERE status = 'PENDING'),
o AS (SELECT object_key, head_bytes = 'PAR1'::BLOB AND tail_bytes = 'PAR1'::BLOB AS good FROM input_objects),
c AS (SELECT source_key, count(*) AS n FROM trip_records GROUP BY source_key)
SELECT p.job_id,
       CASE WHEN coalesce(o.good, false) THEN 'COMPLETED' ELSE 'FAILED' END AS status,
       CASE WHEN coalesce(o.good, false) THEN coalesce(c.n, 0) END AS record_count,
       CASE WHEN coalesce(o.good, false) THEN 'output/' || p.job_id || '/output.json' END AS output_key
FROM p LEFT JOIN o ON o.object_key = p.input_key LEFT JOIN c ON c.source_key = p.input_key
"""
