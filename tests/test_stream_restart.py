"""Streams fed in pieces and restarted from their checkpoints end where a batch job ends."""

import os

from pyspark.sql import functions as F

from ferry.operators.ledger import fold_jobs
from ferry.sources import tables
from ferry.streaming.arrival import convert_stream, converted_rows
from tests.support import rows_of


def _land(df, folder, pieces, start, stop):
    """Write pieces ``start..stop-1`` of ``df`` (split by a hash) as separate files."""
    for i in range(start, stop):
        part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(pieces)) == i)
        part.coalesce(1).write.parquet(os.path.join(folder, f"piece-{i}"))


def _sorted(df):
    return sorted(rows_of(df), key=lambda r: tuple(str(x) for x in r))


def test_convert_on_arrival_no_duplicates_after_restart(spark, odd, scratch):
    trips = tables.trip_records(spark, odd)
    src, ck, out = (os.path.join(scratch, x) for x in ("src", "ck", "out"))
    _land(trips, src, 3, 0, 1)
    convert_stream(spark, src + "/*", trips.schema, out, ck).awaitTermination()
    convert_stream(spark, src + "/*", trips.schema, out, ck).awaitTermination()
    _land(trips, src, 3, 1, 3)
    convert_stream(spark, src + "/*", trips.schema, out, ck).awaitTermination()
    back = converted_rows(spark, out, trips.schema)
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
