"""Continuous landing keeps the newest copy when an older upload arrives later (archives made up for the test)."""

import datetime as dt
import io
import os
import zipfile

from shoplake.streaming.archive_ingest import landing_manifest, start_archive_ingest


def make_zip(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, data)
    return buf.getvalue()


def test_late_old_upload_does_not_replace_newer(spark, scratch):
    member = "9000000001/24072025/bills.csv"
    new = make_zip(member, b"bill_id\n2\n")
    old = make_zip(member, b"bill_id\n1\n")
    schema = "archive_id bigint, archive_name string, uploaded_at timestamp_ntz, size bigint, content binary"
    arrivals, lake, ck = scratch + "/arrivals", scratch + "/lake", scratch + "/ck"
    for aid, ts, content in ((2, dt.datetime(2025, 8, 2), new), (1, dt.datetime(2025, 8, 1), old)):
        spark.createDataFrame([(aid, f"uploads/{aid}.zip", ts, len(content), content)], schema) \
            .coalesce(1).write.mode("append").parquet(arrivals)
        start_archive_ingest(spark, arrivals, lake, ck).awaitTermination()
    m = landing_manifest(spark, lake).collect()
    assert [(r.archive_id, r.member) for r in m] == [(2, member)]
    with open(os.path.join(lake, m[0].key), "rb") as f:
        assert f.read() == b"bill_id\n2\n"
