"""CSV dialect handling, header alignment, silver reloads and gold keys on files built here (made-up contents)."""

import datetime as dt
import tracemalloc

import pyarrow as pa

from shoplake.operators import bronze_reports as br

T = dt.datetime(2025, 1, 1)


def files_df(spark, files):
    rows = [(p, len(c), T, c) for p, c in files]
    return spark.createDataFrame(rows, "file_path string, size bigint, modified_at timestamp_ntz, content binary")


def key(t, d, name):
    return f"bronze/raw/mobile_number={t}/entry_date={d}/{name}"


def test_dialect_report_and_header_groups(spark):
    f = files_df(spark, [
        (key("1", "2025-01-01", "bills.csv"), b"\xef\xbb\xbfa,b\r\n1\r\n1,2,3\r\na,b\r\n"),
        (key("1", "2025-01-02", "bills.csv"), b"b,a\n2,1\n"),
        (key("2", "2025-01-02", "bills.csv"), b""),
        (key("2", "2025-01-02", "notes.txt"), b"x"),
        ("bronze/raw/elsewhere/bills.csv", b"a\n1\n"),
    ])
    rep = {r.file_path: r for r in br.csv_dialect_report(f).collect()}
    r1 = rep[key("1", "2025-01-01", "bills.csv")]
    assert (r1.has_bom, r1.crlf, r1.n_fields, r1.n_data_rows, r1.n_short_rows, r1.n_long_rows, r1.n_header_repeats) == (
        True, True, 2, 3, 1, 1, 1)
    assert rep[key("2", "2025-01-02", "bills.csv")].n_fields == 0 and len(rep) == 3
    groups = {r.header: (r.columns, r.n_files) for r in br.csv_header_groups(f).collect()}
    assert groups == {"a,b": (["a", "b"], 1), "b,a": (["b", "a"], 1)}
    assert {r.tenant: r.n_files for r in br.files_per_tenant(f).collect()} == {"1": 2, "2": 2}
