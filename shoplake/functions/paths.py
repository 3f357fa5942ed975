"""Path rules for archive members and bronze keys, as column expressions.

Archive members are meant to be ``<tenant>/<ddMMyyyy>/<entity>.csv``; landed
files live at ``bronze/raw/mobile_number=<tenant>/entry_date=<yyyy-MM-dd>/<file>``.
The rules run inside the JVM, so validating millions of member names or
listing entries costs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Backup date folder: day, month (either may be unpadded; a day may start with a
# blank) and a four-digit year other than 0000, e.g. 24072025, 1072025, 112025.
FOLDER_DATE_PATTERN = r"^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])(1[0-2]|0[1-9]|[1-9])(?!0000)([0-9]{4})\z"
# A tenant folder: one or more Unicode decimal digits.
TENANT_PATTERN = r"^\p{Nd}+\z"
BRONZE_PREFIX = "bronze/raw/"
# bronze/raw/mobile_number=<T>/entry_date=<D>/<file>, with nothing deeper.
BRONZE_FILE_PATTERN = r"^bronze/raw/mobile_number=([^/]+)/entry_date=([^/]+)/([^/]+)\z"

# The entities a backup holds, one CSV file each.
ENTITIES = (
    "bills", "bill_items", "categories", "customers", "shop_profile", "license", "messages", "news",
    "products", "receipt", "stock", "suppliers", "udhari_records", "user_sessions",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_date(c) -> Column:
    """Date of a backup folder name such as ``24072025`` or ``1072025``; null when invalid."""
    s = _col(c)
    ok = s.rlike(FOLDER_DATE_PATTERN)
    d = F.lpad(F.trim(F.regexp_extract(s, FOLDER_DATE_PATTERN, 1)), 2, "0")
    m = F.lpad(F.regexp_extract(s, FOLDER_DATE_PATTERN, 2), 2, "0")
    y = F.regexp_extract(s, FOLDER_DATE_PATTERN, 3)
    return F.when(ok, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def member_parts(member) -> Column:
    return F.split(_col(member), "/", -1)


def is_unsafe(member) -> Column:
    """Absolute names and names with a ``..`` part could escape the landing folder."""
    m = _col(member)
    return m.startswith("/") | F.array_contains(member_parts(m), "..")


def rejection_reason(member) -> Column:
    """Why landing refuses a file member, or null when it is accepted (first rule that applies)."""
    parts = member_parts(member)
    return (
        F.when(is_unsafe(member), "unsafe_path")
        .when(F.size(parts) != 3, "bad_depth")
        .when(~parts[0].rlike(TENANT_PATTERN), "bad_tenant")
        .when(folder_date(parts[1]).isNull(), "bad_date")
        .when(~parts[2].endswith(".csv"), "bad_suffix")
    )


def bronze_key(tenant, entry_date, file_name) -> Column:
    """``bronze/raw/mobile_number=<tenant>/entry_date=<yyyy-MM-dd>/<file>``."""
    return F.concat(F.lit(BRONZE_PREFIX + "mobile_number="), _col(tenant), F.lit("/entry_date="),
                    F.date_format(_col(entry_date), "yyyy-MM-dd"), F.lit("/"), _col(file_name))


def parse_bronze_path(path) -> dict[str, Column]:
    """Tenant, date and file name of a landed file, all null unless the path is a snapshot file."""
    p = _col(path)
    ok = p.rlike(BRONZE_FILE_PATTERN)
    t = F.regexp_extract(p, BRONZE_FILE_PATTERN, 1)
    d = F.regexp_extract(p, BRONZE_FILE_PATTERN, 2)
    n = F.regexp_extract(p, BRONZE_FILE_PATTERN, 3)
    date = F.when(ok & d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(d, "yyyy-MM-dd"))
    valid = date.isNotNull() & (t != "") & (n != "")
    return {
        "tenant": F.when(valid, t),
        "entry_date": F.when(valid, date),
        "file_name": F.when(valid, n),
    }


def entity_of(file_name, entities=ENTITIES) -> Column:
    """Entity named by a file ``<entity>.csv`` (exact case), else null."""
    n = _col(file_name)
    stem = F.regexp_extract(n, r"^(.*)\.csv\z", 1)
    return F.when(n.endswith(".csv") & stem.isin(*entities), stem)
