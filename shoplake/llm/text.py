"""Helpers shared by the corpus operators.

A *word* is a run of characters other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  ``bytes.split()`` in
Python and the pattern :data:`SPACES` in Spark cut the same words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir, new_run_dir

SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also when ``use`` reads it inside a lambda.

    Without this, Spark may evaluate the expression behind ``value`` again for every element a lambda visits.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a text without words."""
    return F.array_remove(F.split(text, SPACES), "")


def id_bucket(id_col: str, n: int) -> Column:
    """crc32 of the id written as text, modulo ``n``: a fixed split of documents into learning and held-out rows."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(n))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no recomputation.

    Meant for narrow tables; Spark removes the files when the result is no longer referenced
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared folder, and read back; for tables too wide to checkpoint.

    The folder stays until the shared folder is cleared.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_file_scan(df: DataFrame) -> bool:
    """Whether each row of ``df`` is one row of a file: columns may be computed and rows left out, but nothing else."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def with_row_address(df: DataFrame, name: str) -> DataFrame:
    """``df`` plus a column that names each row's place: its file and its position there.

    The address tells rows apart that repeat each other in every column, and stays the same when the rows are read
    again.  Rows that aren't just read from files, as after a join or an explode, are written to the shared folder first.
    """
    def addressed(rows: DataFrame) -> DataFrame:
        place = rows.metadataColumn("_metadata")
        return rows.select("*", F.concat_ws("#", place["file_path"], place["row_index"]).alias(name))

    if _is_file_scan(df):
        try:
            return addressed(df)
        except AnalysisException:  # a source that doesn't tell places
            pass
    return addressed(stored(df, "rows"))


def addressed_texts(docs: DataFrame, id_col: str, text_col: str, address_col: str | None) -> DataFrame:
    """``id``, ``text`` and ``address`` of every row; the address is taken from ``address_col`` if that is given."""
    texts = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    if address_col:
        return docs.select(*texts, F.col(address_col).alias("address"))
    return with_row_address(docs.select(*texts), "address")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with more underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_small_lists(column, rows: int = 256):
    """The values of an Arrow column as Python lists of at most ``rows``, so that long texts aren't all held twice."""
    for i in range(0, len(column), rows):
        yield column.slice(i, rows).to_pylist()
