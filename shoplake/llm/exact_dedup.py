"""Exact deduplication with a state that outlives each run.

Digests of the documents flow through a streaming aggregation whose keyed
state lies on disk (RocksDB) and never expires.  For each digest it holds the
smallest id seen, the address of that row, and nothing of the text.  A later
run over the same folders reads only new digests and meets all earlier ones.
Before two rows count as equal, their whole texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import SPACES, addressed_texts, saved, spare_name, with_row_address
from shoplake.session import new_run_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; a null text is an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, digests_dir: str, state_dir: str) -> DataFrame:
    """Take the digests that ``digests_dir`` has gained since the last call into the state; return the whole state.

    One row per digest: ``digest``, ``first`` (the smallest id, nulls last, and that row's address) and ``n``, the
    number of rows.  ``state_dir`` is the stream's checkpoint, which a restarted run continues from.
    """
    session = spark.newSession()  # the state's settings stay out of the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Each partition has a store of its own; reserving disk ahead would cost megabytes for each, however small.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arriving = session.readStream.schema(spark.read.parquet(digests_dir).schema).parquet(digests_dir)
    seen = arriving.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "address")).alias("first"),
        F.count(F.lit(1)).alias("n"))
    query = (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state = spark.read.format("statestore").load(state_dir)
    first, n = state.schema["value"].dataType.names
    return state.select(F.col("key")["digest"].alias("digest"), F.col("value")[first].alias("first"),
                        F.col("value")[n].alias("n"))


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, address_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``address``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal if they are the same after :func:`normalised`.  Of equal texts the row with the smallest id
    stays, rows without an id last; among rows that repeat an id, the first by address stays.  Rows with equal
    digests but different texts are told apart by comparing the texts themselves.  ``address_col`` names a column of
    row addresses, if ``docs`` has one.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact-dedup")
    docs = addressed_texts(docs, id_col, text_col, address_col)
    text = normalised(F.col("text"))
    docs.select("id", "address", digest(text).alias("digest")).write.parquet(f"{run}/digests")
    rows = spark.read.parquet(f"{run}/digests")
    state = update_state(spark, f"{run}/digests", f"{run}/state")
    members = saved(rows.join(state, "digest").select("id", "address", "digest", "first", "n"))

    # Whole texts are compared within each group: all are equal if the least and the greatest are.
    repeated = members.where(F.col("n") > 1).select("address", F.col("first")["address"].alias("group"))
    texts = docs.select("address", text.alias("text")).join(repeated.hint("shuffle_hash"), "address")
    mixed = saved(texts.groupBy("group").agg((F.min("text") != F.max("text")).alias("mixed"))
                  .where("mixed").select("group"))
    if not mixed.isEmpty():
        apart = texts.join(mixed, "group").join(members.select("id", "address"), "address")
        by_text = apart.groupBy("text").agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "address")).alias("own_first"),
            F.count(F.lit(1)).alias("own_n"))
        own = apart.join(by_text, "text").select("address", "own_first", "own_n")
        members = members.join(own, "address", "left").select(
            "id", "address", "digest", F.coalesce("own_first", "first").alias("first"),
            F.coalesce("own_n", "n").alias("n"))
    return members.select("id", "address", "digest", F.col("first")["id"].alias("keep_id"),
                          F.col("n").alias("group_size"), (F.col("address") == F.col("first")["address"]).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    at = spare_name(docs, "_address")
    docs = with_row_address(docs, at)
    kept = exact_duplicates(docs, id_col=id_col, text_col=text_col, address_col=at).where("kept").select(F.col("address").alias(at))
    return docs.join(kept, at, "left_semi").drop(at)
