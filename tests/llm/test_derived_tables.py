"""Operators that keep or repeat rows, on tables that are more than a plain read of files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import exact_dedup, mixing, quality_rules, simhash


@pytest.fixture(scope="module")
def paragraphs(spark, tmp_path_factory):
    """Five paragraphs of two documents, two of them equal, with columns named like those that operators add."""
    folder = str(tmp_path_factory.mktemp("docs") / "docs")
    texts = ["one two three four\n\nfive six\n\nseven eight nine", "five six\n\nten eleven twelve"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1).write.parquet(folder)
    return spark.read.parquet(folder).withColumn("text", F.explode(F.split("text", "\n\n"))).withColumns(
        {"_address": F.lit("a"), "_copy": F.lit("c"), "_metadata": F.lit("m"), "source": F.lit("s"), "lang": F.lit("en")})


def test_rows_of_one_file_row_are_told_apart(spark, paragraphs):
    assert exact_dedup.exact_duplicates(paragraphs).count() == 5
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert quality_rules.drop_rejected(paragraphs, labels).columns == paragraphs.columns
    once = Counter(["one two three four", "five six", "seven eight nine", "ten eleven twelve"])
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        kept = drop(paragraphs)
        assert kept.columns == paragraphs.columns and Counter(r.text for r in kept.collect()) == once
    mixed = mixing.repeat_to_targets(paragraphs)
    assert mixed.columns == paragraphs.columns
    assert Counter(r.text for r in mixed.collect()) == once + Counter(["five six"])
