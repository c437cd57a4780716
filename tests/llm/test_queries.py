"""Tests for the predefined queries on the sample corpus, validated against reference SQL or held-out documents."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import in_fold, read_table
from tests.llm.samples import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.01")


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_exact_duplicates_match_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted(queries.exact_duplicates(spark, small), "*") == sort_rows(
        expected
    )


def test_language_accuracy_on_held_out_documents(spark, small):
    result_df = queries.document_languages(spark, small).join(
        read_table(spark, small, "documents"), "doc_id"
    )
    assert fraction_matching(result_df.filter("held_out"), "lang = lang_pred") > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    result_df = (
        queries.toxicity_scores(spark, sf_dir)
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    assert fraction_matching(result_df.filter("toxic = 1"), "predicted = 1") > 0.85
    assert fraction_matching(result_df.filter("toxic = 0"), "predicted = 1") < 0.01


def test_quality_verdicts_match_labels(spark, small):
    result_df = queries.quality_verdicts(spark, small).join(
        read_table(spark, small, "labels"), "doc_id"
    )
    assert fraction_matching(result_df.filter("quality = 0"), "kept") < 0.05
    assert (
        fraction_matching(result_df.filter("quality = 1 AND NOT base_failed"), "kept")
        > 0.98
    )


def test_license_labels_match_phrases_in_text(spark, small):
    results = (
        queries.license_labels(spark, small)
        .join(read_table(spark, small, "documents"), "doc_id")
        .collect()
    )
    phrases = {
        "all-rights-reserved": "All rights reserved",
        "apache-2": "Apache License, Version 2.0",
        "cc-by-nc": "CC BY-NC",
        "gpl-3": "General Public License, version 3",
        "mit": "under the MIT License",
    }
    for row in results:
        assert row.labels == ",".join(
            label for label, phrase in phrases.items() if phrase in row.text
        )
        assert row.n_base == sum(
            row.text.count(phrases[label]) for label in ("apache-2", "cc-by-nc", "mit")
        )
        assert (row.score, row.first_word is None) == (
            bool(row.labels),
            not row.base_labels,
        )


@pytest.mark.parametrize(
    ("query", "table", "column", "fold"),
    [
        (queries.document_languages, "documents", "lang", (2, 4)),
        (queries.toxicity_scores, "labels", "toxic", (0, 5)),
    ],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, small, tmp_path, query, table, column, fold
):
    for name in ("documents", "labels"):
        df = read_table(spark, small, name)
        if name == table:
            dummy_label = F.lit(1).cast(df.schema[column].dataType)
            df = df.withColumn(
                column, F.when(in_fold(*fold), dummy_label).otherwise(F.col(column))
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted(query(spark, str(tmp_path)), "*") == collect_sorted(
        query(spark, small), "*"
    )
