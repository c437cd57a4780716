"""Edge case tests for each pipeline stage, and an end-to-end test on the sample corpus."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import corpus, edge_case_rows, random_text

COLUMNS = "lang string, source string"
BASE = random_text(1, 3000)
ROWS = [
    (1, BASE, "en", "a"),
    (2, BASE, "en", "a"),
    (3, f"{BASE} more", "en", "b"),
    (4, "12 34", None, None),
]
ROWS += [(doc_id, text, "en", None) for doc_id, text in edge_case_rows()]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [4, 9001, 9002, 9003]),
        ("exact_dedup", [1, 9001, 9006]),
        ("simhash_near_dedup", [2, 3, 9002, 9003, 9006]),
    ],
)
def test_filter_stage_drops_only_expected_rows(spark, name, dropped):
    docs_df = corpus(spark, ROWS, COLUMNS)

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")

    assert result_df.dtypes == docs_df.dtypes
    assert (
        sorted(
            row.doc_id
            for row in (
                Counter(docs_df.collect()) - Counter(result_df.collect())
            ).elements()
        )
        == dropped
    )


def test_language_filter_on_unlabeled_corpus_drops_only_documents_without_letters(
    spark,
):
    docs_df = corpus(
        spark,
        [(1, "words", None, "a"), (2, "12", None, "a"), (3, None, None, "a")],
        COLUMNS,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == [1]


def test_mixing_upsamples_small_sources_and_downsamples_others(spark):
    rows = [(i, "two words", None, None) for i in range(58)] + [
        (None, "two words", None, "scarce")
    ] * 2
    docs_df = corpus(spark, [*rows, (99, None, None, "wordless")], COLUMNS)

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")

    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {"scarce": 6, None: 54}


def test_upsampled_copies_are_rarely_adjacent(spark):
    rows = [(i, "two words", None, "a" if i < 200 else "b") for i in range(1000)]

    ids = [
        row.doc_id
        for row in corpus_pipeline.mix_sources(
            spark, corpus(spark, rows, COLUMNS), ""
        ).collect()
    ]

    assert ids.count(0) == 3
    assert sum(left == right for left, right in pairwise(ids)) < 20


@pytest.mark.parametrize("sources", ["abc", "cab"])
def test_exact_dedup_breaks_ties_deterministically(spark, sources):
    docs_df = corpus(spark, [(1, "same", "en", source) for source in sources], COLUMNS)
    docs_df = docs_df.withColumns(
        {"row": F.create_map("lang", "source"), "key": F.lit(0), "pos": F.lit(0)}
    )

    deduplicated_df = corpus_pipeline.drop_exact_duplicates(spark, docs_df, "")

    assert deduplicated_df.collect() == docs_df.filter("source = 'a'").collect()


def test_packing_includes_every_row(spark):
    packed_df = corpus_pipeline.pack_sequences(spark, corpus(spark, ROWS, COLUMNS), "")
    assert packed_df.filter("start = 0").count() == len(ROWS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert stage(spark, corpus(spark, [], COLUMNS), "").collect() == []


def test_pipeline_packs_sample_corpus_into_full_sequences(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    *lengths, last_length = (
        length
        for _, length in sorted(
            packed_df.groupBy("sequence_id").agg(F.sum("length")).collect()
        )
    )
    assert set(lengths) == {1024} and last_length <= 1024


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", F.raise_error("stopped").cast("string"))

    input_dir = str(tmp_path / "first")
    output_dir = str(tmp_path / "out")
    for name in ("first", "second"):
        corpus(spark, [(1, "a"), (2, "a"), (3, "b")]).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
    dedup_stage = corpus_pipeline.drop_exact_duplicates
    packing_stage = corpus_pipeline.pack_sequences

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("exact_dedup", dedup_stage), ("packing", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([input_dir, output_dir])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("exact_dedup", failing_stage), ("packing", packing_stage)],
    )
    corpus_pipeline.main([input_dir, output_dir])

    assert "Packed 4 tokens into 1 sequences" in capsys.readouterr().out
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, str(tmp_path / "second"), output_dir)
