"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage but
the last preserves the input schema. Rows with the same id and text are treated as one document,
null text is treated as empty, and all stages accept empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table, repeat_documents, select_documents
from tallyhouse.llm.digest_index import deduplicate
from tallyhouse.llm.language import fit_language_model, with_language
from tallyhouse.llm.mixing import plan_source_mix, with_size_and_quality
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import build_source_weights, get_tokenizer_path
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.runtime.files import Folder, UniqueFolder
from tallyhouse.runtime.scratch import scratch_folder, temporary_tables
from tallyhouse.runtime.session import build_session

# Low enough for prose that quotes passages in two other languages.
LEAST_LANGUAGE_SCORE = 0.4

_CORPUS_FILE = "corpus"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or with no dominant language according to a model fitted on ``lang``.

    If the model learns no languages, only documents with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = with_language(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.filter(F.col("score") >= LEAST_LANGUAGE_SCORE).select("row.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return select_documents(docs, deduplicate(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    clusters_df = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return select_documents(docs, clusters_df.filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the standard source mix, emitting zero to three copies of each."""
    plan = plan_source_mix(
        with_size_and_quality(docs), build_source_weights(docs), max_epochs=3
    )
    return repeat_documents(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids as segments of packed 1,024-token sequences."""
    return pack_documents(docs, get_tokenizer_path(), sequence_length=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each output to Parquet.

    Outputs in ``out`` are retained, and rerunning with the same directory resumes after the last completed
    stage; the ``<stage>.done`` marker points to a stage's output. Use a new directory if the documents change.
    Without ``out``, outputs are kept in the shared scratch directory until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    results_folder = _get_results_folder(
        spark, sf_dir, out or scratch_folder(spark, "pipeline")
    )
    for name, stage in STAGES:
        marker = f"{name}.done"
        if not results_folder.has(marker):
            attempt_folder = UniqueFolder(spark, results_folder.path, f"{name}-")
            with temporary_tables():
                stage(spark, docs, sf_dir).write.parquet(attempt_folder.path)
            results_folder.publish_text(marker, attempt_folder.name)
        docs = spark.read.parquet(
            f"{results_folder.path}/{results_folder.read_text(marker)}"
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument(
        "out",
        help="folder for the result of every stage; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    packed_df = run(
        SparkSession.getActiveSession() or build_session(), args.corpus, args.out
    )
    token_count, sequence_count = packed_df.selectExpr(
        "zeroifnull(sum(length))", "zeroifnull(max(sequence_id) + 1)"
    ).first()
    print(f"Packed {token_count} tokens into {sequence_count} sequences")


def _get_results_folder(spark: SparkSession, sf_dir: str, out: str) -> Folder:
    """Return the results folder, raising ``ValueError`` if it belongs to a different corpus."""
    results_folder = Folder(spark, out)
    corpus_uri = Folder(spark, sf_dir).uri
    if not results_folder.has(_CORPUS_FILE):
        results_folder.publish_text(_CORPUS_FILE, corpus_uri)
    if (recorded_uri := results_folder.read_text(_CORPUS_FILE)) != corpus_uri:
        raise ValueError(f"{out} holds the results for {recorded_uri}")
    return results_folder


if __name__ == "__main__":
    main()
