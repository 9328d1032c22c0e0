"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus data directory. All
stages except the last preserve their input columns, whatever their names.

Empty input produces empty output at every stage. The first stage drops rows with null or empty
text; later stages would score them as empty, skip them during deduplication and passage removal,
and pack them as just the end-of-text token. Duplicate rows are filtered identically and collapse to
one row in the third stage. A row with a null id is filtered and packed, but never treated as a
duplicate. Ties are broken by the smallest id, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.near_duplicates import drop_near_duplicates
from showtally.llm.packing import pack_pieces, tokenize_into_pieces
from showtally.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from showtally.llm.quality_rules import filter_by_quality_rules, language_references
from showtally.llm.queries import PACKING_TOKENIZER, is_holdout
from showtally.llm.repeated_passages import remove_repeated_passages
from showtally.llm.tables import load
from showtally.llm.token_cache import resolve_tokenizer_path
from showtally.settings import build_session
from showtally.sources.folders import Folder
from showtally.workspace import unique_run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical of its language."""
    return filter_by_quality_rules(docs, language_references(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Trains on the labelled subset of the full corpus, because the rules leave few negative examples.
    """
    labels = load(spark, sf_dir, "labels").where(~is_holdout())
    return filter_by_quality_score(
        docs, fit_quality_model(load(spark, sf_dir, "documents"), labels)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    changed = F.col("removed_words") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        cleaned.where(~changed | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces into training sequences of at most 2048 tokens."""
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), keep_ids=False
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    By default, output is written to a new folder under the shared checkpoint folder. If ``folder``
    is given, output is written there and the run resumes after the last completed stage.
    """
    checkpoints = Folder(spark, folder or unique_run_folder(spark, "corpus"))
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.note(name):
            with checkpoints.new_version(name) as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(checkpoints.current_version(name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--folder", required=True, help="where the stages' tables are kept"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.folder).show()


if __name__ == "__main__":
    main()
