import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from showtally.llm.tables import SCHEMAS
from showtally.sources.folders import Folder
from tests.llm.corpus import generate_low_quality_text, text
from tests.support import Stopped, make_arrow_table, stop, tuples


def write_corpus(directory, docs, labels) -> str:
    directory.mkdir()
    conflicting_columns = (
        ", kept string, score string, row string, removed_words string"
    )
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"] + conflicting_columns, docs),
        directory / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(SCHEMAS["labels"], labels), directory / "labels.parquet"
    )
    return str(directory)


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = {n: text(rng, rng.randint(150, 400)) for n in range(60)}
    texts |= {
        n: generate_low_quality_text(rng, 150 + n, "symbols") for n in range(100, 110)
    }
    texts |= {
        n: generate_low_quality_text(rng, 30 + n % 10, "stutter")
        for n in range(200, 220)
    }
    labels = [(n, int(n < 100), 0) for n in texts]
    unique_text = text(rng, 200)
    passages = [" ".join(texts[n].split()[:80]) for n in (1, 2, 3)]
    texts |= {
        300: None,
        301: "",
        302: texts[0] + " more",
        303: f"{unique_text} {passages[0]}",
    }
    texts |= {304: " ".join(passages[1:]), 305: text(rng, 1500)}
    rows = [
        (n, body, "en", None, len(body or ""), "a", "b", "c", "d")
        for n, body in texts.items()
    ]
    input_dir = write_corpus(tmp_path / "in", [*rows, rows[5]], labels)
    output_dir = str(tmp_path / "out")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(corpus_pipeline, "pack_pieces", stop)
        corpus_pipeline.run(spark, input_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "language_references", stop)
    packed_df = corpus_pipeline.run(spark, input_dir, output_dir)

    *stage_paths, _ = (
        Folder(spark, output_dir).current_version(name)
        for name, _ in corpus_pipeline.STAGES
    )
    stage_dfs = [
        spark.read.parquet(path)
        for path in (f"{input_dir}/documents.parquet", *stage_paths)
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    ids_by_stage = [
        {doc_id for (doc_id,) in tuples(df, "doc_id")} for df in (*stage_dfs, packed_df)
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {*range(100, 110), 300, 301},
        set(range(200, 220)),
        {302},
        {304},
        set(),
    ]
    assert tuples(stage_dfs[-1].where("doc_id IN (5, 303)")) == [
        rows[5],
        (303, unique_text, "en", None, len(unique_text), "a", "b", "c", "d"),
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path / "in", [], [])).isEmpty()
