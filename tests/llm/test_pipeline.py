from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from skillatlas.llm import queries
from skillatlas.sources.tables import create_local_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def write_input_tables(folder, docs_df, labels: list[tuple]) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_local_df(
        docs_df.sparkSession, labels, "doc_id bigint, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch, plain_ids
):
    # The low-quality text and the email address are synthetic.
    clean_rows = [(n, generate_text(n, 150), "ab"[n % 2]) for n in range(60)]
    low_quality_rows = [
        (100 + n, generate_text(n, 99).upper().replace(" ", "$$$ "), "a")
        for n in range(30)
    ]
    duplicate_and_pii_rows = [
        (200, clean_rows[3][1], "a"),
        (201, generate_text(77, 150) + " ann@example.org", "a"),
    ]
    labels = [(n, 1) for n in range(45)] + [(n, 0) for n in range(100, 120)]
    input_dir = write_input_tables(
        tmp_path,
        documents(spark, clean_rows + low_quality_rows + duplicate_and_pii_rows),
        labels,
    )
    output_dir = f"{tmp_path}/out"

    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixing", interrupt)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, interrupt) for name, _ in stages[:3]] + stages[3:],
    )
    packed = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    filtered, deduplicated, masked, mixed = (
        spark.read.parquet(f"{output_dir}/{name}").collect() for name, _ in stages[:4]
    )
    assert sorted(row.doc_id for row in filtered) == [*range(60), 200, 201]
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 201]
    (masked_row,) = set(masked) - set(deduplicated)
    assert masked_row.text == generate_text(
        77, 150
    ) + " <EMAIL>" and masked_row.n_chars == len(masked_row.text)
    assert set(mixed) <= set(masked) and Counter(row.source for row in mixed)["b"] in (
        17,
        18,
    )
    assert sorted((row.doc_id, row.length) for row in packed) == sorted(
        (row.doc_id, len(plain_ids(row.text)) + 1) for row in mixed
    )


def test_stages_rerun_when_inputs_or_config_change(spark, tmp_path, monkeypatch):
    executed_stages = []

    def make_spy_stage(name: str):
        def run_stage(_, docs_df, __):
            executed_stages.append(name)
            return docs_df

        return name, run_stage

    def run_pipeline() -> tuple[list[str], int]:
        executed_stages.clear()
        return (
            executed_stages,
            corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").count(),
        )

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_spy_stage, stage_names))
    )
    input_dir = write_input_tables(tmp_path, documents(spark, [(1, "one")]), [])
    assert run_pipeline() == (stage_names, 1)
    assert run_pipeline() == ([], 1)
    monkeypatch.setattr(queries, "SOURCE_WEIGHTS", (1, 1))
    assert run_pipeline() == (["mixing", "packing"], 1)
    documents(spark, [(2, "two")]).write.parquet(
        f"{input_dir}/documents.parquet", "append"
    )
    assert run_pipeline() == (stage_names, 2)
    labels_df = create_local_df(spark, [(2, 0)], "doc_id bigint, quality int")
    labels_df.write.parquet(f"{input_dir}/labels.parquet", "append")
    assert run_pipeline() == (stage_names, 2)


@pytest.mark.parametrize("files", [1, 5])
def test_document_copies_are_packed_into_different_sequences(spark, tmp_path, files):
    docs_df = documents(
        spark, [(n, generate_text(n, 5 + n % 40)) for n in range(300)]
    ).repartition(files)
    upsampled_df = docs_df.withColumn("copy", explode(lit([1, 2, 3]))).drop("copy")
    upsampled_df.write.parquet(f"{tmp_path}/mixed")
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    assert len(set(collect_rows(packed_df.select("doc_id", "sequence_id")))) == 900


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30_000), None),
        (9, "twice"),
        (9, "twice"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    input_dir = write_input_tables(tmp_path, docs_df, [(None, 0), (3, None)])
    assert corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").count() > 0
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs)
    assert [df.count() for df in stage_outputs[:3]] == [10, 7, 7]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(
                spark, write_input_tables(tmp_path, documents(spark, []), [])
            )
        )
        == []
    )
