import random

import corpus_pipeline
from tablecontext.llm.frames import stage
from tablecontext.llm.tables import SCHEMAS
from tablecontext.sources.local import create_local_df
from tests.llm.support import (
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [generate_text(rng, 150) for _ in range(12)] + [
        generate_text(rng, 30_000)
    ]
    benchmark_text = generate_text(rng, 20)
    texts = [f"Home | About\n{text}" for text in clean_texts]
    texts += [
        None,
        "",
        "1 2 3",
        "Home | About",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(rng, 50)} {benchmark_text}",
    ]
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "xx",
            None if doc_id == 4 else f"site{doc_id}",
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_duplicate_and_null_ids(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["documents"]))
    )
    create_local_df(spark, [(0, benchmark_text)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected_dtypes = docs_df.dtypes
    remaining_ids = set(range(len(texts)))
    removed_ids_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, stage(
            transform(spark, docs_df, str(tmp_path))
        )
        assert stage_input_df.dtypes == expected_dtypes
        removed_ids_by_stage[stage_name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining_ids -= removed_ids_by_stage[stage_name]
    assert list(removed_ids_by_stage.values()) == [
        {13, 14, 15},
        {16},
        {17, 18},
        {19},
        set(),
    ]
    assert sorted(
        (row.doc_id, row.text, row.n_chars) for row in stage_input_df.collect()
    ) == [(doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    for table_name in ("documents", "benchmark"):
        create_local_df(spark, [], SCHEMAS[table_name]).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_packs_most_sample_documents_and_cleans_up_intermediate_data(
    spark, tiny, new_scratch
):
    n_documents = spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert (
        0.75
        < corpus_pipeline.run(spark, tiny).filter("piece = 0").count() / n_documents
        < 0.97
    )
    assert len(new_scratch()) == 1
