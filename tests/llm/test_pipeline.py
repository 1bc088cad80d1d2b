"""End-to-end pipeline tests on edge-case rows seeded with known cases for the stages to detect."""

import pytest

import corpus_pipeline
from notchwork.llm.scratch import store
from notchwork.sources.folders import create_local_df
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, row_multiset, random_text
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_local_df(
        spark, [(1, random_text(25, 14))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, odd, folder):
    df, outputs = odd, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == odd.dtypes
        df = store(stage(spark, df, folder))
        outputs[name] = collect_dicts(df)

    def count_doc_ids(stage_name):
        return row_multiset(outputs[stage_name], "doc_id")

    rejected = row_multiset(collect_dicts(odd), "doc_id") - count_doc_ids(
        "quality_rules"
    )
    assert {doc_id for (doc_id,) in rejected} == {None, 1, 2, 3, 8, 9, 10, 11}
    assert count_doc_ids("quality_rules") - count_doc_ids("minhash_near_dedup") == {
        (4,): 1,
        (5,): 1,
        (6,): 1,
    }
    assert count_doc_ids("suffix_array_dedup") == count_doc_ids("minhash_near_dedup")
    changed = row_multiset(
        outputs["suffix_array_dedup"], "doc_id", "text"
    ) - row_multiset(outputs["minhash_near_dedup"], "doc_id", "text")
    assert {doc_id for doc_id, _ in changed} == {-(2**63), 2**63 - 1}
    assert all(
        random_text(2, 70) not in row["text"] for row in outputs["suffix_array_dedup"]
    )
    assert count_doc_ids("suffix_array_dedup") - count_doc_ids(
        "benchmark_decontamination"
    ) == {(25,): 1}
    for row in outputs["benchmark_decontamination"]:
        assert row["n_chars"] == len(row["text"]) and all(
            row[name] == f"own {name}" for name in INTERNAL_COLUMN_NAMES
        )
    assert row_multiset(
        (row for row in outputs["packing"] if row["start"] == 0), "doc_id"
    ) == count_doc_ids("benchmark_decontamination")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:-1]])
def test_intermediate_stages_pass_through_null_and_blank_texts(
    spark, odd, folder, stage
):
    blank_df = odd.where("text IS NULL OR doc_id IN (2, 3)")
    assert row_multiset(
        collect_dicts(stage(spark, blank_df, folder)), *odd.columns
    ) == row_multiset(collect_dicts(blank_df), *odd.columns)


def test_empty_input_returns_no_pieces(spark, nothing, folder):
    nothing.write.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, folder).select("sequence_id", "ids").collect() == []
    )
