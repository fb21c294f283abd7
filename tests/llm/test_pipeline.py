import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support.builders import read_table_rows
from tests.support.failures import SimulatedCrash, stop_before_writing
from tremorlake.llm.corpus import read_corpus
from tremorlake.llm.pii.patterns import pattern_spans
from tremorlake.storage.scratch import materialize


def run_stages(spark, documents, data_dir) -> list:
    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    return results[1:]


def test_every_stage_transforms_the_corpus(spark, data_dir):
    *stage_dfs, packed_df = run_stages(spark, read_corpus(spark, data_dir), data_dir)
    filtered, deduped, clean, redacted = (
        dict(df["doc_id", "text"].collect()) for df in stage_dfs
    )
    labels = read_table_rows(data_dir, "labels")
    correct = [
        (row["doc_id"] in filtered) == (row["quality"] > row["toxic"]) for row in labels
    ]
    assert sum(correct) > 0.97 * len(labels)
    assert len(filtered) > len(deduped) == len(set(deduped.values()))
    items = [row["text"].split() for row in read_table_rows(data_dir, "benchmark")]
    leak_re = re.compile(
        "|".join(r"\s+".join(map(re.escape, words)) for words in items)
    )
    assert clean == {
        doc_id: text for doc_id, text in deduped.items() if not leak_re.search(text)
    }
    assert any(map(pattern_spans, clean.values()))
    assert not any(map(pattern_spans, redacted.values()))
    assert all(
        re.search(r"\d", text)
        for doc_id, text in clean.items()
        if redacted[doc_id] != text
    )
    assert {row.doc_id for row in packed_df.collect()} == set(clean)


def test_interrupted_run_resumes_and_changed_input_starts_new_run(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    def write_input_table(name: str, num_rows: int) -> None:
        table = pa.Table.from_pylist(read_table_rows(data_dir, name)[:num_rows])
        pq.write_table(table, tmp_path / f"{name}.parquet")

    def make_spy_stage(name: str):
        def stage(spark, docs, sf_dir):
            stage_calls.append(name)
            return docs

        return name, stage

    stage_calls = []
    argv = [str(tmp_path), str(tmp_path / "output")]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage("first"), make_spy_stage("second")]
    )
    for name in corpus_pipeline.INPUT_TABLES:
        write_input_table(name, 5)
    with stop_before_writing("second"), pytest.raises(SimulatedCrash):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert stage_calls == ["first", "second", "second"]
    write_input_table("documents", 7)
    corpus_pipeline.main(argv)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines == [
        "first: 5 rows",
        "second: 5 rows",
        "first: 7 rows",
        "second: 7 rows",
    ]


def test_all_stages_handle_edge_case_rows(spark, data_dir):
    corpus_rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_dir, "documents")[:20]
    ]
    *_, redacted_df, packed_df = run_stages(
        spark, make_documents_df(spark, edge_case_rows() + corpus_rows), data_dir
    )
    assert packed_df.filter("start = 0").count() == redacted_df.count() > 0
