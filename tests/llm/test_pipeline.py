"""Test each pipeline stage on the previous stage's output, using synthetic junk, duplicates and shared passages."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from gridfold.identity import InputChangedError
from gridfold.llm.corpus import stored
from tests.llm.corpora import (
    make_near_duplicate,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

FOOTER = generate_text(900, 18, per_line=6)
PASSAGE = generate_text(901, 60, per_line=99)
CLEAN_DOCS = {
    i: generate_text(i, 100 + 3 * i, per_line=(12, 999)[i % 2]) for i in range(60)
}
JUNK_DOCS = {
    100 + i: generate_text(100 + i, 150).replace(" ", "$$$ ") for i in range(20)
}
PLANTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: make_near_duplicate(CLEAN_DOCS[41], 1, 2),
    202: f"{generate_text(202, 120)}\n{FOOTER}",
    203: f"{generate_text(203, 120)}\n{FOOTER}",
    204: f"{generate_text(204, 120)} {PASSAGE}",
    205: f"{PASSAGE} {generate_text(205, 120)}",
}


def write_inputs(spark, input_dir, docs, labels):
    docs.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    texts = CLEAN_DOCS | JUNK_DOCS | PLANTED_DOCS
    docs = make_documents_df(spark, texts.items()).withColumns(
        {name: lit("extra") for name in ("score", "n_links", "others", "a.b", "a`b")}
    )
    input_dir = write_inputs(
        spark,
        tmp_path,
        docs,
        [(i, int(i in CLEAN_DOCS)) for i in CLEAN_DOCS | JUNK_DOCS if i % 5],
    )
    expected_changes = [
        dict.fromkeys(JUNK_DOCS),
        {200: None, 203: generate_text(203, 120)},
        {201: None},
        {204: generate_text(204, 120), 205: generate_text(205, 120)},
    ]
    for (name, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        texts = {doc_id: text for doc_id, text in (texts | change).items() if text}
        result = stored(stage(spark, docs, input_dir))
        assert result.dtypes == docs.dtypes
        docs, rows = result, result.collect()
        assert {row.doc_id: row.text for row in rows} == texts, name
        assert all(
            row.n_chars == len(row.text)
            and row.score == row.n_links == row.others == "extra"
            for row in rows
        )
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack_sequences(spark, docs, input_dir).collect()
    } == texts.keys()


# doc_id 7 has two distinct texts, each with a unique line, plus an exact duplicate row.
@pytest.mark.parametrize(
    "rows, packed",
    [
        ([], []),
        (make_edge_case_rows(), [None, None, -8, 0, 1, 2, 3, 5, 6, 7, 7, 10, 2**62]),
    ],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, packed):
    segments_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, make_documents_df(spark, rows), [])
    )
    assert [
        segment.doc_id
        for segment in segments_df.filter("piece = 0").orderBy("doc_id").collect()
    ] == packed


def test_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = write_inputs(
        spark, tmp_path, make_documents_df(spark, CLEAN_DOCS.items()), []
    )
    out_dir = str(tmp_path / "out")
    input_counts = []

    def halve_or_fail(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise ConnectionError
        return docs.filter(col("doc_id") < input_counts[-1] / 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_or_fail), ("second", halve_or_fail)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, input_dir, out_dir)
    corpus_pipeline.main([input_dir, out_dir])
    assert input_counts == [60, 30, 30]
    assert [line.split()[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "30"],
        ["second", "15"],
    ]

    make_documents_df(spark, [(99, "late")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(InputChangedError):
        corpus_pipeline.run(spark, input_dir, out_dir)


def test_stage_output_is_plain_parquet_and_recomputed_without_success_marker(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(
        spark, tmp_path, make_documents_df(spark, CLEAN_DOCS.items()), []
    )
    out_dir = tmp_path / "out"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda spark, docs, sf_dir: docs)]
    )
    first_run_files = set(
        corpus_pipeline.run(spark, input_dir, str(out_dir)).inputFiles()
    )
    (attempt_dir,) = (out_dir / "only").iterdir()
    assert spark.read.parquet(str(attempt_dir)).count() == len(CLEAN_DOCS)

    (attempt_dir / "_SUCCESS").unlink()
    stale_files = set(attempt_dir.iterdir())
    rerun_df = corpus_pipeline.run(spark, input_dir, str(out_dir))
    assert rerun_df.count() == len(CLEAN_DOCS) and first_run_files.isdisjoint(
        rerun_df.inputFiles()
    )
    assert set(attempt_dir.iterdir()) == stale_files
