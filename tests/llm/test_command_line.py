from dewline.llm.__main__ import main
from tests.llm import corpus


def test_cli_writes_job_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("dewline.llm.__main__.build_session", lambda master: spark)
    main(["benchmark_overlap", "--data", small_dir, "--output", f"{tmp_path}/out"])
    output_rows = corpus.to_row_counter(spark.read.parquet(f"{tmp_path}/out"), "doc_id")
    assert sorted(output_rows.elements()) == sorted(
        corpus.read_rows(small_dir, "documents", "doc_id")
    )
