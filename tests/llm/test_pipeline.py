import random

import corpus_pipeline
from dewline.bounded import create_local_dataframe
from dewline.storage import write_and_read
from tests.llm import corpus
from tests.llm.corpus import to_row_counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = write_and_read(stage(spark, docs, str(data_dir)), str(data_dir / name))
        yield docs.toArrow()


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: corpus.generate_text(rng, 12) for n in range(60)} | {
        60: corpus.generate_text(rng, 5_000)
    }
    question = corpus.generate_text(rng, 3).replace("\n", " ")
    footer = "All rights reserved in {} by us."
    # Synthetic low-quality documents.
    low_quality = {100 + n: "### ".join(corpus.words(rng, 80)) for n in range(8)} | {
        108: None,
        109: "",
    }
    texts |= {
        1: f"{texts[1]}\n{footer.format(2023)}",
        2: f"{texts[2]}\n{footer.format(2024)}",
    }
    injected = {200: texts[3], 201: texts[4].replace("\n", " ")}
    injected[202] = f"{corpus.generate_text(rng, 9)} {question}"
    all_texts = texts | low_quality | injected
    rows = [
        (n, text, None, f"s{n % 3}", len(text or "")) for n, text in all_texts.items()
    ]
    rows += [rows[5], (None, corpus.generate_text(rng, 5), "en", None, None)]
    colliding_columns = "7 as row", "8 as quality", "9 as n_words"
    docs = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", *colliding_columns
    )
    benchmark_df = create_local_dataframe(
        spark, [(1, question)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    *filtered, mixed = run_stages(spark, docs, tmp_path)
    previous_ids = to_row_counter(docs, "doc_id")
    for table, removed_ids in zip(
        filtered, [low_quality, [200], [201, 5], [202]], strict=True
    ):
        assert table.column_names == docs.columns
        assert set(to_row_counter(table, "row", "quality", "n_words")) == {(7, 8, 9)}
        assert previous_ids - to_row_counter(table, "doc_id") == {
            (doc_id,): 1 for doc_id in removed_ids
        }
        previous_ids = to_row_counter(table, "doc_id")
    final_docs = {
        n: (text, n_chars)
        for n, text, n_chars in to_row_counter(
            filtered[-1], "doc_id", "text", "n_chars"
        )
    }
    texts[2] = texts[2].rpartition("\n")[0]
    assert all(final_docs[n] == (text, len(text)) for n, text in texts.items())
    assert set(to_row_counter(mixed, "doc_id")) <= set(previous_ids) and set(
        to_row_counter(mixed, "doc_id").values()
    ) == {1, 2}


def test_handles_empty_corpus(spark, tmp_path):
    benchmark_df = create_local_dataframe(spark, [], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    results = run_stages(spark, create_local_dataframe(spark, [], SCHEMA), tmp_path)
    assert [table.num_rows for table in results] == [0] * 5


def test_pipeline_removes_low_quality_documents_and_duplicate_lines(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).filter("copy = 1").collect()
    lines = [line for row in rows for line in row.text.split("\n")]
    low_quality_ids = {
        n
        for n, quality in corpus.read_rows(small_dir, "labels", "doc_id", "quality")
        if not quality
    }
    assert len(rows) > 100 and len(lines) == len(set(lines))
    assert not low_quality_ids & {row.doc_id for row in rows}
