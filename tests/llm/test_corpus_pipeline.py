import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from orderloom.sources.storage import materialize_to_parquet
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_prose, split_words
from tests.samples import create_arrow_table


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {n: generate_prose(rng, 120, "ka" if n % 2 else "sz") for n in range(40)}
    unique_text = generate_prose(rng, 50)
    texts |= {
        41: None,
        43: "",
        45: "404 ... 500",
        47: texts[1],
        49: f"{unique_text}\n{texts[3]}",
        51: texts[5] + " ka",
    }
    texts[53] = generate_prose(rng, 10_000)
    rows = [
        (n, text, "ka" if n % 2 else "sz", [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    input_df = docs_df = documents(
        spark, [*rows, rows[7], (None, generate_prose(rng, 30))]
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_to_parquet(stage(spark, docs_df, "unused"), name)
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        outputs[name] = docs_df.collect()

    doc_ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }
    assert {*texts, None} - doc_ids["language_id"] == {41, 43, 45}
    assert doc_ids["language_id"] - doc_ids["line_dedup"] == {47} and doc_ids[
        "line_dedup"
    ] - doc_ids["near_dedup"] == {51}
    changed_rows = [
        row
        for row in outputs["near_dedup"]
        if row.text != texts.get(row.doc_id, row.text)
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (49, unique_text, len(unique_text))
    ]
    assert {(row.score, row.epoch) for row in outputs["source_mixing"]} == {
        ("extra", "extra")
    }
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("near_dedup", "source_mixing")
    )
    assert abs(words_after - 1.5 * words_before) <= 3
    packed_doc_counts = Counter(
        piece.doc_id for piece in outputs["packing"] if piece.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in outputs["source_mixing"])


def test_language_filter_keeps_readable_documents_in_unlabelled_corpus(spark):
    unlabelled_df = documents(
        spark, [(1, generate_prose(random.Random(1), 20)), (2, None), (3, "404")]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, unlabelled_df, "unused"
        ).collect()
    ] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
