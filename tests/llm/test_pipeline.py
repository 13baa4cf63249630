import pytest

import corpus_pipeline
from hoopworth.llm import jobs
from hoopworth.llm.documents import materialize
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    read_columns,
    write_corpus,
)

EXPECTED_SCHEMAS = {
    jobs.warc_archive: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    jobs.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.simhash_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.benchmark_decontamination: "doc_id:bigint,contaminated:boolean,n_items:int,item_id:bigint,edit_distance:int",
    jobs.exact_top_k: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    jobs.quality_classifier: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.suffix_array_dedup: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
}


@pytest.mark.parametrize(
    "job", [*EXPECTED_SCHEMAS, jobs.length_bucket_packing, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert result_df.collect() == []
    assert (
        job not in EXPECTED_SCHEMAS
        or result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    )


@pytest.mark.parametrize(
    "job",
    [job for job, schema in EXPECTED_SCHEMAS.items() if schema.startswith("doc_id")],
)
def test_returns_one_row_per_edge_case_document(spark, tmp_path, job):
    documents = [
        (None, None),
        (1, None, "en"),
        (2, "", "en"),
        *[(3, generate_text(1, 99), "en")] * 2,
        (3, "\x00"),
        (4, "x"),
    ]
    labels = [(None, 1, 1), (1, 0, 0), (2, None, None), (3, 1, 1), (3, 0, 0), (4, 1, 1)]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(None, None)]
    )
    rows = job(spark, data_dir).drop("item_id", "edit_distance").collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 2, 3, 3, 3, 4]
    assert all(None not in row[1:] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, medium_sample_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_columns(
            medium_sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    items = [text for text, in read_columns(medium_sample_dir, "benchmark", "text")]
    first, second, third, fourth = [
        text
        for doc_id, text in read_columns(
            medium_sample_dir, "documents", "doc_id", "text"
        )
        if doc_id in high_quality_ids
        and 3000 < len(text) < 5000
        and not any(item in text for item in items)
    ][:4]
    passage = " ".join(first.split()[100:180])
    rows = [
        (1, first),
        (1, first),
        (2, first.replace(" ", "### ")),
        (3, first.encode().lower().decode()),
        (4, f"{second}\n{passage}"),
        (5, f"{third} {items[0]}"),
        (None, fourth),
    ]
    input_df = df = make_corpus_df(spark, rows)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, medium_sample_dir))
        assert_input_columns_preserved(df, input_df)
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 4],
    ]
    assert dict(df.select("doc_id", "text").collect()) == {
        1: first,
        4: second.rstrip(),
        None: fourth,
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, df, medium_sample_dir).collect()
    } == {1, 4, None}


def test_pipeline_packs_most_documents_without_duplicates(spark, sample_dir):
    texts = dict(read_columns(sample_dir, "documents", "doc_id", "text"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert (
        0.6 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
        < len(set(texts.values()))
    )
