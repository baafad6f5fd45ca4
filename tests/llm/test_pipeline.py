"""Test the output of each corpus pipeline stage. The only credential in this file is fake."""

from collections import defaultdict
from pathlib import Path

import pytest

import corpus_pipeline
from firmbell.llm.queries import corpus_table
from firmbell.sources.scratch import checkpoint_as_table
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    library_ids,
    library_tokenizer,
    reference_connected_components,
    reference_shingles,
    generate_text,
    unpack_token_ids,
)

TOKEN = "9c1f04be77a2d5e8306b4fd1a95c20e7b8d3f641"


def test_stages_filter_deduplicate_redact_and_pack(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    source_df = corpus_table(spark, data_dir, "documents")
    text_with_secret = f'{generate_text(50, 1)} token = "{TOKEN}"'
    extra_rows = [
        (5000, text_with_secret, None, None, len(text_with_secret)),
        (5001, None, None, None, None),
    ]
    docs_df, stage_outputs = (
        source_df.union(spark.createDataFrame(extra_rows, source_df.schema)),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_as_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs.append(
            {row.doc_id: row for row in docs_df.orderBy("doc_id").collect()}
        )
    non_toxic, deduplicated, redacted = stage_outputs

    labels = corpus_table(spark, data_dir, "labels").collect()
    retained_by_label = [
        [row.doc_id in non_toxic for row in labels if row.toxic == label]
        for label in (0, 1)
    ]
    assert sum(retained_by_label[0]) >= 0.98 * len(retained_by_label[0])
    assert sum(retained_by_label[1]) <= 0.15 * len(retained_by_label[1])

    representatives = set(
        reference_connected_components(
            [reference_shingles(row.text) for row in non_toxic.values()]
        )
    )
    assert deduplicated == {
        doc_id: row
        for i, (doc_id, row) in enumerate(non_toxic.items())
        if i in representatives
    }

    assert redacted.keys() == deduplicated.keys()
    assert redacted[5000].text.endswith('token = "[REDACTED]"')
    assert redacted[5001] == deduplicated[5001]
    assert all(
        row.n_chars == len(row.text)
        for row in redacted.values()
        if row.text is not None
    )

    ids_by_doc = defaultdict(list)
    for sequence in (
        corpus_pipeline.pack(spark, docs_df, data_dir).orderBy("start").collect()
    ):
        ids_by_doc[sequence.doc_id] += unpack_token_ids(sequence.ids)
    decoded = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == {doc_id: row.text or "" for doc_id, row in redacted.items()}


@pytest.mark.parametrize(
    ("rows", "sequences"),
    [([], 0), ([(None,) * 5, *[(1, "one", "en", "web", 3)] * 2], 2)],
)
def test_run_handles_empty_and_minimal_input(spark, data_root, output, rows, sequences):
    for table_name, table_rows in [("documents", rows), ("labels", [])]:
        schema = corpus_table(spark, str(data_root / "sf0.001"), table_name).schema
        spark.createDataFrame(table_rows, schema).write.parquet(
            f"{output}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, output).count() == sequences


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, output):
    long_text = f'{generate_text(30_000, seed=3) * 30} token = "{TOKEN}"'
    docs_df = documents(spark, rows := [*make_edge_case_rows(), (7, long_text)])
    labels = [(None, 1), (5, None), (10, 1), (10, 1), (20, 0)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{output}/labels.parquet"
    )
    deduplicated = to_multiset(rows) - to_multiset(
        [(5, generate_text(30_000, seed=1)), (25, "same"), (35, "same")]
    )
    redacted = to_multiset(
        (doc_id, text and text.replace(TOKEN, "[REDACTED]"))
        for doc_id, text in deduplicated.elements()
    )

    passthrough_values = docs_df.drop("doc_id", "text").first()
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [to_multiset(rows), deduplicated, redacted]
    ):
        docs_df = checkpoint_as_table(stage(spark, docs_df, output))
        assert to_multiset(docs_df) == to_multiset(
            (*row, *passthrough_values) for row in expected.elements()
        )
    first_sequences_df = (
        corpus_pipeline.pack(spark, docs_df, output)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    assert to_multiset(first_sequences_df) == to_multiset(
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in redacted.elements()
    )


def test_run_partitions_output_by_length_and_cleans_up_checkpoints(
    spark, data_root, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    sequences_df = corpus_pipeline.run(session, str(data_root / "sf0.001"), output)
    assert not list((tmp_path / "shared").iterdir())
    expected_partitions = {f"length={row.length}" for row in sequences_df.collect()}
    assert len(expected_partitions) > 5 and expected_partitions == {
        path.name for path in Path(output).glob("length=*")
    }
