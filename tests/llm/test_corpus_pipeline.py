import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fleetwake.llm.piece_model import PieceModel
from fleetwake.llm.tokenization import decode
from fleetwake.sources.workspace import materialize
from tests.llm.corpora import make_edge_case_documents, random_text

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "doc": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(data_dir, rows, toxic_ids, benchmark_texts):
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in rows
    ]
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    tables = {
        "documents": pa.Table.from_pylist(docs, DOCUMENT),
        "labels": {
            "doc_id": ids,
            "toxic": pa.array(
                [int(doc_id in toxic_ids) for doc_id, _ in rows], "int32"
            ),
        },
        "benchmark": {
            "item_id": ids[: len(benchmark_texts)],
            "text": pa.array(benchmark_texts, pa.string()),
        },
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, rng, tmp_path):
    benchmark_text = random_text(rng, 40)
    long_text = random_text(rng, 4000)
    footer = "\nterms\nprivacy\ncontact"
    clean_docs = {n: random_text(rng, 60) for n in range(100)}
    # Synthetic toxic text for this test.
    toxic_docs = {n: f"{random_text(rng, 30)} stupid idiot" for n in range(100, 115)}
    injected_docs = {
        200: f"one two{footer}",
        201: f"three four{footer}",
        300: long_text,
        301: f"{long_text} more",
        400: f"{random_text(rng, 200)} {benchmark_text}",
    }
    rows = [
        *(clean_docs | toxic_docs | injected_docs).items(),
        *make_edge_case_documents(rng),
    ]
    data_dir = write_corpus(tmp_path, rows, toxic_docs, [benchmark_text])

    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT.names
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        removed_ids[name] = {row[0] for row in input_docs.collect()} - {
            row[0] for row in docs.collect()
        }
    assert list(removed_ids.values()) == [
        set(toxic_docs),
        set(),
        {301, 9002, 9003},
        {400},
        set(),
    ]

    output_rows = docs.withColumn(
        "decoded", decode("token_ids", PieceModel())
    ).collect()
    decoded_texts = {row.doc_id: row.decoded for row in output_rows}
    assert (
        clean_docs | {200: injected_docs[200], 201: "three four", 300: long_text}
    ).items() <= decoded_texts.items()
    assert all(row.n_chars == (row.text and len(row.text)) for row in output_rows)


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, []))
    assert result_df.columns == [*DOCUMENT.names, "token_ids", "n_tokens"]
    assert result_df.collect() == []
