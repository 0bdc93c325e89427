import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetwake.llm.piece_model import DEFAULT_MODEL_NAME, PieceModel
from fleetwake.llm.queries import document_tokens
from fleetwake.llm.tokenization import decode, encode
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    collect_row_counts,
)
from tests.support.session import get_physical_plan


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_NAME


@pytest.fixture(scope="module")
def model():
    return PieceModel()


def reference_token_ids(path, rows):
    processor = SentencePieceProcessor(model_file=str(path))
    return Counter(
        (doc_id, tuple(processor.encode(text or ""))) for doc_id, text in rows
    )


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_dir, model_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result = document_tokens(spark, sample_dir)
    actual = result.collect()
    expected = reference_token_ids(model_path, zip(docs["doc_id"], docs["text"]))
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in actual) == expected
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in actual)
    assert get_physical_plan(result).count("ReusedExchange") == 2


def test_edge_case_texts_match_sentencepiece_and_round_trip(
    spark, rng, model, model_path
):
    texts = [
        *(char * n for char in "a -=0水" for n in (2, 3, 5, 15, 16, 17, 31, 47)),
        *("".join(rng.choices("ab e\n", k=40)) for _ in range(100)),
        "x" * 100_000,
        random_text(rng, 300_000),
        "<s> <unk> </s> <0x0A> internationalization 𝔘 １２ ﬁ",
        Path(os.__file__).read_text(encoding="utf-8"),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    encoded = encode(documents(spark, rows), model)
    assert encoded.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "token_ids"]
    actual = encoded.select(
        "doc_id", "token_ids", "text", decode("token_ids", model)
    ).collect()
    assert Counter((row[0], tuple(row[1])) for row in actual) == reference_token_ids(
        model_path, rows
    )
    assert all(decoded == (text or "") for _, _, text, decoded in actual)


def test_literal_whitespace_marker_round_trips(spark, model):
    rows = [(1, "a▁b ▁ ▁▁"), (2, "▁" * 500)]
    encoded = encode(documents(spark, rows), model)
    assert collect_row_counts(
        encoded.select("doc_id", decode("token_ids", model))
    ) == Counter(rows)


def test_unigram_model_selects_most_likely_segmentation(
    spark, rng, model_path, tmp_path
):
    # Reuse the vocabulary with synthetic log probabilities that are exact in float32.
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randint(2**13, 2**16) / 2**12
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    rows = [(n, f" {random_text(rng, 10)}  𝔘\n") for n in range(100)]
    encoded = encode(documents(spark, rows), PieceModel(str(path)))
    assert collect_row_counts(encoded, "doc_id", "token_ids") == reference_token_ids(
        path, rows
    )


def test_decodes_edge_case_token_ids(spark, model):
    rows = [(None,), ([],), ([1, 2],), ([0],), ([model.first_byte_id + 0xFF, None],)]
    token_ids_df = make_dataframe(spark, rows, ids=pa.list_(pa.int32()))
    decoded = token_ids_df.select(decode("ids", model)).collect()
    assert [row[0] for row in decoded] == ["", "", "", "�", "�"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_yields_no_tokens(spark, model, rows):
    encoded = encode(documents(spark, rows), model)
    assert collect_row_counts(encoded, "doc_id", "token_ids") == Counter(
        (doc_id, ()) for doc_id, _ in rows
    )
