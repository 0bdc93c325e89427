import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwake.llm.label_model import LabelModel
from fleetwake.llm.queries import toxicity_scores
from fleetwake.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    collect_row_counts,
)

# These slurs and all toxic texts in this file are synthetic test data.
SLURS = ["grözzle", "grözzlik", "vrunk"]


def make_toxic_text(rng, words):
    return " ".join(
        f"{random_text(rng, 15)} {word.upper()}," for word in rng.choices(words, k=3)
    )


def labels(spark, rows):
    return make_dataframe(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall_on_sample(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).toArrow().to_pandas()
    assert (
        len(scores)
        == pq.read_metadata(f"{large_sample_dir}/documents.parquet").num_rows
    )
    assert scores.held_out.equals(scores.doc_id.map(is_held_out))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    true_labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(true_labels)
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, rng, tmp_path
):
    ids = range(200)
    texts = [
        make_toxic_text(rng, SLURS) if n % 7 == 0 else random_text(rng, 40) for n in ids
    ]
    results = []
    for flip_labels in (False, True):
        data_dir = tmp_path / str(flip_labels)
        data_dir.mkdir()
        toxic = [int((n % 7 == 0) != (flip_labels and is_held_out(n))) for n in ids]
        docs = pa.table({"doc_id": ids, "text": texts, "lang": toxic, "toxic": toxic})
        pq.write_table(docs, data_dir / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": ids, "toxic": toxic}), data_dir / "labels.parquet"
        )
        results.append(
            [
                row.score
                for row in sorted(toxicity_scores(spark, str(data_dir)).collect())
            ]
        )
    assert results[0] == pytest.approx(results[1], abs=1e-6)
    assert [score >= 0.5 for score in results[0]] == [n % 7 == 0 for n in ids]


def test_trains_on_weak_supervision_alone_without_valid_labels(
    spark, rng, large_scale_paths
):
    toxic_rows = [
        (n, make_toxic_text(rng, ["idiot", "moron", "stupid", "worthless"]))
        for n in range(40)
    ]
    toxic_rows.append((40, random_text(rng, 100_000) + " “Idiot”, you stupid moron"))
    clean_rows = [
        *((n, random_text(rng, 40)) for n in range(100, 400)),
        *make_edge_case_documents(rng),
    ]
    docs = documents(spark, toxic_rows + clean_rows)
    model = fit_toxicity(
        docs, labels(spark, [(None, 1), (100, None), (101, 0), (101, 1)])
    )
    assert collect_row_counts(model.drop_toxic(docs)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def fit_labelled(spark, toxic_texts, clean_texts):
    rows = list(enumerate(toxic_texts + clean_texts))
    label_rows = [(n, int(n < len(toxic_texts))) for n, _ in rows]
    return fit_toxicity(documents(spark, rows), labels(spark, label_rows))


def test_duplicate_long_toxic_texts_do_not_affect_model(spark, rng):
    long_texts = [
        " ".join(f"w{n}x{k}" for k in range(2600)) + " stupid idiot" for n in range(2)
    ]
    toxic_texts = [make_toxic_text(rng, SLURS) for _ in range(30)] + long_texts
    clean_texts = [random_text(rng, 40) for _ in range(600)]
    baseline_model, model_with_duplicates = (
        fit_labelled(spark, toxic_texts + long_texts * n, clean_texts) for n in (0, 200)
    )
    assert set(SLURS) <= set(model_with_duplicates.panel.terms)
    assert model_with_duplicates.panel == baseline_model.panel
    assert model_with_duplicates.weights == pytest.approx(
        baseline_model.weights, abs=1e-4
    )
    unseen_docs = documents(
        spark, [(1, make_toxic_text(rng, SLURS)), (2, random_text(rng, 40))]
    )
    assert [
        row.doc_id for row in model_with_duplicates.drop_toxic(unseen_docs).collect()
    ] == [2]


def test_all_predictive_terms_are_features_and_contribute_to_score(spark, rng):
    words = [f"w{n:04}" for n in range(6000)]
    toxic_texts = [" ".join([*words, random_text(rng, 5)]) for _ in range(8)]
    model = fit_labelled(spark, toxic_texts, [random_text(rng, 40) for _ in range(100)])
    assert set(words) <= set(model.panel.terms)
    score = model.score(documents(spark, [(1, words[-1])])).first().score
    assert model.weights[words[-1]] > 0
    assert np.log(score / (1 - score)) == pytest.approx(
        model.intercept + model.weights[words[-1]]
    )


def test_handles_empty_input(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert 0 < model.score(documents(spark, [(1, None)])).first().score < 0.5


def test_label_model_estimates_accuracies_and_correlations():
    rng = np.random.default_rng(5)
    true_labels = rng.random(100_000) < 0.2
    true_positive_rates = [0.8, 0.7, 0.6, 0.7, 0.5, 0.1]
    false_positive_rates = [0.02, 0.05, 0.05, 0.1, 0.2, 0.1]
    vote_probabilities = np.where(
        true_labels[:, None], true_positive_rates, false_positive_rates
    )
    votes = rng.random(vote_probabilities.shape) < vote_probabilities
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.06
    )
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    baseline_posterior, correlated_posterior = model.posterior(
        np.array([[1, 0, 0, 0, 1, 0, 0], [1, 0, 0, 0, 1, 0, 1]])
    )
    assert correlated_posterior == pytest.approx(baseline_posterior, abs=0.1)
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.95
