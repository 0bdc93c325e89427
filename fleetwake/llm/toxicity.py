"""A toxicity classifier trained with weak supervision (Ratner et al., 2016).

1. Build the labeling functions (LFs): fixed English lexicons and patterns, plus lexicons mined
   from any available labels to cover other languages.
2. Apply the LFs to every document. A generative label model learns their accuracies and
   correlations from the vote patterns, and assigns each document a posterior label.
3. Train a logistic regression on the posterior labels of the whole corpus. Its features include
   both the votes and the individual terms, so it can generalize beyond the LFs.

Scores depend only on the text.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    explode,
    from_json,
    greatest,
    isnotnull,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetwake.llm.frames import let, limit_arrow_batches
from fleetwake.llm.kernels.terms import (
    DENSITY_THRESHOLD,
    STEM_MARKER,
    count_by_label,
    extract_term_features,
)
from fleetwake.llm.label_model import LabelModel
from fleetwake.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    Lexicon,
    Pattern,
    LabelingFunction,
)
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.sources.workspace import save

THRESHOLD = 0.5
# Limits the number of distinct vote patterns, which the label model holds in memory.
MAX_LABELING_FUNCTIONS = 20

_MIN_PRECISION = 0.5
_HIGH_PRECISION = 0.9
# Minimum log-likelihood ratio of a mined term against the base rate.
_MIN_STRENGTH = 6.0
_TOP_TERMS_PER_TEXT = 3
_MAX_ITERATIONS = 30
_TERM_FEATURES_SCHEMA = (
    "n_words long, hits array<struct<term: string, number: int, count: long>>, "
    "matched array<boolean>"
)


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Labeling functions and the vocabulary of terms to match in each text."""

    voters: tuple[LabelingFunction, ...]
    terms: tuple[str, ...]

    def evidence(self, text_col: str) -> Column:
        """Extract term and pattern matches from a text column, with hits in vocabulary order."""
        terms, patterns = self.terms, self._patterns
        extract_udf = arrow_udf(
            lambda texts: extract_term_features(texts, terms, patterns),
            _TERM_FEATURES_SCHEMA,
        )
        return extract_udf(_sanitize_text(text_col))

    def votes(self, evidence: Column) -> Column:
        """Return a boolean array indicating which labeling functions fire."""
        return array(*(self._fires(lf, evidence) for lf in self.voters))

    @property
    def feature_names(self) -> list[str]:
        """Feature names in index order: labeling functions first, then terms."""
        return [*(f"vote:{lf.name}" for lf in self.voters), *self.terms]

    def features(self, evidence: Column) -> Column:
        """Return the feature names of the labeling functions that fire and the matched terms."""
        lf_names = lit(self.feature_names[: len(self.voters)])
        fired_names = zip_with(
            self.votes(evidence), lf_names, lambda vote, name: when(vote, name)
        )
        return concat(array_compact(fired_names), evidence["hits"]["term"])

    @property
    def _patterns(self) -> list[str]:
        return [lf.expression for lf in self.voters if isinstance(lf, Pattern)]

    def _fires(self, lf: LabelingFunction, evidence: Column) -> Column:
        if isinstance(lf, Pattern):
            return evidence["matched"][self._patterns.index(lf.expression)]
        lf_terms = split(lit(" ".join(lf.terms)), " ")
        lf_hits = F.filter(
            evidence["hits"], lambda hit: array_contains(lf_terms, hit["term"])
        )
        n_hits = aggregate(
            lf_hits["count"], lit(0).cast("long"), lambda acc, n: acc + n
        )
        return n_hits >= greatest(lit(lf.min_hits), evidence["n_words"] * lf.min_share)


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, their fitted label model, and the linear classifier trained from it."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the toxicity of each row's full ``text`` from 0 to 1.

        Null text is scored as an empty string.
        """
        return docs.withColumn("score", self._score())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        # Map lookups in Spark are linear scans, so look up the weights by array index.
        ordered_weights = [self.weights[name] for name in self.panel.feature_names]
        weights = from_json(lit(json.dumps(ordered_weights)), "array<double>")

        def compute_margin(evidence: Column) -> Column:
            lf_indices = transform(
                self.panel.votes(evidence), lambda vote, i: when(vote, i)
            )
            term_indices = transform(
                evidence["hits"]["number"], lambda i: i + len(self.panel.voters)
            )
            feature_indices = concat(array_compact(lf_indices), term_indices)
            return aggregate(
                feature_indices, lit(self.intercept), lambda acc, i: acc + weights[i]
            )

        return 1 / (1 + exp(-let(self.panel.evidence("text"), compute_margin)))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held-out test split. False for a null id."""
    return (crc32(col(id_col).cast("string")) % 5).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_lfs: Sequence[LabelingFunction] = SEED_LABELING_FUNCTIONS,
) -> ToxicityModel:
    """Train on all documents, using any available ``(doc_id, toxic)`` labels.

    Label rows containing a null and ids with conflicting labels are ignored. Documents are
    deduplicated by text and label, so duplicates do not affect the model. Every term associated
    with the toxic label becomes a feature. With no documents, all labeling functions are weighted
    equally.
    """
    limit_arrow_batches(docs.sparkSession)
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("toxic").alias("low"), F.max("toxic").alias("high")
    )
    doc_labels = doc_labels.filter("low = high").select(
        "doc_id", col("low").cast("boolean").alias("toxic")
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id", "left"
    )

    precisions = _mine_terms(texts.filter(isnotnull("toxic")))
    seed_terms = (
        term for lf in seed_lfs if isinstance(lf, Lexicon) for term in lf.terms
    )
    lf_set = LabelingFunctionSet(
        tuple(seed_lfs), tuple(dict.fromkeys([*precisions, *seed_terms]))
    )
    doc_evidence = texts.select(
        _text_hash(), "toxic", lf_set.evidence("text").alias("evidence")
    )
    doc_evidence = save(doc_evidence.distinct().drop("hash"))
    lf_set = LabelingFunctionSet(
        (*seed_lfs, *_build_mined_lexicons(doc_evidence.rows, precisions)), lf_set.terms
    )
    if len(lf_set.voters) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"{len(lf_set.voters)} voters with the mined ones, over {MAX_LABELING_FUNCTIONS}"
        )

    evidence = col("evidence")
    feature_groups = doc_evidence.rows.groupBy(
        "toxic",
        lf_set.votes(evidence).alias("votes"),
        lf_set.features(evidence).alias("names"),
    )
    feature_groups = save(feature_groups.count())
    label_model, posteriors = _fit_label_model(feature_groups.rows, lf_set)
    vectorizer = CountVectorizerModel.from_vocabulary(
        lf_set.feature_names, "names", "features"
    )
    examples = _build_training_examples(
        feature_groups.rows.join(broadcast(posteriors), "votes"), lf_set
    )
    examples = save(vectorizer.transform(examples).drop("names"))
    # This L2 penalty is equivalent to a standard normal prior on each weight at any corpus size.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (doc_evidence.n_rows + 2),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    classifier = regression.fit(examples.rows)
    for table in (doc_evidence, feature_groups, examples):
        table.discard()
    weights = dict(
        zip(lf_set.feature_names, classifier.coefficients.toArray().tolist())
    )
    return ToxicityModel(lf_set, label_model, weights, classifier.intercept)


def _sanitize_text(text_col: str) -> Column:
    return coalesce(make_valid_utf8(text_col), lit(""))


def _text_hash() -> Column:
    return xxhash64(_sanitize_text("text")).alias("hash")


def _mine_terms(labeled_docs: DataFrame) -> dict[str, float]:
    """Return the precision of each term associated with the toxic label, strongest first."""
    deduplicated = labeled_docs.select(_text_hash(), "toxic").distinct()
    base_rate = deduplicated.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    texts = labeled_docs.select(
        _sanitize_text("text").alias("text"), "toxic"
    ).distinct()
    counts = texts.mapInArrow(count_by_label, "term string, n_texts long, n_toxic long")
    # Smooth with one pseudo-count at the base rate to avoid overconfidence in rare terms.
    n_texts = F.sum("n_texts")
    n_toxic = F.sum("n_toxic")
    precision = (n_toxic + base_rate) / (n_texts + 1)
    strength = n_toxic * log(precision / base_rate)
    strength += (n_texts - n_toxic) * log((1 - precision) / (1 - base_rate))
    term_stats = counts.groupBy("term").agg(
        precision.alias("precision"), strength.alias("strength")
    )
    predictive_terms = term_stats.filter(
        (col("precision") > max(_MIN_PRECISION, base_rate))
        & (col("strength") >= _MIN_STRENGTH)
    )
    ranked = sorted(
        predictive_terms.collect(), key=lambda row: (-row.strength, row.term)
    )
    return {row.term: row.precision for row in ranked}


def _build_mined_lexicons(
    doc_evidence: DataFrame, precisions: dict[str, float]
) -> list[Lexicon]:
    """Build lexicons from the mined terms, ranging from lenient to strict.

    A rare word can appear predictive because a few toxic texts share it by chance. To exclude such
    spurious terms, keep only *leading* terms: those among the strongest in at least two distinct
    toxic texts.
    """
    matched_terms = col("evidence.hits.term")
    matched_stems = F.filter(matched_terms, lambda term: term.endswith(STEM_MARKER))
    term_groups = (array_except(matched_terms, matched_stems), matched_stems)
    top_terms = concat(
        *(F.slice(group, 1, _TOP_TERMS_PER_TEXT) for group in term_groups)
    )
    term_counts = (
        doc_evidence.filter("toxic")
        .select(explode(top_terms).alias("term"))
        .groupBy("term")
        .count()
    )
    leading_terms = sorted(
        precisions.keys()
        & {row.term for row in term_counts.filter("count > 1").collect()}
    )
    words = tuple(term for term in leading_terms if not term.endswith(STEM_MARKER))
    stems = tuple(term for term in leading_terms if term.endswith(STEM_MARKER))
    high_precision_words = tuple(
        term for term in words if precisions[term] >= _HIGH_PRECISION
    )
    return [
        Lexicon("sure_word", high_precision_words),
        Lexicon("leading_words", words, min_hits=2),
        Lexicon("many_leading_words", words, min_hits=4),
        Lexicon("dense_words", words, min_share=DENSITY_THRESHOLD),
        Lexicon("dense_stems", stems, min_hits=2, min_share=DENSITY_THRESHOLD),
        Lexicon("very_dense_stems", stems, min_hits=4, min_share=4 * DENSITY_THRESHOLD),
    ]


def _fit_label_model(
    feature_groups: DataFrame, lf_set: LabelingFunctionSet
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and the ``posterior`` of each observed ``votes`` pattern."""
    vote_patterns = (
        feature_groups.groupBy("votes", "toxic")
        .agg(F.sum("count").alias("n"))
        .collect()
    )
    vote_patterns.sort(key=lambda row: (row.votes, str(row.toxic)))
    votes = np.array([row.votes for row in vote_patterns], bool).reshape(
        -1, len(lf_set.voters)
    )
    lexicon_votes = votes[:, [isinstance(lf, Lexicon) for lf in lf_set.voters]]
    model = LabelModel.fit(
        votes,
        counts=np.array([row.n for row in vote_patterns], float),
        labels=np.array([row.toxic for row in vote_patterns], float),
        # A single lexicon vote may be a false positive, but two that agree rarely are.
        guess=1 - 0.5 ** np.square(lexicon_votes.sum(axis=1)),
    )
    distinct_votes = np.unique(votes, axis=0)
    posteriors = {
        "votes": pa.array(distinct_votes.tolist(), pa.list_(pa.bool_())),
        "posterior": model.posterior(distinct_votes),
    }
    return model, feature_groups.sparkSession.createDataFrame(pa.table(posteriors))


def _build_training_examples(
    feature_groups: DataFrame, lf_set: LabelingFunctionSet
) -> DataFrame:
    """Expand each feature group into a toxic and a non-toxic example, weighted by its posterior.

    Two synthetic examples ensure both classes are present: one where no labeling function fires
    and one where all of them do.
    """
    toxic_prob = coalesce(col("toxic").cast("double"), "posterior")
    weights = array((1 - toxic_prob) * col("count"), toxic_prob * col("count"))
    examples = feature_groups.select(
        "names", posexplode(weights).alias("label", "weight")
    )
    lf_names = lf_set.feature_names[: len(lf_set.voters)]
    synthetic = pa.table(
        {"names": [[], lf_names], "label": [0, 1], "weight": [1.0, 1.0]}
    )
    return examples.unionByName(
        feature_groups.sparkSession.createDataFrame(synthetic)
    ).hint("rebalance")
