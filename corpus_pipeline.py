"""Clean and tokenize a document corpus for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from fleetwake.llm.decontamination import drop_contaminated
from fleetwake.llm.frames import read_corpus_table
from fleetwake.llm.line_dedup import drop_repeated_lines
from fleetwake.llm.piece_model import PieceModel
from fleetwake.llm.simhash import drop_near_duplicates
from fleetwake.llm.tokenization import encode
from fleetwake.llm.toxicity import fit_toxicity, is_held_out
from fleetwake.sources.workspace import save


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the documents and drop those classified as toxic."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(docs, train_labels).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences and recompute ``n_chars``. No documents are dropped."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Empty and null texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids`` and the token count ``n_tokens`` to each document."""
    return encode(docs, PieceModel()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = None
    for _, stage in STAGES:
        previous_output = output
        output = save(stage(spark, docs, sf_dir))
        docs = output.rows
        if previous_output:
            previous_output.discard()
    return docs
