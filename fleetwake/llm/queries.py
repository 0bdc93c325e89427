"""Queries that run each corpus operator with default settings on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, lower, lpad, sha2, size

from fleetwake.llm.decontamination import find_contamination
from fleetwake.llm.embedding_dedup import cluster_embeddings
from fleetwake.llm.frames import read_corpus_table
from fleetwake.llm.html_extraction import extract_main_text
from fleetwake.llm.line_dedup import drop_repeated_lines
from fleetwake.llm.piece_model import PieceModel
from fleetwake.llm.simhash import cluster_by_simhash
from fleetwake.llm.suffix_dedup import remove_repeated_passages
from fleetwake.llm.tokenization import decode, encode
from fleetwake.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out
from fleetwake.llm.warc import list_captures, read_warc, write_warc
from fleetwake.sources.workspace import resolve_work_dir


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return per-document counts and a remaining-text hash."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and check that the ids decode back to its text."""
    model = PieceModel(model_path)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, model).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (decode("token_ids", model) == coalesce("text", lit(""))).alias("round_trips"),
    )


def near_copy_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity 0.98 and flag those to keep."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or 200 characters from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_lines(
        docs.select("doc_id", "text"), count_as="n_lines_removed"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as a WARC archive, then read it back and list its captures."""
    output = resolve_work_dir(spark, output)
    write_warc(read_corpus_table(spark, data_dir, "pages"), output)
    return list_captures(read_warc(spark, output))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = fit_toxicity(docs, train_labels).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that overlap with each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
