"""Queries that run each operator, with production parameters, over a full table from a folder of Parquet tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.llm import personal_data, secrets
from funnelbook.llm.byte_pairs import BytePairTokenizer
from funnelbook.llm.clustering import cluster_embeddings
from funnelbook.llm.corpus import doc_id, read_table, store
from funnelbook.llm.decontamination import find_leaks
from funnelbook.llm.mixing import plan_mix
from funnelbook.llm.near_duplicates import find_near_duplicates
from funnelbook.llm.repeats import remove_repeats
from funnelbook.llm.similar_vectors import find_similar_vectors
from funnelbook.llm.spans import redactions, span_summary
from funnelbook.llm.token_counts import count_tokens, edit_by_rule
from funnelbook.llm.token_files import read_token_files, write_token_files
from funnelbook.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from funnelbook.llm.whitening import whiten_embeddings

SENSITIVE_DATA_DETECTORS = (*secrets.SECRET_DETECTORS, *personal_data.PII_DETECTORS)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
EMBEDDING_DIMENSIONS = 64
REPORTED_COMPONENTS = 4


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the secrets in each document: match counts per pattern, a digest of those spans, and all spans."""
    findings = secrets.find_secrets(read_table(spark, folder, "documents"))
    return findings.select("doc_id", *span_summary(secrets.PATTERN_KINDS))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the near-duplicate cluster and link count of each embedding."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages and return each document's byte and span counts and a digest of the remaining text."""
    counts = ["n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans")]
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", *counts, F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the PII in each document: match counts per pattern, a digest of those spans, and all spans."""
    findings = personal_data.sanitise(read_table(spark, folder, "documents"))
    return findings.select("doc_id", *span_summary(personal_data.PATTERN_KINDS))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return find_near_duplicates(read_table(spark, folder, "documents"), similarity=0.85)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count before and after redacting secrets and PII."""
    counts = store(count_tokens(read_table(spark, folder, "documents")))
    return edit_by_rule(
        counts, partial(redactions, detectors=SENSITIVE_DATA_DETECTORS)
    ).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_redacted",
        "n_edits",
        "n_chars_encoded",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return F.coalesce(F.crc32(doc_id().cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the folder's labels, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity score and predicted label of each document."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        doc_id(),
        is_held_out().alias("held_out"),
        toxicity_model(docs, folder).score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the training mix."""
    return plan_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, [MIX_BUDGET]
    ).drop("budget")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items that have leaked into each document."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and token id checksum."""
    return read_token_files(
        spark, write_token_files(read_table(spark, folder, "documents")), with_ids=False
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, a digest of its token ids, and a digest of the decoded bytes."""
    encoded = BytePairTokenizer(spark).encode(
        read_table(spark, folder, "documents"), decode_again=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster and distance to its centroid, with the inertia and a digest of the centroid."""
    members, clusters = cluster_embeddings(
        read_table(spark, folder, "embeddings"), EMBEDDING_DIMENSIONS
    )
    cluster_stats = clusters.select(
        "cluster",
        *(
            F.col(name).try_cast("long").alias(name)
            for name in ("cluster_inertia", "inertia")
        ),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    # The stats have only one row per centroid, so they are small enough to broadcast.
    return members.join(F.broadcast(cluster_stats), "cluster").select(
        *members.columns, *cluster_stats.columns[1:]
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leading whitened components of each embedding, one per row, with the fit statistics."""
    rows, whitener, identity_error = whiten_embeddings(
        read_table(spark, folder, "embeddings"), REPORTED_COMPONENTS
    )
    return rows.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.centre.weight).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.lit(whitener.explained).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error).alias("identity_error"),
    )
