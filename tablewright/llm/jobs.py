"""Predefined jobs over a corpus directory of documents, labels, benchmark texts and embeddings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from tablewright.llm.clustering import cluster_vectors
from tablewright.llm.corpus import (
    WHITESPACE_PATTERN,
    constant_array,
    sample_rows,
    row_hash,
)
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.llm.importance import fit_importance_model, resample
from tablewright.llm.mixing import (
    DomainClassifier,
    fit_mixture,
    train_domain_classifier,
)
from tablewright.llm.neighbours import build_index, nearest_neighbours
from tablewright.llm.packing import pack_documents
from tablewright.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tablewright.llm.simhash import find_near_duplicates
from tablewright.llm.substring_dedup import remove_repeated_passages
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tablewright.operators.joins import lookup
from tablewright.sources.parquet import table_path
from tablewright.sources.scratch import held

TOXICITY_THRESHOLD = 0.3
MIN_REPEATED_WORDS = 13
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
DOMAIN_EXAMPLES = 8000

# Target token fractions: high-quality text by language, plus some low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.17, "fr": 0.17, "es": 0.10, "low_quality": 0.08}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human labels for some documents: ``doc_id`` and 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document embeddings: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def is_held_out() -> Column:
    """Return whether a row is in the 25% of ids held out for toxicity evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_labels(spark, data_dir).where(~is_held_out())
    return train_toxicity_model(read_documents(spark, data_dir), labels)


def domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train the classifier for ``DOMAIN_WEIGHTS`` on a sample of ``DOMAIN_EXAMPLES`` labels."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).select("doc_id", "quality").dropna()
    sampled = broadcast(sample_rows(labels, DOMAIN_EXAMPLES))
    domain = expr(
        "CASE quality WHEN 0 THEN 'low_quality' WHEN 1 THEN lang END AS domain"
    )
    domains = (
        docs.select("doc_id", "lang").join(sampled, "doc_id").select("doc_id", domain)
    )
    with held(domains.distinct(), spark) as domain_labels:
        return train_domain_classifier(
            docs, domain_labels, max_examples=DOMAIN_EXAMPLES
        )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences, returning chunks with token ``ids`` and a checksum."""
    chunks = pack_documents(
        docs, end_id=END_OF_DOCUMENT_ID, sequence_length=SEQUENCE_TOKENS
    )
    metadata_columns = ["doc_tokens", "sequence_id", "offset", "source"]
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *metadata_columns, "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that give the target mixture at the same corpus size."""
    docs = read_documents(spark, data_dir)
    return fit_mixture(docs, domain_classifier(spark, data_dir), DOMAIN_WEIGHTS).rates


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir), MIN_REPEATED_WORDS
    )
    irregular_whitespace = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"
    normalised_text = trim(regexp_replace("text", irregular_whitespace, " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace.

    The longest copy is kept because it preserves the most formatting.
    """
    groups = find_exact_duplicates(read_documents(spark, data_dir), prefer_longest=True)
    return groups.drop("row_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. Base-rule findings are also counted and
    hashed, so two scans can be compared even if rules were added in between. Each row reports only
    on its own text, even if its id is null or duplicated.
    """
    docs = read_documents(spark, data_dir)
    kinds = [rule.kind for rule in BASE_RULES + FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]
    finding = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("rule"),
        concat_ws(":", "kind", "start", "end").alias("span"),
    )

    def format_spans(findings_column: str) -> Column:
        return concat_ws(",", sort_array(findings_column)["span"])

    per_document = (
        find_secrets(docs)
        .groupBy("doc_id", "row_hash")
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in base_kinds),
            collect_list(when(col("kind").isin(base_kinds), finding)).alias("base"),
            collect_list(finding).alias("findings"),
        )
    )
    doc_keys = docs.select("doc_id", row_hash())
    return lookup(doc_keys, per_document, doc_keys.columns, null_safe=True).select(
        "doc_id",
        *(zeroifnull(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25% of the documents with at least 20 words, weighted by benchmark similarity."""
    docs = read_documents(spark, data_dir)
    model = fit_importance_model(
        docs, spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    sampled = resample(docs, model, fraction=0.25, min_words=20, seed=7)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, adding inertias and a centroid digest.

    An inertia that overflows a 64-bit integer is null.
    """
    clustering = cluster_vectors(
        read_embeddings(spark, data_dir), 8, 64, n_rounds=10, seed=3
    )
    per_cluster = clustering.assignments.groupBy("cluster")
    distance_sums = dict(
        per_cluster.agg(F.sum(col("distance").cast("decimal(20,0)"))).collect()
    )
    inertias = [
        int(distance_sums.get(cluster, 0))
        for cluster in range(len(clustering.centroids))
    ]
    *inertias, total = (
        value if value < 2**63 else None for value in [*inertias, sum(inertias)]
    )
    centroid_strings = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids
    )
    digests = [
        hashlib.sha256(centroid.encode()).hexdigest() for centroid in centroid_strings
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": get(constant_array(inertias, "long"), "cluster"),
            "inertia": lit(total).cast("long"),
            "centroid_sha256": get(constant_array(digests, "string"), "cluster"),
        }
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours by cosine similarity for every fiftieth id."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        build_index(embeddings, k=5), embeddings.where("vec_id % 50 = 0")
    )
