"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the previous stage's output and the corpus directory, which holds the labelled
data for model training. Every stage except the last preserves the input schema.

Null texts are treated as empty strings, so they pass the toxicity filter and are deduplicated to
a single document. Duplicate rows collapse to one, and rows with a null id are evaluated by their
text. Extra columns pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tablewright.llm import jobs
from tablewright.llm.corpus import filter_by_decisions
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.llm.mixing import fit_mixture
from tablewright.llm.simhash import find_near_duplicates
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize, delete_materialized

# Fraction of the deduplicated tokens to train on. Downsampling makes it possible to reach the
# target mixture without repeating documents.
TOKEN_BUDGET = 0.75


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    score = jobs.toxicity_model(spark, sf_dir).score(spark, "text")
    return docs.where(score < jobs.TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest (first on ties)."""
    return filter_by_decisions(
        docs, find_exact_duplicates(docs, prefer_longest=True), col("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each SimHash near-duplicate group."""
    groups = materialize(
        find_near_duplicates(docs).select("doc_id", "row_hash", "group")
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row_hash")
    first_per_group = groups.groupBy("group").agg(F.min(sort_key).alias("first"))
    deduplicated = filter_by_decisions(
        docs, lookup(groups, first_per_group, "group"), sort_key == col("first")
    )
    delete_materialized(groups)
    return deduplicated


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each domain's share of tokens matches its target weight."""
    classifier = jobs.domain_classifier(spark, sf_dir)
    mixture = fit_mixture(
        docs, classifier, jobs.DOMAIN_WEIGHTS, budget=TOKEN_BUDGET, max_rate=1
    )
    return mixture.sample


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token ids into sequences, mixing sources proportionally."""
    return jobs.pack_for_training(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
