"""Impute missing labels from the text in other columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    unhex,
)

from tablewright.functions.columns import Names, as_names
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize

# Store log odds as fixed-point integers so that sums do not depend on aggregation order.
_SCALE = 1_000_000


@dataclass(frozen=True)
class LabelPredictor:
    """A naive Bayes classifier stored as a DataFrame, with no limit on vocabulary or label count.

    ``weights`` has one row per (word, label) pair seen in training. ``fallback`` is the most
    frequent label, used for rows with no known words; it is ``None`` if the training set is empty.
    """

    columns: tuple[str, ...]
    weights: DataFrame
    fallback: object

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Names, label: str, smoothing: float = 5.0
    ) -> LabelPredictor:
        """Train on the text in ``columns``, using the rows where ``label`` is not null.

        Each word's label counts are smoothed toward the class priors with ``smoothing`` total
        pseudo-counts. This downweights rare words, and unseen (word, label) pairs need no row.
        """
        columns = as_names(columns)
        train_df = df.where(col(label).isNotNull())
        target = col(label).alias("label")
        label_counts = train_df.groupBy(target).agg(count("*").alias("n_label"))
        n_examples, fallback = label_counts.selectExpr(
            "sum(n_label)", "min_by(label, struct(-n_label, label))"
        ).first()

        cooccurrences = train_df.select(
            target, explode(_tokenize_columns(columns)).alias("word")
        )
        cooccurrences = cooccurrences.groupBy("word", "label").agg(
            count("*").alias("n")
        )
        class_prior = col("n_label") / (n_examples or 1)
        weights = lookup(cooccurrences, label_counts, "label").select(
            "word",
            "label",
            _to_fixed_point(log(class_prior)).alias("prior"),
            _to_fixed_point(log1p(col("n") / (smoothing * class_prior))).alias(
                "weight"
            ),
        )
        return cls(columns, materialize(weights), fallback)

    def predict(self, df: DataFrame, output_column: str = "predicted") -> DataFrame:
        """Add the most likely label as ``output_column``, scoring each distinct text only once."""
        # Key by a hash to avoid shuffling the full text with every exploded word.
        text_hash = unhex(md5(to_json(struct(*self.columns))))
        distinct_texts = (
            df.select(*self.columns).distinct().withColumn("_text", text_hash)
        )
        words = distinct_texts.select(
            "_text", explode(_tokenize_columns(self.columns)).alias("word")
        )
        best_labels = (
            lookup(words, self.weights, "word", "inner")
            .groupBy("_text", "label")
            .agg((F.max("prior") + F.sum("weight")).alias("score"))
            .groupBy("_text")
            .agg(expr("min_by(label, struct(-score, label))").alias(output_column))
        )
        scored_texts = materialize(
            distinct_texts.join(best_labels, "_text").drop("_text")
        )
        predictions = lookup(df, scored_texts, self.columns, null_safe=True)
        return predictions.withColumn(
            output_column, coalesce(output_column, lit(self.fallback))
        )


def _tokenize_columns(columns: tuple[str, ...]) -> Column:
    """Extract each column's distinct lowercase words, prefixed with the column index."""

    def tokenize_column(index: int) -> Column:
        text = lower(coalesce(columns[index], lit("")))
        words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
        return transform(words, lambda word: concat(lit(f"{index}:"), word))

    return concat(*map(tokenize_column, range(len(columns))))


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * _SCALE).cast("long")
