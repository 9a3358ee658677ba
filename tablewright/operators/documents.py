"""Split nested documents into parent and child tables, accepting or rejecting each in full."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    struct,
)

from tablewright.operators.bags import union_all
from tablewright.operators.checks import check_foreign_key, check_unique
from tablewright.operators.joins import lookup
from tablewright.sources.json_documents import Object, parse_documents
from tablewright.sources.scratch import materialize


@dataclass(frozen=True)
class DocumentFeed:
    """Configuration for reading a table of messages, each with a unique ``id`` and a JSON ``body``.

    ``shape`` is the document schema and ``key`` is the field that identifies a document. ``items``
    is the array of child rows, whose ``item_key`` field must exist in a catalogue table.
    """

    id: str
    received_at: str
    body: str
    shape: Object
    key: str
    items: str
    item_key: str


@dataclass(frozen=True)
class DocumentLoadResult:
    """The result of loading a document feed.

    ``outcomes`` contains every message's id, parsed ``document`` and ``outcome``. ``headers`` and
    ``items`` contain the accepted documents, with a 1-based ``line_no`` on each item.
    ``rejected`` contains the remaining raw messages with their ``outcome``.
    """

    outcomes: DataFrame
    headers: DataFrame
    items: DataFrame
    rejected: DataFrame


def split_documents(
    messages: DataFrame, feed: DocumentFeed, catalogue: DataFrame
) -> DocumentLoadResult:
    """Validate messages and split the accepted ones into headers and items.

    The outcome is the first that applies: ``malformed``, ``repeated`` (a well-formed message with
    the same key was received earlier), ``unknown_<item_key>`` and otherwise ``accepted``.
    """
    parsed = parse_documents(messages, feed.body, feed.shape)
    parsed = materialize(parsed.select(feed.id, feed.received_at, "document"))
    rejections = materialize(_find_rejected_messages(parsed, feed, catalogue))
    accepted = lookup(parsed, rejections, feed.id, "anti")
    headers = accepted.select(feed.id, feed.received_at, "document.*")
    items = headers.select(feed.key, posexplode(feed.items).alias("position", "item"))
    return DocumentLoadResult(
        outcomes=lookup(parsed, rejections, feed.id).fillna({"outcome": "accepted"}),
        headers=headers.drop(feed.items),
        items=items.selectExpr(feed.key, "position + 1 AS line_no", "item.*"),
        rejected=lookup(messages, rejections, feed.id, "inner"),
    )


def _find_rejected_messages(
    parsed: DataFrame, feed: DocumentFeed, catalogue: DataFrame
) -> DataFrame:
    """Return the id and outcome of each rejected message, without shuffling full documents."""
    document = col("document")
    arrivals = parsed.where(document.isNotNull()).select(
        feed.id,
        document[feed.key].alias("key"),
        struct(feed.received_at, feed.id).alias("arrival"),
    )
    duplicate_keys = check_unique(arrivals, "key", earliest=F.min("arrival"))
    item_keys = explode(array_distinct(document[feed.items][feed.item_key]))
    rejected_by_reason = {
        "malformed": parsed.where(document.isNull()),
        "repeated": lookup(
            arrivals, duplicate_keys, "key", "semi", where=expr("arrival > earliest")
        ),
        f"unknown_{feed.item_key}": check_foreign_key(
            parsed.select(feed.id, item_keys.alias(feed.item_key)),
            catalogue,
            feed.item_key,
        ),
    }
    ranked = union_all(
        rejected.select(feed.id, lit(rank).alias("rank"))
        for rank, rejected in enumerate(rejected_by_reason.values())
    )
    return ranked.groupBy(feed.id).agg(
        get(lit(list(rejected_by_reason)), F.min("rank")).alias("outcome")
    )
