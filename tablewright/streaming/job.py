"""Run a streaming query that commits each micro-batch as exactly one version of a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.sources.scratch import held
from tablewright.sources.versions import DraftVersion, Version, VersionStore

# State never expires, so keep it off the executor heap, where Spark stores it by default.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A ``stream`` and the function that applies each of its micro-batches to a draft version.

    The checkpoint is kept inside the store, so a job resumes where the last run against that store
    stopped. A batch that Spark replays after a failure is recognised by its batch id and is not
    committed again. Set ``stateful`` if the stream aggregates or deduplicates.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, DraftVersion], None]
    stateful: bool = False

    def catch_up(self, store: VersionStore) -> Version:
        """Process all available data, stop, and return the latest version."""
        self._start(store, availableNow=True).awaitTermination()
        if not store.version().number:
            draft = store.begin("nothing-arrived")
            self.apply(store.spark.createDataFrame([], self.stream.schema), draft)
            draft.publish()
        return store.version()

    def keep_running(
        self, store: VersionStore, every: str = "1 minute"
    ) -> StreamingQuery:
        """Start a query that runs until stopped, with ``every`` as its trigger interval."""
        return self._start(store, processingTime=every)

    def _start(self, store: VersionStore, **trigger: object) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating a stateful batch commits its state, so materialise it exactly once, even
            # on replay. This also moves the rows out of the streaming session, where adaptive
            # query execution is disabled and skewed partitions would not be split.
            with (
                held(batch_df, store.spark) if self.stateful else nullcontext(batch_df)
            ) as df:
                if draft := store.begin(f"batch-{batch_id}"):
                    self.apply(df, draft)
                    draft.publish()

        writer = (
            self.stream.writeStream.foreachBatch(commit_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{store.root}/_stream")
            .trigger(**trigger)
        )
        with _use_default_settings(
            self.stream.sparkSession, _ROCKSDB_STATE_STORE_SETTINGS
        ):
            return writer.start()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
