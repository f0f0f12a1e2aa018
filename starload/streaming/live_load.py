"""A warehouse load that keeps running while messages land.

The load is the one of ``warehouse_load``, run as a query that waits for more. It
is stopped between batches: the running one is finished and committed, and one
that would begin after the request is refused, which leaves its messages for
the next start from the same checkpoint.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession

from starload.schemas import DIMENSIONS, USER, StarTable
from starload.sources.landed import stream_topic
from starload.streaming.warehouse_load import Warehouse, checkpoint_epoch, finish_archived, load_batch


class LoadStopping(Exception):
    """A batch came after the load was asked to stop."""


class LiveLoad:
    """One running load of a landed topic into a warehouse.

    ``topic_path`` is a folder that exists, with or without messages. New files
    there are picked up every ``interval``. ``source`` may be any other stream
    with Kafka's columns.
    """

    def __init__(self, spark: SparkSession, topic_path: str | None, warehouse: Warehouse, checkpoint: str,
                 interval: str = "1 second", max_files_per_trigger: int | None = None,
                 tables: tuple[StarTable, ...] = DIMENSIONS + (USER,), source: DataFrame | None = None):
        self._warehouse, self._tables = warehouse, tables
        self._epoch = checkpoint_epoch(spark, warehouse, checkpoint)
        finish_archived(spark, warehouse, tables)
        self._stopping, self._refused, self._last = threading.Event(), False, -1
        self._batch = threading.Lock()
        if source is None:
            source = stream_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
        self._query = (source.writeStream.foreachBatch(self._load).option("checkpointLocation", checkpoint)
                       .trigger(processingTime=interval).start())

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        with self._batch:
            if self._stopping.is_set():
                self._refused = True
                raise LoadStopping(f"batch {batch_id} is left for the next start")
            load_batch(batch, batch_id, self._warehouse, self._epoch, self._tables)
            self._last = batch_id

    @property
    def running(self) -> bool:
        return self._query.isActive

    def catch_up(self) -> None:
        """Wait until all messages that have landed are loaded."""
        self._query.processAllAvailable()

    def stop(self) -> None:
        """Stop after the running batch. A failure of the load is raised here."""
        self._stopping.set()
        with self._batch:
            pass
        while self._query.isActive and self._last > self._committed():
            time.sleep(0.1)
        self._query.stop()
        failure = self._query.exception()
        if failure is not None and not self._refused:
            raise failure

    def _committed(self) -> int:
        progress = self._query.lastProgress
        return -1 if progress is None else progress["batchId"]

    def __enter__(self) -> LiveLoad:
        return self

    def __exit__(self, *_) -> None:
        self.stop()
