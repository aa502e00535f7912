"""Apply each micro-batch to a warehouse exactly once.

Most jobs must handle rows that arrive weeks late, so a watermark cannot bound the state store. They keep
their state in warehouse tables instead, and each batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.relational.partitions import collect_partitions
from zonecast.scratch import materialize
from zonecast.sources.tables import Table
from zonecast.sources.warehouse import Run, Warehouse


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Run, DataFrame], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in its own warehouse run.

    `every` is the trigger interval. If it is None, the query processes all available data and stops.
    Spark may replay the last batch after a restart; it is skipped if its run was already committed.
    """

    def process_once(batch: DataFrame, batch_id: int) -> None:
        def process_and_record_progress(run: Run) -> None:
            process_batch(run, batch)
            run.note(f"{job_name}/n_batches", batch_id + 1)

        if warehouse.snapshot().noted(f"{job_name}/n_batches") <= batch_id:
            warehouse.run_until_committed(job_name, process_and_record_progress)

    writer = stream.writeStream.foreachBatch(process_once).option(
        "checkpointLocation", warehouse.checkpoint_path(job_name)
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    ).start()


def append_unseen_rows(run: Run, table: Table, rows: DataFrame) -> DataFrame:
    """Append and return the rows whose `seq` is not yet in `table`. `rows` must already be distinct.

    The table is partitioned by event date, which duplicates share, so only the batch's date partitions are read.
    """
    if run.has(table):
        rows = materialize(rows)
        rows = rows.join(
            run.read(table, collect_partitions(rows, table.partition_by)),
            "seq",
            "left_anti",
        )
    return run.record(table, rows)
