"""Micro-batch processing without data loss or duplicates on restart.

After a failure, Spark retries the unfinished batch with the same rows and batch ID. Jobs therefore
only need idempotent writes: appends keyed by the batch token, upserts, and state writes that leave
the previous batch's state intact.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardcast.sources import raw_files
from wardcast.sources.folders import Folder
from wardcast.sources.scratch import Scratch
from wardcast.sources.tables import Table
from wardcast.streaming.ordering import StreamOrdering


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, or a single step of one.

    ``token`` is an idempotency key: stable across retries and unique across batches and checkpoints.
    ``scratch`` holds intermediate results and is deleted when the batch ends.
    """

    rows: DataFrame
    number: int
    token: str
    scratch: Scratch
    state_folder: str

    def previous_state(self, ddl: str) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        return self._state(self.number - 1, ddl).read()

    def save_state(self, state_df: DataFrame, ddl: str) -> DataFrame:
        """Save state for the next batch and read it back. Stateful jobs must call this in every batch."""
        table = self._state(self.number, ddl)
        table.overwrite(state_df)
        return table.read()

    def _state(self, batch_id: int, ddl: str) -> Table:
        return Table(
            self.rows.sparkSession,
            f"{self.state_folder}/{'odd' if batch_id % 2 else 'even'}",
            ddl,
        ).create()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    order: StreamOrdering | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, or for each step that ``order`` splits it into.

    Raw file streams require an ``order``, whose column is populated with generated IDs.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise
    it processes the data that has arrived since its last run and terminates.
    """
    checkpoint_dir = Folder(stream_df.sparkSession, checkpoint)
    # Batch IDs reset with a new checkpoint, so a writer ID is needed to identify writes uniquely.
    if not (checkpoint_dir / "writer").exists():
        checkpoint_dir.write_text("writer", uuid.uuid4().hex)
    writer_id = checkpoint_dir.read_text("writer")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession, "batch") as scratch:
            if "source" in batch_df.columns:
                batch_df = raw_files.assign_row_ids(
                    batch_df, order.column, f"{checkpoint_dir.path}/files", scratch
                )
            for step, step_df in enumerate(
                order.steps(batch_df, batch_id, checkpoint_dir / "marks", scratch)
                if order
                else [batch_df]
            ):
                with Scratch(batch_df.sparkSession, "step") as step_scratch:
                    process_batch(
                        MicroBatch(
                            step_df,
                            batch_id,
                            f"{writer_id}-{batch_id}-{step}",
                            step_scratch,
                            f"{checkpoint_dir.path}/state",
                        )
                    )

    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_dir.path}/query")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
