"""Keep the intraday cube current while result files stream in.

A Structured Streaming query reads result files from a folder as they land.
Every micro-batch builds the partial cube of its rows (with the static,
broadcast expiry calendar) and writes it under its batch id, then commits its
file list (``streaming.cube_log``). The stream's checkpoint records which
files each batch consumed, so a restart continues from saved progress; a batch
that is re-run after a failure overwrites its own folders, so nothing is
counted twice. No row is dropped for lateness: a late re-run file simply adds
to its groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pnlcube.streaming.cube_log import build_batch, commit, is_committed, read_cube_log


def start_cube_stream(
    spark: SparkSession,
    source_dir: str,
    result_schema,
    calendar_raw: DataFrame,
    cube_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming cube update; ``available_now`` processes what has landed, then stops."""
    stream = (
        spark.readStream.schema(result_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        if is_committed(session, cube_dir, str(batch_id)):
            return
        files = batch_df.select("file_path").distinct()
        commit(build_batch(session, cube_dir, batch_df, files, calendar_raw, str(batch_id)), cube_dir, str(batch_id))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_cube(spark: SparkSession, cube_dir: str) -> DataFrame:
    """The cube as the stream has built it so far."""
    return read_cube_log(spark, cube_dir)
