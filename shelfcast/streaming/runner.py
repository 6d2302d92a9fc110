"""Read feed files as streams and process them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import temporary_stages
from shelfcast.sources.inputs import CSV_OPTIONS, TABLE_COLUMNS, RetailData
from shelfcast.sources.intake import FILES_PER_BATCH, Intake
from shelfcast.sources.tables import SavedTable, Workspace


class StreamJob:
    """A streaming job with a dedicated directory for its checkpoint and tables."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None,
        files_per_batch: int | None,
        interval: str | None,
    ):
        self.spark = spark
        self.data = RetailData(spark, input_dir)
        self.workspace = Workspace(spark, output_dir and f"{output_dir}/streams/{name}")
        self.intake = Intake(self.data, self.workspace)
        self._options = {"maxFilesPerTrigger": files_per_batch or FILES_PER_BATCH}
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def feed(self, table: str) -> DataFrame:
        """Stream an input table with its declared schema, picking up new files in its directory."""
        location = self.data.locate(table)
        parent_dir, _, basename = location.path.rpartition("/")
        # The file source requires a directory or glob, so wrap a single file name in braces.
        path = location.path if location.is_folder() else f"{parent_dir}/{{{basename}}}"
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[table].items()
        )
        reader = self.spark.readStream.schema(schema).options(**self._options)
        return (
            reader.csv(path, **CSV_OPTIONS)
            if basename.endswith(".csv")
            else reader.parquet(path)
        )

    def arriving_files(self, landing_dir: str) -> DataFrame:
        """Stream the `path` of each file that arrives in `landing_dir`."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = self.spark.readStream.schema(schema).options(**self._options)
        return reader.load(landing_dir, "binaryFile").select("path")

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        output_table: SavedTable,
    ) -> DataFrame:
        """Call `process_batch` with each micro-batch and its change ID, then read `output_table`."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(self.spark):
                process_batch(batch_df, f"batch {batch_id}")

        query = (
            stream.writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", f"{self.workspace.root.path}/checkpoint")
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if output_table.head() is None:
            process_batch(self.spark.createDataFrame([], stream.schema), "no files yet")
        return output_table.read()
