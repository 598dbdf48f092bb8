"""A landing directory that batch jobs write to and streaming queries read from."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.model import Columns, to_ddl
from counterfoil.sources.extract import BATCH_BYTES, build_file_stream_reader
from counterfoil.sources.folders import Folder

_DELIVERED = ".delivered"


class Inbox:
    """Named input batches (deliveries), stored as a plain Parquet table partitioned by `delivery`."""

    def __init__(self, spark: SparkSession, root: str, columns: Columns):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._columns = columns

    def deliveries(self) -> list[str]:
        """Return the sorted names of the completed deliveries."""
        return sorted(
            name[1 : -len(_DELIVERED)]
            for name in self._folder.children("")
            if name.endswith(_DELIVERED)
        )

    def deliver(self, name: str, df: DataFrame) -> None:
        """Write a delivery and its completion marker, skipping the write if the marker already exists."""
        if not self._folder.exists(f"_{name}{_DELIVERED}"):
            df.select(*self._columns).write.mode("append").parquet(
                self._folder.path(f"delivery={name}")
            )
            self._folder.create_text(f"_{name}{_DELIVERED}", "")

    def read(self) -> DataFrame:
        """Read all deliveries as a batch DataFrame."""
        paths = [self._folder.root] if self._folder.exists("") else []
        return (
            self._spark.read.schema(to_ddl(self._columns))
            .parquet(*paths)
            .select(*self._columns)
        )

    def stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Read all deliveries as a stream. If `batch_bytes` is None, all unprocessed files form one micro-batch."""
        reader = build_file_stream_reader(self._spark, self._columns).option(
            "recursiveFileLookup", True
        )
        return (
            reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
        ).parquet(self._folder.root)
