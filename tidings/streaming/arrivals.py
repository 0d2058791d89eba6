"""A stream source that deals a stored table into micro-batches by arrival time.

The file source takes whole files in the order in which they were written.
This one takes rows by ``received_at``: each micro-batch holds those of one
interval, and intervals without rows are passed over.  The offset is the end of
the last interval read, so a batch can be read again and a restarted query goes
on where it stopped.

It reads an arrival log: the table as :func:`write_arrival_log` lays it out,
sorted by arrival, with the arrival also as a number.  The statistics of that
number tell which row groups an interval needs, so every row is read about once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Microseconds since the epoch at which a row of an arrival log came in.
ARRIVED = "arrived_us"
#: Before every arrival; the arrival of rows that have none.
BEGINNING = -(1 << 62)
DAY_SECONDS = 86_400
#: Size of a row group in an arrival log.  One task reads one row group, so small ones spread an interval over the cluster.
ROW_GROUP_BYTES = 2 << 20


@dataclass
class RowGroup(InputPartition):
    """Rows of one row group that arrived in [start, end), in microseconds since the epoch."""

    file: str
    number: int
    start: int
    end: int


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class ArrivalReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, path: str, interval: int):
        self.schema, self.path, self.interval = schema, path, interval
        self.position = BEGINNING
        self.known: dict[str, list[tuple[int, int]]] = {}

    def initialOffset(self) -> dict:
        return {"before": BEGINNING}

    def latestOffset(self) -> dict:
        """The end of the next interval with rows; the same offset again when none is left."""
        arrival = self._next_arrival(self.position)
        return {"before": self.position if arrival is None else (arrival // self.interval + 1) * self.interval}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # A restarted query first asks for the empty range at its last offset.
        self.position = end["before"]
        return [RowGroup(file, number, start["before"], end["before"]) for file, number, low, high in self._row_groups()
                if low < end["before"] and high >= start["before"]] if start != end else []

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        source, root = _file_system(partition.file)
        names = self.schema.fieldNames()
        with source.open_input_file(root) as stored:
            table = pq.ParquetFile(stored).read_row_group(partition.number, columns=[*names, ARRIVED])
        own = pc.and_(pc.greater_equal(table[ARRIVED], partition.start), pc.less(table[ARRIVED], partition.end))
        yield from table.select(names).filter(own).cast(to_arrow_schema(self.schema)).to_batches(max_chunksize=10_000)

    def _row_groups(self) -> Iterator[tuple[str, int, int, int]]:
        """File, number and first and last arrival of every row group; files that came since are found too."""
        source, root = _file_system(self.path)
        info = source.get_file_info(root)
        files = [info] if info.is_file else source.get_file_info(fs.FileSelector(root, recursive=True))
        prefix = self.path[: len(self.path) - len(root)] if "://" in self.path else ""
        for file in sorted((f.path for f in files if f.is_file and not f.base_name.startswith(("_", "."))), key=str):
            if file not in self.known:
                with source.open_input_file(file) as stored:
                    self.known[file] = _arrival_bounds(pq.ParquetFile(stored).metadata)
            for number, (low, high) in enumerate(self.known[file]):
                yield prefix + file, number, low, high

    def _next_arrival(self, position: int) -> int | None:
        """The earliest arrival at or after ``position``."""
        earliest = None
        for file, number, low, high in sorted(self._row_groups(), key=lambda group: group[2]):
            if high < position or (earliest is not None and low >= earliest):
                continue
            if low < position:
                source, root = _file_system(file)
                with source.open_input_file(root) as stored:
                    arrived = pq.ParquetFile(stored).read_row_group(number, columns=[ARRIVED])[ARRIVED]
                low = pc.min(arrived.filter(pc.greater_equal(arrived, position))).as_py()
            earliest = low if earliest is None else min(low, earliest)
        return earliest


def _arrival_bounds(metadata: pq.FileMetaData) -> list[tuple[int, int]]:
    column = metadata.schema.to_arrow_schema().get_field_index(ARRIVED)
    seen = [metadata.row_group(number).column(column).statistics for number in range(metadata.num_row_groups)]
    return [(s.min, s.max) for s in seen]


class ArrivalSource(DataSource):
    """``format("arrivals")`` with the options ``path`` and ``seconds`` (the length of an interval)."""

    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def streamReader(self, schema: StructType) -> ArrivalReader:
        return ArrivalReader(schema, self.options["path"], int(self.options["seconds"]) * 1_000_000)


def write_arrival_log(rows: DataFrame, path: str) -> None:
    """Store ``rows`` by ``received_at``; rows without one count as the first to arrive."""
    arrived = F.coalesce(F.unix_micros("received_at"), F.lit(BEGINNING))
    (rows.withColumn(ARRIVED, arrived).repartitionByRange(ARRIVED).sortWithinPartitions(ARRIVED)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))


def arrival_stream(spark: SparkSession, path: str, schema: str, seconds: int = DAY_SECONDS) -> DataFrame:
    """Stream an arrival log, one interval of ``seconds`` (aligned to the epoch) in each micro-batch.

    The log has to be complete up to its latest row: rows that are added later
    with an earlier arrival are not read.
    """
    spark.dataSource.register(ArrivalSource)
    return spark.readStream.format("arrivals").schema(schema).option("path", path).option("seconds", str(seconds)).load()
