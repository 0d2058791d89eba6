"""Reading the stored tables and dictionaries.

Every table lives in a folder as ``<name>.parquet``.  Dictionaries are loaded
once per :class:`TableSet` and embedded in plans as literals.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.dictionaries import Lexicon, Regions, Topics, load_lexicon, load_regions, load_topics

POST_LOG_SCHEMA = (
    "post_id BIGINT, ts TIMESTAMP, text STRING, lang STRING, user_location STRING, received_at TIMESTAMP"
)
FEED_JSON_SCHEMA = "seq BIGINT, received_at TIMESTAMP, value STRING"
RELAY_LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, value STRING"
SNAPSHOTS_SCHEMA = "batch_id BIGINT, published_at TIMESTAMP, variant STRING, payload STRING"

SCHEMAS = {
    "post_log": POST_LOG_SCHEMA,
    "feed_json": FEED_JSON_SCHEMA,
    "relay_lines": RELAY_LINES_SCHEMA,
    "snapshots": SNAPSHOTS_SCHEMA,
}


DICTIONARY_TABLES = ("topic_list", "topic_terms", "region_names", "region_aliases", "gate_fragments", "lexicon")

_DICTIONARY_CACHE: dict[tuple, tuple] = {}


def _status(spark: SparkSession, path: str):
    """Status of a file or folder, through the Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)


def modification_time(spark: SparkSession, path: str) -> int:
    """Last modification time of a file or folder, through the Hadoop file system."""
    return int(_status(spark, path).getModificationTime())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; growing tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


#: Session setting: how many partitions a growing table is dealt into after reading.
INPUT_PARTITIONS = "spark.tidings.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt into as many partitions as the session asks for; left as it is by default.

    The setting helps with a table stored as one small file, whose text work
    would otherwise run in a single task.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that make one stored table a file stream source.

    A table stored as a folder of files streams that folder; a table stored as
    a single file streams its parent folder restricted to that file name.
    """
    path = table_path(tables_dir, name)
    if _status(spark, path).isDirectory():
        return path, None
    return tables_dir.rstrip("/"), f"{name}.parquet"


class TableSet:
    """The tables of one data set folder, with dictionaries loaded on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._loaded: tuple[Topics, Regions, Lexicon] | None = None

    def read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, name)
        return spread(df) if name in SCHEMAS else df

    @property
    def post_log(self) -> DataFrame:
        return self.read("post_log")

    @property
    def feed_json(self) -> DataFrame:
        return self.read("feed_json")

    @property
    def relay_lines(self) -> DataFrame:
        return self.read("relay_lines")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("snapshots")

    def _dictionaries(self) -> tuple[Topics, Regions, Lexicon]:
        """Topics, regions and lexicon, read concurrently on first use (each is a few small jobs).

        Loaded dictionaries are shared by every TableSet of the same session and
        folder while the dictionary files stay unchanged.
        """
        if self._loaded is None:
            key = (self.spark.sparkContext.applicationId, self.tables_dir.rstrip("/"),
                   tuple(modification_time(self.spark, table_path(self.tables_dir, n)) for n in DICTIONARY_TABLES))
            cached = _DICTIONARY_CACHE.get(key)
            if cached is not None:
                self._loaded = cached
                return cached
            with ThreadPoolExecutor(max_workers=3) as pool:
                topics = pool.submit(load_topics, self.spark, self.read("topic_list"), self.read("topic_terms"))
                regions = pool.submit(load_regions, self.spark, self.read("region_names"),
                                      self.read("region_aliases"), self.read("gate_fragments"))
                lexicon = pool.submit(load_lexicon, self.spark, self.read("lexicon"))
                self._loaded = (topics.result(), regions.result(), lexicon.result())
            _DICTIONARY_CACHE[key] = self._loaded
        return self._loaded

    @property
    def topics(self) -> Topics:
        return self._dictionaries()[0]

    @property
    def regions(self) -> Regions:
        return self._dictionaries()[1]

    @property
    def lexicon(self) -> Lexicon:
        return self._dictionaries()[2]
