"""Reading the source tables.

`Tables` is a lazy mapping from table name to DataFrame. Opened on a folder it
reads `<folder>/<name>.parquet` (a file or a directory of part files) with the
declared schema after checking the stored schema against it; built from
DataFrames it serves them as they are, which is how tests feed small hand-made
rows through the same code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.sources.schemas import TABLE_NAMES, table_schema


# A root that names a catalog database, and the column that published tables are split by.
CATALOG = "catalog:"
PARTITION = "Partition"
# Fact tables that are published by calendar month, and the date key that decides.
MONTH_KEYS = {
    "billing_account_fact": "CodingDateKey",
    "encounter_fact": "DateKey",
    "patient_attribute_value_dim": "DateKey",
    "medication_order_fact": "OrderedDateKey",
    "procedure_fact": "ProcedureDateKey",
}


class SchemaMismatchError(ValueError):
    """A stored table's column names or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: StructType, declared: StructType | None = None) -> None:
    """Raise SchemaMismatchError unless `found` has the declared names and types in order.

    Nullability is not compared: Parquet writers differ in what they record.
    """
    declared = declared if declared is not None else table_schema(name)
    if _shape(found) != _shape(declared):
        raise SchemaMismatchError(
            f"table {name}: stored columns {_shape(found)} differ from declared {_shape(declared)}"
        )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def _data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, modification time and size of each data file of a table, partition folders included."""
    fs, hpath = _file_system(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] not in "._":
            found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return sorted(found)


def source_stamp(spark: SparkSession, root: str, name: str) -> str:
    """A digest of the files that hold a table, which changes when any of them does."""
    return hashlib.sha1(repr(_data_files(spark, table_path(root, name))).encode()).hexdigest()[:16]


# Files of each table path whose stored schema was found equal to the declared one, as they were then.
_CHECKED: dict[tuple[str, str], set] = {}


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its Parquet files, with its declared schema.

    A table stored as a folder of part files is streamed file by file as
    files arrive in it; a table stored as one file is streamed from its parent
    folder with a file-name filter, so it arrives as one batch. Progress is
    tracked by the streaming query's checkpoint, so a restarted query reads
    each file exactly once.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def stored_schemas(spark: SparkSession, files: list[tuple[str, int, int]]) -> Iterator[StructType]:
    """The schema of each of the Parquet `files`, read from their footers several at a time."""
    if files:
        with ThreadPool(min(16, len(files))) as pool:
            yield from pool.map(lambda file: spark.read.parquet(file[0]).schema, files)


def in_months(start: int | None, end: int | None) -> Column:
    """Partitions of months that can hold date keys from `start` to `end`.

    Keys that are no real day have no month and may lie between any two others, so their partition belongs to every range.
    """
    month, inside = F.col(PARTITION), F.lit(True)
    if start is not None:
        inside &= month >= start // 100
    if end is not None:
        inside &= month <= end // 100
    return month.isNull() | inside


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True,
               start: int | None = None, end: int | None = None) -> DataFrame:
    """Read one table from `root` with its declared schema.

    With `verify`, the footer schema of every part file is compared first (a
    metadata read, no data scan) and a mismatch fails the run. A file that was
    checked is checked again only when it has changed since. A folder
    may be split into partition folders; their columns are not read. A root
    `catalog:<database>` names the tables of a catalog database instead; of one that
    is split by month, only months from `start` to `end` are read.
    """
    declared = table_schema(name)
    if root.startswith(CATALOG):
        table = spark.table(f"{root.removeprefix(CATALOG)}.{name}")
        check_schema(name, table.drop(PARTITION).schema, declared)
        if name in MONTH_KEYS and (start or end) is not None:
            table = table.where(in_months(start, end))
        return table.drop(PARTITION)
    path = table_path(root, name)
    if verify:
        stamp = set(_data_files(spark, path))
        for found in stored_schemas(spark, sorted(stamp - _CHECKED.get((name, path), set()))):
            check_schema(name, found, declared)
        _CHECKED[(name, path)] = stamp
    return spark.read.schema(declared).parquet(path).select(declared.names)


class Tables(Mapping):
    """Name -> DataFrame for the twelve source tables, read lazily and once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        verify: bool = True,
    ):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._read: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str, verify: bool = True) -> Tables:
        return cls(spark, root=root, verify=verify)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        return cls(spark, frames=frames)

    def with_frame(self, name: str, df: DataFrame) -> Tables:
        """A copy in which `name` is served by `df` (for example a stream or a slice)."""
        return Tables(self.spark, self.root, {**self._frames, name: df}, self.verify)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied")
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name, self.verify)
        return self._read[name]

    def has_months(self, name: str) -> bool:
        """Whether the table is split by month, so that `within` leaves out what lies outside its range."""
        return name in MONTH_KEYS and name not in self._frames and (self.root or "").startswith(CATALOG)

    def within(self, name: str, start: int | None = None, end: int | None = None) -> DataFrame:
        """The table, for a reader that filters its date key to `start` to `end` anyway.

        Published tables then leave out the other months. The rows outside the
        range that are left are the reader's to filter.
        """
        if not self.has_months(name):
            return self[name]
        return read_table(self.spark, self.root, name, self.verify, start, end)

    def __iter__(self):
        return iter(TABLE_NAMES if self.root is not None else self._frames)

    def __len__(self) -> int:
        return len(TABLE_NAMES if self.root is not None else self._frames)
