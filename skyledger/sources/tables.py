"""Tables stored as plain partitioned Parquet directories, readable by any Spark session without this library.

Appends use Spark's native append mode. Appended rows carry their load id, so retrying an interrupted load adds only
the missing rows. An overwrite is staged next to the table and then renamed into place, so it can be derived from the
table itself, and a failed job leaves the table unchanged. Replaced files are kept in ``_replaced``, where readers do
not see them; this module never deletes files. Each table supports one writer at a time.
"""

import re
import secrets
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    literal,
)
from skyledger.functions.times import year_month
from skyledger.operators.combine import anti_join
from skyledger.schemas import INT, STRING, schema, column_types
from skyledger.session import rebalance, scratch_path
from skyledger.sources.files import Folder

MONTH = "record_yyyymm"
DAY = "record_day"
LOAD_ID = "load_id"

# Load ids for a table's initial import and for rows written by an overwrite.
IMPORT_LOAD = "import"
REWRITE_LOAD = "rewrite"

# Compact a partition if it has at least this many files and their average size is at most this many bytes.
MANY_FILES = 50
SMALL_FILE_BYTES = 2**23

# A bulk write skips the shuffle if its files would already average at least this many rows.
BULK_FILE_ROWS = 10_000

COMPRESSION = "zstd"

# In a table partitioned by day, the sentinel day value of a partition that still holds a whole month.
_ALL_DAYS = 0

_SWAP_METADATA_KEY = "swap"

# Dates select the entire partitions that contain them; None selects the whole table.
Dates = Collection[date] | None


class MissingTableError(RuntimeError):
    """The table has not been written yet."""


def month_number(day: date) -> int:
    return day.year * 100 + day.month


def prune_month_partitions(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter ``rows`` to the month partitions containing ``dates``, if the month column is present."""
    return (
        rows.filter(rows[MONTH].isin(sorted(set(map(month_number, dates)))))
        if MONTH in rows.columns
        else rows
    )


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    Rows are sorted by ``order_by`` within each file. If ``split_on`` names a date or timestamp column, the table is
    partitioned by its month and, with ``by_day``, by day within each month. An ``appended`` table also stores each
    row's load id.
    """

    name: str
    schema: StructType
    order_by: tuple[str, ...]
    split_on: str | None = None
    by_day: bool = False
    appended: bool = False

    @property
    def partitioning(self) -> dict[str, SqlExpr]:
        """The partition column names mapped to their SQL expressions."""
        if self.split_on is None:
            return {}
        month_partition = {MONTH: year_month(self.split_on)}
        return (
            {**month_partition, DAY: f"day({self.split_on})"}
            if self.by_day
            else month_partition
        )

    @property
    def stored_schema(self) -> StructType:
        load_id_field = {LOAD_ID: STRING} if self.appended else {}
        return schema(
            **column_types(self.schema),
            **load_id_field,
            **dict.fromkeys(self.partitioning, INT),
        )

    def conform(self, rows: DataFrame, *extra_exprs: SqlExpr) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the declared schema, followed by any ``extra_exprs``."""
        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return rows.selectExpr(*casts, *extra_exprs)


class Table:
    """A warehouse table. Its ``notes`` metadata directory holds a marker for every write that was started."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.name}"
        self._root = Folder(spark, root)
        self.notes = self._root.subfolder(f"_progress/{layout.name}")

    def exists(self) -> bool:
        self._finish_swap()
        return self._root.exists(self.layout.name)

    def prepare(self) -> "Table":
        """Create an empty table if it does not exist, leaving any existing data unchanged."""
        if not self.exists():
            self._root.create(self.layout.name)
        return self

    def read(self, dates: Dates = None) -> DataFrame:
        """Read the declared columns of the whole table, or of selected partitions without listing other months."""
        return self.scan(dates).drop(LOAD_ID, *self.layout.partitioning)

    def scan(self, dates: Dates = None) -> DataFrame:
        """Like :meth:`read`, but include the load id and partition columns."""
        if not self.exists():
            raise MissingTableError(
                f"{self.path} has not been written; run its job first."
            )
        if dates is None:
            return self._load([self.layout.name])
        rows = self._load(self._months(dates))
        return (
            rows.filter(self._on_days(dates)) if self.layout.by_day and dates else rows
        )

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read the rows appended by the given loads. Parquet statistics let the scan skip other loads' files."""
        rows = self.scan()
        return self.layout.conform(rows.filter(rows[LOAD_ID].isin(list(load_ids))))

    def writes(self) -> list[str]:
        """List an appended table's ``<load id>/<token>`` markers: one per append or rewrite that changed its rows."""
        return sorted(self.notes.matching("*/*"))

    def dates_of(self, rows: DataFrame) -> list[date]:
        """Collect the distinct partition dates of ``rows``. The result is small: at most one per calendar day."""
        return [
            day
            for (day,) in rows.selectExpr(f"date({self.layout.split_on})")
            .distinct()
            .collect()
        ]

    def append(self, rows: DataFrame, load_id: str, bulk: bool = False) -> None:
        """Append ``rows``. Set ``bulk`` if the input may be large and is cheap to read twice; it can save a shuffle."""
        self.prepare()._mark(load_id)
        rows = self.layout.conform(rows, f"{literal(load_id)} AS {LOAD_ID}")
        self._writer(rows, bulk).mode("append").parquet(
            self.path, compression=COMPRESSION
        )

    def append_once(self, rows: DataFrame, load_id: str, bulk: bool = False) -> None:
        """Append a load idempotently: a retry adds only the rows not already stored under that load id."""
        if self.notes.exists(load_id):
            self.append(
                self.layout.conform(rows).exceptAll(self.prepare().read_loads(load_id)),
                load_id,
            )
        else:
            self.append(rows, load_id, bulk)

    def replace(self, rows: DataFrame, dates: Dates = None, bulk: bool = False) -> None:
        """Overwrite all or selected partitions with ``rows``, which may be derived from this table."""
        if self.layout.appended:
            self._mark(REWRITE_LOAD)
            load_id_expr = (
                LOAD_ID
                if LOAD_ID in rows.columns
                else f"{literal(REWRITE_LOAD)} AS {LOAD_ID}"
            )
            rows = self.layout.conform(rows, load_id_expr)
        else:
            rows = self.layout.conform(rows)
        paths = self._partitions(dates)
        if whole_months := [
            path for path in paths if path.endswith(f"/{DAY}={_ALL_DAYS}")
        ]:
            rows = rows.union(
                self._load(whole_months)
                .filter(f"NOT {self._on_days(dates)}")
                .select(rows.columns)
            )
        self._swap_in(self._writer(rows, bulk), paths)

    def replace_by_month(self, rows: DataFrame) -> None:
        """Overwrite a table partitioned by day, keeping each month in one partition until one of its days changes.

        A long history is then initially stored in large files, and only modified months incur small-file overhead.
        """
        self._swap_in(
            self._writer(self.layout.conform(rows), **{DAY: str(_ALL_DAYS)}),
            self._partitions(None),
        )

    def merge(self, rows: DataFrame, scope: DataFrame, dates: Dates = None) -> None:
        """Replace the existing rows matching ``scope`` with ``rows``, rewriting only the partitions for ``dates``.

        ``scope`` holds the join keys, a subset of the table's columns. Both it and ``dates`` must cover all of
        ``rows``. Existing rows in scope that have no replacement are deleted.
        """
        self.prepare()
        if dates is None or dates:
            self.replace(
                anti_join(self.read(dates), scope).unionByName(
                    self.layout.conform(rows)
                ),
                dates,
            )

    def repack(self, dates: Dates = None) -> None:
        """Compact all or selected partitions into a few files, range-partitioned by key for data skipping.

        Load ids are preserved.
        """
        if paths := self._partitions(dates):
            sort_columns = (*self.layout.partitioning, *self.layout.order_by)
            rows = (
                self._load(paths)
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
            self._swap_in(rows.write.partitionBy(*self.layout.partitioning), paths)

    def repack_small_files(self) -> None:
        """Compact the partitions that have accumulated many small files."""
        if not self.exists():
            return
        pattern = "/".join(
            [self.layout.name, *[f"{column}=*" for column in self.layout.partitioning]]
        )
        usage = {path: self._root.usage(path) for path in self._root.matching(pattern)}
        fragmented = [
            path
            for path, (count, size) in usage.items()
            if count >= max(MANY_FILES, size / SMALL_FILE_BYTES)
        ]
        if fragmented:
            self._swap_in(self._writer(self._load(fragmented)), fragmented)

    def _mark(self, load_id: str) -> None:
        if not re.fullmatch(r"\w[\w.-]*", load_id, re.ASCII):
            raise ValueError(f"A load id names a folder, so it cannot be {load_id!r}.")
        self.notes.create(f"{load_id}/{secrets.token_hex(8)}")

    def _on_days(self, dates: Collection[date]) -> SqlExpr:
        day_values = comma_separated(
            map(str, sorted({_ALL_DAYS, *(day.day for day in dates)}))
        )
        return f"({DAY} IN ({day_values}) AND date({self.layout.split_on}) IN ({comma_separated(map(literal, dates))}))"

    def _months(self, dates: Collection[date]) -> list[str]:
        month_paths = {
            f"{self.layout.name}/{MONTH}={month_number(day)}" for day in dates
        }
        return sorted(filter(self._root.exists, month_paths))

    def _partitions(self, dates: Dates) -> list[str]:
        """Return the existing partition paths for ``dates``, relative to the warehouse root."""
        if not self.exists():
            return []
        if dates is None:
            return [self.layout.name]
        if not self.layout.by_day:
            return self._months(dates)
        keys = {
            (month_number(day), day_value)
            for day in dates
            for day_value in (day.day, _ALL_DAYS)
        }
        return sorted(
            filter(
                self._root.exists,
                (f"{self.layout.name}/{MONTH}={m}/{DAY}={d}" for m, d in keys),
            )
        )

    def _load(self, paths: list[str]) -> DataFrame:
        stored_schema = self.layout.stored_schema
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in stored_schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(stored_schema).option("basePath", self.path)
        return reader.parquet(*[f"{self._root.path}/{path}" for path in paths])

    def _writer(
        self, rows: DataFrame, bulk: bool = False, **partition_overrides: SqlExpr
    ) -> DataFrameWriter:
        """Build a writer that rebalances by partition, so the file count depends on data size, not task count.

        A ``bulk`` write counts its rows first and skips the shuffle if the files would already be large enough.
        """
        partitioning = self.layout.partitioning | partition_overrides
        rows = rows.withColumns(as_column_map(**partitioning))
        if not bulk or _rows_per_file(rows, partitioning) < BULK_FILE_ROWS:
            rows = rebalance(rows, *partitioning)
        return rows.sortWithinPartitions(
            *partitioning, *self.layout.order_by
        ).write.partitionBy(*partitioning)

    def _swap_in(self, writer: DataFrameWriter, replaced: list[str]) -> None:
        name = self.layout.name
        work_dir = f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{secrets.token_hex(4)}"
        staging_dir = self._root.subfolder(f"{work_dir}/new")
        writer.parquet(f"{staging_dir.path}/{name}", compression=COMPRESSION)
        if replaced == [name] or not self._root.exists(name):
            added = [name]
        else:
            added = staging_dir.matching(
                "/".join(
                    [name, *[f"{column}=*" for column in self.layout.partitioning]]
                )
            )
            if any(map(self._root.exists, set(added).difference(replaced))):
                raise ValueError(
                    f"Some of the new rows of {self.path} lie outside the dates that they are to replace."
                )
        self.notes.write_note(
            _SWAP_METADATA_KEY, {"work": work_dir, "replaced": replaced, "added": added}
        )
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Complete any pending renames. If interrupted, the swap resumes the next time the table is used."""
        if not (swap := self.notes.read_note(_SWAP_METADATA_KEY)):
            return
        for path in swap["replaced"]:
            if not self._root.exists(backup_path := f"{swap['work']}/old/{path}"):
                self._root.move(path, backup_path)
        for path in swap["added"]:
            if self._root.exists(staged_path := f"{swap['work']}/new/{path}"):
                self._root.move(staged_path, path)
        self.notes.write_note(_SWAP_METADATA_KEY, {})


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables; ``warehouse[layout]`` returns the table with that layout."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    @property
    def notes(self) -> Folder:
        """The metadata directory where jobs record their progress."""
        return Folder(self.spark, f"{self.root}/_progress")

    def __getitem__(self, layout: TableLayout) -> Table:
        return Table(self.spark, self.root, layout)

    def publish(self, layout: TableLayout, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        table = self[layout]
        table.replace(rows)
        return table.read()


def _rows_per_file(rows: DataFrame, partition_columns: Collection[str]) -> float:
    """Return the average row count per file if ``rows`` were written without a shuffle."""
    file_groups = rows.selectExpr(
        "spark_partition_id() AS task", *partition_columns
    ).groupBy("task", *partition_columns)
    return file_groups.count().selectExpr("avg(count)").first()[0] or 0
