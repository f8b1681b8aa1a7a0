"""The warehouse: plain Parquet tables at `<root>/<layer>/<name>`, with one writer per table."""

import logging
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tillhouse.errors import TableUnavailableError
from tillhouse.session import create_local_dataframe
from tillhouse.sources.files import Folder, WorkFolder
from tillhouse.sources.tables import LAYERS, Table

log = logging.getLogger(__name__)

COMMIT_PLAN_FILE = "_plan.json"
APPLIED_COMMITS_FILE = "_applied.json"
CLEARED_MARKER = "_cleared"
SCHEMA_FILE_PATTERN = "_schema-*.json"
SUPERSEDED_DIR = "_superseded"
MAX_CONCURRENT_RENAMES = 32


class Warehouse:
    """Reads and writes the tables under one root folder.

    Tables that can be recomputed are overwritten directly (`replace`, `replace_partitions`).
    Changes that depend on existing rows (`append`, `swap`, `rewrite`) are written once to a
    staging folder and committed by renaming the files. `recover` completes an interrupted commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create the layer folders if they do not exist."""
        for layer in layers:
            (self.root / layer).create()

    def folder(self, table: Table) -> Folder:
        """Return the table's storage location."""
        return self.root / table.layer / table.name

    def has(self, table: Table) -> bool:
        """Return whether the table exists and is fully written."""
        return self.folder(table).is_complete()

    def read(self, table: Table) -> DataFrame:
        """Read a table, raising `TableUnavailableError` if it is missing or partially written."""
        if self._unapplied_rewrites(table):
            raise TableUnavailableError(
                f"an update of {table} was cut short; run that job again"
            )
        if not self.has(table):
            raise TableUnavailableError(
                f"{table} is missing or incomplete in {self.root.path}; run the job that builds it"
            )
        folder = self.folder(table)
        reader = self.spark.read
        schema = table.schema or _read_stored_schema(folder)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.parquet(folder.path)

    def columns(self, table: Table) -> list[str]:
        """Return column names (empty for a missing table), avoiding a file listing if possible."""
        if not self.has(table):
            return []
        return _read_stored_schema(self.folder(table)).names or self.read(table).columns

    def replace(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> int:
        """Overwrite the table's schema and data, and return the number of rows written."""
        # Recover first, or a pending commit would later be applied on top of the new data.
        self.recover(table)
        folder = self.folder(table)
        row_count = write_parquet(df, folder, partition_by)
        if not table.schema:
            _update_stored_schema(folder, df.schema)
        log.info("%s: %d rows written", table, row_count)
        return row_count

    def replace_partitions(
        self, table: Table, df: DataFrame, column: str, values: Sequence[object]
    ) -> int:
        """Overwrite the partitions in `values` with `df`, leaving all other files unchanged."""
        folder = self.folder(table)
        row_count = write_parquet(df, folder, column, keep_other_partitions=True)
        for value in values:
            (folder / f"{column}={value}").mark()
        log.info("%s: %d rows written to %d partitions", table, row_count, len(values))
        return row_count

    def complete_partitions(self, table: Table) -> set[str]:
        """Return the partition values fully written by `replace_partitions`, as strings."""
        folder = self.folder(table)
        partitions = (name for name in folder.names() if "=" in name)
        return {
            name.partition("=")[2]
            for name in partitions
            if (folder / name).is_complete()
        }

    def append(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> int:
        """Append to a table, creating it if needed, and return the number of rows written."""
        self.recover(table)
        self._admit_columns(table, df)
        staging = self._staging(table) / "append"
        row_count = write_parquet(df, staging, partition_by)
        self._move_in(table, staging)
        log.info("%s: %d rows appended", table, row_count)
        return row_count

    def append_once(
        self,
        table: Table,
        df: DataFrame,
        staging: Folder,
        batch_marker: str,
        partition_by: str | None = None,
    ) -> None:
        """Append via `staging`. Retrying the latest `batch_marker` only completes that commit."""
        if not staging.has(batch_marker):
            self._admit_columns(table, df)
            write_parquet(df, staging, partition_by)
            staging.mark(batch_marker)
        self._move_in(table, staging)

    def swap(
        self,
        table: Table,
        files: Sequence[str],
        df: DataFrame,
        partition_by: str | None = None,
    ) -> None:
        """Replace the given data `files` (paths from `source_file`) with the rows of `df`.

        Other files are unchanged. Replaced files are kept under `_superseded` until they expire.
        """
        depth = 2 if partition_by else 1
        relative_paths = [unquote("/".join(file.split("/")[-depth:])) for file in files]
        self._stage_and_apply(table, df, partition_by, {"files": relative_paths})

    def rewrite(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with data derived from it. The old files are not retained."""
        self._stage_and_apply(
            table, df, partition_by, {"schema": df.schema.jsonValue()}
        )

    def leftovers(self, table: Table) -> list[str]:
        """Return the folders containing the table's superseded or uncommitted data files."""
        parents = (self.root / SUPERSEDED_DIR / str(table), self._staging(table))
        folders = (parent / name for parent in parents for name in parent.names())
        return [folder.path for folder in folders if _list_data_files(folder)]

    def recover(self, table: Table) -> None:
        """Complete any commit that was interrupted after its data was fully staged."""
        for staging in self._unapplied_rewrites(table):
            log.warning("%s: completing an interrupted update", table)
            self._apply_rewrite(table, staging)
        append_staging = self._staging(table) / "append"
        if append_staging.is_complete():
            self._move_in(table, append_staging)

    def register(self, table: Table) -> None:
        """Register the table as a temporary view in this session, e.g. `dim_date`."""
        self.read(table).createOrReplaceTempView(table.name)

    def register_in_catalog(self, table: Table) -> None:
        """Register the table in the catalog under its qualified name, e.g. `gold.dim_date`.

        It is registered as a view so that dropping it from the catalog never deletes the files.
        """
        layer = (self.root / table.layer).absolute().replace("'", r"\'")
        columns = ", ".join(
            _quote_identifier(name) for name in self.read(table).columns
        )
        path = _quote_identifier(self.folder(table).absolute())
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {table.layer} LOCATION '{layer}/_catalog'"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM parquet.{path}"
        )

    def _staging(self, table: Table) -> Folder:
        return self.root / "_staging" / str(table)

    def _admit_columns(self, table: Table, df: DataFrame) -> None:
        """Create the table if needed, and add any new columns to its stored schema."""
        folder = self.folder(table)
        if not folder.exists():
            folder.mark()
        if not table.schema and (
            folder.names(SCHEMA_FILE_PATTERN) or not _list_data_files(folder)
        ):
            _update_stored_schema(folder, df.schema)

    def _move_in(self, table: Table, staging: Folder) -> None:
        _move_files(_list_data_files(staging), staging, self.folder(table))

    def _unapplied_rewrites(self, table: Table) -> list[Folder]:
        staging = self._staging(table)
        return [
            staging / name
            for name in staging.names()
            if (staging / name).has(COMMIT_PLAN_FILE)
        ]

    def _stage_and_apply(
        self, table: Table, df: DataFrame, partition_by: str | None, plan: dict
    ) -> None:
        staging = WorkFolder(self._staging(table), "rewrite")
        write_parquet(df, staging, partition_by, gather=False)
        staging.write_note(COMMIT_PLAN_FILE, plan)
        self._apply_rewrite(table, staging)
        staging.discard()

    def _apply_rewrite(self, table: Table, staging: Folder) -> None:
        plan = staging.read_note(COMMIT_PLAN_FILE)
        folder = self.folder(table)
        if "files" in plan:
            remaining = set(plan["files"]).intersection(_list_data_files(folder))
            _move_files(
                remaining,
                folder,
                self.root / SUPERSEDED_DIR / str(table) / staging.name,
            )
        elif not staging.has(CLEARED_MARKER):
            schema = StructType.fromJson(plan["schema"])
            # Truncate: an empty partitioned write leaves no data files, so it suits any layout.
            write_parquet(
                create_local_dataframe(self.spark, [], "part int, value int"),
                folder,
                "part",
            )
            _update_stored_schema(folder, schema)
            staging.mark(CLEARED_MARKER)
        self._move_in(table, staging)
        staging.move(COMMIT_PLAN_FILE, staging, APPLIED_COMMITS_FILE)


def source_file() -> Column:
    """Return the source file path of each row from `Warehouse.read`."""
    return col("_metadata.file_path")


def source_file_filter(files: Sequence[str]) -> Column:
    """Return a predicate that prunes a scan to the given files."""
    return source_file().isin(files)


def write_parquet(
    df: DataFrame,
    folder: Folder,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
    gather: bool = True,
) -> int:
    """Overwrite `folder` with `df`, mark it complete, and return the number of rows written.

    With `gather`, a partitioned write first rebalances by the partition column, splitting large
    partitions, to avoid writing one small file per task and partition.
    """
    if partition_by and gather:
        df = df.hint("rebalance", partition_by)
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.mode("overwrite")
    mode = "dynamic" if keep_other_partitions else "static"
    writer.option("partitionOverwriteMode", mode).parquet(
        folder.path, partitionBy=partition_by
    )
    folder.mark()
    return observation.get["rows"]


def _read_stored_schema(folder: Folder) -> StructType:
    """Return the stored schema (empty if missing), which avoids reading every Parquet footer."""
    files = folder.names(SCHEMA_FILE_PATTERN)
    return StructType.fromJson(folder.read_note(files[-1])) if files else StructType()


def _update_stored_schema(folder: Folder, schema: StructType) -> None:
    stored = _read_stored_schema(folder)
    if new_fields := [field for field in schema if field.name not in stored.names]:
        merged = StructType([*stored, *new_fields])
        folder.write_note(
            SCHEMA_FILE_PATTERN.replace("*", f"{len(merged):06d}"), merged.jsonValue()
        )


def _list_data_files(folder: Folder) -> list[str]:
    """Return the relative paths of the Parquet files in a folder and its partitions."""
    names = folder.names()
    partitions = (name for name in names if "=" in name)
    nested = (
        f"{name}/{file}"
        for name in partitions
        for file in _list_data_files(folder / name)
    )
    return [*(name for name in names if name.endswith(".parquet")), *nested]


def _move_files(names: Collection[str], source: Folder, target: Folder) -> None:
    for partition in {name.rpartition("/")[0] for name in names}:
        (target / partition).create()
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda name: source.move(name, target), names))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
