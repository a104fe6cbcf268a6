"""Versioned Parquet tables with atomic commits.

An in-place overwrite leaves a partial table behind if the job fails. Instead, every write goes to
a new directory, and a versioned manifest lists the directories that make up each table. A commit
creates the next manifest, so changes to multiple tables are atomic. Data is never deleted.
A warehouse supports one writer at a time. A concurrent writer fails on commit if renames are
atomic and never overwrite, as on HDFS; object stores don't provide that guarantee.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfcast.session import new_shared_folder
from shelfcast.sources import files
from shelfcast.sources.tables import SCHEMAS, create_local_df, table_path

log = logging.getLogger(__name__)


class Tables:
    """A snapshot of one warehouse version, plus any uncommitted writes.

    `listing` is the manifest, with each table's schema and parts. A part records a directory, the
    weeks it contains (None if unknown), and the weeks superseded by later parts. A table that is
    partitioned by a small integer column other than the week names that column as its `key`.
    """

    def __init__(self, spark: SparkSession, root: str, listing: dict, version: int):
        self.spark = spark
        self.root = root
        self.listing = listing
        self.version = version

    def __contains__(self, table: str) -> bool:
        return table in self.listing

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"The warehouse at {self.root} has no table {table}.")
        return self._read(table, self._parts(table))

    def of_weeks(self, table: str, weeks: Iterable[int]) -> DataFrame:
        """Read the given weeks, pruning directories that are known not to contain them."""
        weeks = set(weeks)
        parts = [
            part
            for part in self._parts(table)
            if weeks.intersection(part["weeks"] or weeks).difference(part["replaced"])
        ]
        return self._read(table, parts).filter(self._key(table).isin(weeks))

    def create(self, table: str, schema: str, key: str = "week_idx") -> None:
        """Create an empty table if it doesn't exist."""
        if table not in self:
            self._set(table, StructType.fromDDL(schema), [])
            self.listing[table]["key"] = key

    def adopt(self, table: str, path: str, schema: str) -> None:
        """Register existing Parquet data as a table. The files are never copied or modified."""
        part = {
            "path": files.qualify_path(self.spark, path),
            "weeks": None,
            "replaced": [],
        }
        self._set(table, StructType.fromDDL(schema), [part])

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._set(table, df.schema, [self._write(table, df)])

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._set(table, df.schema, [*self._parts(table), self._write(table, df)])

    def replace_weeks(self, table: str, df: DataFrame, weeks: Iterable[int]) -> None:
        """Overwrite the partitions in `weeks` with `df`, without rewriting other partitions."""
        weeks = set(weeks)
        retained_parts = []
        for part in self._parts(table):
            overwritten = (
                weeks if part["weeks"] is None else weeks.intersection(part["weeks"])
            )
            replaced = sorted(overwritten.union(part["replaced"]))
            if replaced != part["weeks"]:
                retained_parts.append(part | {"replaced": replaced})
        self._set(
            table, df.schema, [*retained_parts, self._write(table, df, sorted(weeks))]
        )

    def _read(self, table: str, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self.listing[table]["schema"])
        paths_by_replaced_weeks = defaultdict(list)
        for part in parts:
            paths_by_replaced_weeks[tuple(part["replaced"])].append(part["path"])
        scans = []
        for replaced, paths in paths_by_replaced_weeks.items():
            scan = self.spark.read.schema(schema).parquet(*paths)
            scans.append(
                scan.filter(~self._key(table).isin(*replaced)) if replaced else scan
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_local_df(self.spark, [], schema)
        )

    def _key(self, table: str) -> Column:
        return col(self.listing[table].get("key", "week_idx"))

    def _write(self, table: str, df: DataFrame, weeks: list[int] | None = None) -> dict:
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return {"path": path, "weeks": weeks, "replaced": []}

    def _parts(self, table: str) -> list[dict]:
        return self.listing[table]["parts"] if table in self else []

    def _set(self, table: str, schema: StructType, parts: list[dict]) -> None:
        entry = self.listing.get(table, {})
        self.listing[table] = entry | {"schema": schema.jsonValue(), "parts": parts}


class Warehouse:
    """A directory of versioned tables on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        root = new_shared_folder(spark, "warehouse")
        log.info("Tables are written to %s.", root)
        return cls(spark, root)

    def published(self) -> Tables:
        """Return a snapshot of the latest version, isolated from later commits."""
        return self._open(self._latest_version())

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.published()[table]

    @contextmanager
    def transaction(self) -> Iterator[Tables]:
        """Commit all writes in the block on exit, or none of them if it raises."""
        tables = self.published()
        original_listing = dict(tables.listing)
        yield tables
        if tables.listing != original_listing:
            self.publish(tables)

    def publish(self, tables: Tables) -> None:
        """Commit `tables` as the next version. It can then be modified and committed again."""
        files.write_text_atomically(
            self.spark, self._listing(tables.version + 1), json.dumps(tables.listing)
        )
        tables.version += 1

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the stored data."""
        with self.transaction() as tables:
            tables.replace(table, df)
        return tables[table]

    def adopt(self, data_dir: str, *table_names: str) -> "Warehouse":
        """Register the named input tables in `data_dir` without copying them."""
        with self.transaction() as tables:
            for name in table_names:
                tables.adopt(name, table_path(data_dir, name), SCHEMAS[name])
        return self

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and aborted writes, for a retention job to expire.

        The result includes uncommitted writes of running jobs, so call this only when none run.
        """
        listing = self.published().listing
        referenced_paths = {
            part["path"] for entry in listing.values() for part in entry["parts"]
        }
        all_paths = (
            f"{self.root}/{table}/{name}"
            for table in files.list_names(self.spark, self.root)
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if re.fullmatch("[0-9a-f]{32}", name)
        )
        return sorted(set(all_paths) - referenced_paths)

    def _listing(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def _latest_version(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        stems = (name.removesuffix(".json") for name in names)
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _open(self, version: int) -> Tables:
        listing = (
            json.loads(files.read_text(self.spark, self._listing(version)))
            if version
            else {}
        )
        return Tables(self.spark, self.root, listing, version)
