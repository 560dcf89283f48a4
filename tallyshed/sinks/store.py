"""A versioned output store that commits tables and reports atomically.

Spark writes tables as Parquet and reports as plain text to a new subfolder for each version.
A version becomes visible once its commit file exists. Nothing is overwritten or deleted, so a
failed run leaves the latest version intact, and earlier versions stay readable:

    commits/000002.json          the folders of each table and report, plus metadata (`facts`)
    v000001-5f0c2a9e/tables/product/part-*.parquet
    v000002-81d3b7c4/reports/top_updated/part-*.txt

Concurrent writers are not supported.
"""

import bisect
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, lit
from pyspark.sql.types import StructType

from tallyshed import paths
from tallyshed.workspace import run_concurrently

logger = logging.getLogger(__name__)

Frames = Mapping[str, DataFrame]

# Upserts are merged on read until this many accumulate; then the table is compacted.
MOST_UPSERTS = 16

_PART = "table_part"


class Version:
    """A snapshot of the store's tables, reports and metadata. Version 0 is the empty store."""

    def __init__(self, store: "Store", number: int, commit: Mapping):
        self.spark = store.spark
        self.root = store.root
        self.number = number
        self.tables: dict[str, dict] = commit.get("tables", {})
        self.reports: dict[str, str] = commit.get("reports", {})
        self.facts: dict[str, object] = commit.get("facts", {})

    def table(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to `partitions` if it was created with a `part`."""
        entry = self.tables[name]
        base_df = self._read(entry["schema"], entry["folders"], partitions)
        if not entry["upserts"]:
            return base_df
        key = entry["key"]
        upserts = self._read(_upsert_schema(entry), entry["upserts"], partitions)
        row_number = F.row_number().over(
            Window.partitionBy(*key).orderBy(desc("upsert_no"))
        )
        latest = upserts.withColumn("_age", row_number).filter(
            "_age = 1 AND NOT deleted"
        )
        same_key = [base_df[column].eqNullSafe(upserts[column]) for column in key]
        return base_df.join(upserts, same_key, "left_anti").unionByName(
            latest.select(*base_df.columns)
        )

    def parts_touched(self, name: str) -> Column:
        """Return an aggregate that collects the table partitions the input rows map to."""
        return collect_set(expr(self.tables[name]["part"]))

    def report_folder(self, name: str) -> str:
        """Return the folder containing a report's files."""
        return f"{self.root}/{self.reports[name]}"

    def report(self, name: str) -> DataFrame:
        """Read a report's lines into the `value` column."""
        return self.spark.read.text(self.report_folder(name))

    def _read(
        self, schema: str, folders: Sequence[str], partitions: Collection[int] | None
    ) -> DataFrame:
        input_paths = [f"{self.root}/{folder}" for folder in folders]
        if partitions is not None:
            partition_folders = {f"{_PART}={partition}" for partition in partitions}
            input_paths = [
                f"{path}/{name}"
                for path in input_paths
                for name in partition_folders.intersection(
                    paths.list_folder(self.spark, path)
                )
            ]
        if not input_paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *input_paths, recursiveFileLookup=True
        )


class Draft(Version):
    """The uncommitted next version. It can read its own writes."""

    def __init__(self, store: "Store", number: int, commit: Mapping):
        super().__init__(store, number, commit)
        self.folder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"

    def create(
        self,
        name: str,
        schema: str | StructType,
        *,
        defaults: Mapping[str, object] | None = None,
        key: Sequence[str] = (),
        part: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        `defaults` fill columns missing from appended rows, and `key` is the upsert key.
        `part` is a SQL partition expression that yields a bounded integer. If the table has a key,
        it must depend only on that key. Each partition has its own subfolders to allow pruning.
        """
        self.tables.setdefault(
            name, _make_table_entry(schema, defaults or {}, key, part)
        )

    def drop(self, *names: str) -> None:
        """Drop tables from this version, if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def truncate(self, name: str) -> None:
        """Empty a table and keep its definition."""
        self.tables[name].update(folders=[], upserts=[])

    def new_report_folder(self, name: str) -> str:
        """Register and return the output folder for a report or model with its own writer."""
        self.reports[name] = f"{self.folder}/reports/{name}"
        return self.report_folder(name)

    def write(
        self,
        *,
        replace: Frames | None = None,
        append: Frames | None = None,
        upsert: Frames | None = None,
        reports: Frames | None = None,
    ) -> None:
        """Write tables and reports concurrently.

        Args:
            replace: tables to overwrite with the given schema and rows.
            append: rows to add, matched by column name, without rewriting existing data.
            upsert: at most one row per key, which replaces any existing row. A row whose
                `deleted` column is true is a tombstone that deletes it instead.
            reports: lines of text that replace the report of that name.
        """
        operations = [
            (self._replace, replace),
            (self._append, append),
            (self._upsert, upsert),
            (self._report, reports),
        ]
        run_concurrently(
            self.spark,
            (
                partial(write_fn, *item)
                for write_fn, dfs in operations
                for item in (dfs or {}).items()
            ),
        )

    def _replace(self, name: str, df: DataFrame) -> None:
        previous = self.tables.get(name, {"defaults": {}, "key": []})
        entry = _make_table_entry(
            df.schema, previous["defaults"], previous["key"], previous.get("part")
        )
        entry["folders"].append(self._parquet(name, df))
        self.tables[name] = entry

    def _append(self, name: str, df: DataFrame) -> None:
        self.create(name, df.schema)
        entry = self.tables[name]
        conformed = _conform_to_schema(df, entry["schema"], entry["defaults"])
        entry["folders"].append(self._parquet(name, conformed))

    def _upsert(self, name: str, df: DataFrame) -> None:
        entry = self.tables[name]
        if not entry["key"]:
            raise ValueError(f"table {name} was created without a key")
        upsert_defaults = {"deleted": False, "upsert_no": len(entry["upserts"])}
        conformed = _conform_to_schema(
            df, _upsert_schema(entry), entry["defaults"] | upsert_defaults
        )
        entry["upserts"].append(self._parquet(name, conformed))
        if len(entry["upserts"]) >= MOST_UPSERTS:
            self._replace(name, self.table(name))

    def _report(self, name: str, lines: DataFrame) -> None:
        lines.write.text(self.new_report_folder(name))

    def _parquet(self, name: str, df: DataFrame) -> str:
        folder = f"{self.folder}/tables/{name}"
        if paths.exists(self.spark, f"{self.root}/{folder}"):
            folder += f"-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_expr := self.tables.get(name, {}).get("part"):
            rebalanced = df.withColumn(_PART, expr(partition_expr)).hint(
                "rebalance", _PART
            )
            writer = rebalanced.write.partitionBy(_PART)
        writer.parquet(f"{self.root}/{folder}")
        return folder


class Store:
    """The versions published under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def current(self) -> Version:
        """Return the latest version."""
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        """Return the given version. Published versions are numbered from 1."""
        return Version(self, number, self._commit(number))

    def history(self, name: str) -> DataFrame:
        """Union all snapshots of a table, with `version_no` as the first column."""
        versions = map(self.version, range(1, self._latest_number() + 1))
        snapshots = (
            version.table(name).select(
                lit(version.number).cast("long").alias("version_no"), "*"
            )
            for version in versions
            if name in version.tables
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), snapshots
        )

    @contextmanager
    def publishing(self, **facts: object) -> Iterator[Draft]:
        """Yield a draft based on the current version, and commit it if the block succeeds."""
        latest = self._latest_number()
        draft = Draft(self, latest + 1, self._commit(latest))
        draft.facts.update(facts)
        yield draft
        commit = {
            "tables": draft.tables,
            "reports": draft.reports,
            "facts": draft.facts,
        }
        temp_path = f"{self.root}/commits/.{draft.folder}"
        paths.write_text(
            self.spark, temp_path, json.dumps(commit, indent=2, ensure_ascii=False)
        )
        paths.move(self.spark, temp_path, self._commit_path(draft.number))
        logger.info("published %s/%s %s", self.root, draft.folder, draft.facts or "")

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:06d}.json"

    def _commit(self, number: int) -> dict:
        return (
            json.loads(paths.read_text(self.spark, self._commit_path(number)))
            if number
            else {}
        )

    def _latest_number(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without a full listing.
        def is_missing(number: int) -> bool:
            return not paths.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _make_table_entry(
    schema: str | StructType,
    defaults: Mapping[str, object],
    key: Sequence[str],
    part: str | None,
) -> dict:
    ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    definition = {"schema": ddl, "defaults": {**defaults}, "key": [*key], "part": part}
    return definition | {"folders": [], "upserts": []}


def _upsert_schema(entry: Mapping) -> str:
    return f"{entry['schema']}, deleted boolean, upsert_no int"


def _conform_to_schema(
    df: DataFrame, schema: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform `df` to a schema. Extra columns are dropped; missing ones require a default."""
    target = StructType.fromDDL(schema)
    missing = [name for name in target.names if name not in df.columns]
    if missing_required := [name for name in missing if name not in defaults]:
        raise ValueError(f"the rows lack the columns {', '.join(missing_required)}")
    return df.withColumns({name: lit(defaults[name]) for name in missing}).to(target)
