"""Versioned Parquet tables with atomic commits.

Every write goes to a hidden staging directory, is validated against the table's rules, and is then renamed to
the next version directory. Files are never modified or deleted, so a lost executor, a rule violation or an
interrupted job leaves the last version readable, and a job can read the table it is updating. This requires a
file system with atomic directory renames and a single writer per table.
"""

import copy
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators import quality
from ordermart.operators.quality import Rule, RuleResult
from ordermart.operators.sets import create_empty_df, union_all
from ordermart.sources.files import Location

_VERSION_FILE = "_version.json"
_PART = "_part"
# All table versions are retained, so use stronger compression than Spark's default unless the session sets a codec.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"

Origin = Mapping[str, str | int]
# Pre-commit callback that receives the staged, validated rows. If it raises, nothing is committed.
OnStaged = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TableVersion:
    """Commit metadata stored alongside a version's data files.

    Attributes:
        number: The version number, starting at 1.
        schema: The table schema in Spark's JSON format.
        kept: Partition directories from earlier versions that are still part of the table.
        origin: The inputs the rows were computed from. Lets a job skip inputs it has already processed.
        rule_counts: The number of rows written and the violation count for each rule.
    """

    number: int
    schema: dict
    kept: list[str]
    origin: Origin | None
    rule_counts: dict[str, int]

    @property
    def folder(self) -> str:
        return _version_dir_name(self.number)


def _version_dir_name(number: int) -> str:
    return f"v{number:09d}"


class StoredTable(ABC):
    """Base class for versioned tables that validate each write before committing it."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = ()):
        self.spark = spark
        self.root = Location(spark, path)
        self.name = self.root.name
        self.rules = rules
        self._held: TableVersion | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read a snapshot of the latest committed version. Later writes do not affect the result."""

    def as_of(self, number: int) -> Self:
        """Return the table pinned to a version. The returned instance sees only later writes made through it."""
        table = copy.copy(self)
        table._held = self._version(_version_dir_name(number))
        return table

    def latest(self) -> TableVersion | None:
        """Return the pinned or latest committed version, or None if there is none."""
        return self._held or next(
            map(self._version, self._version_folders()[-1:]), None
        )

    def current(self) -> TableVersion:
        """Return the pinned or latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been written to {self.root.path} yet")
        return version

    def comes_from(self, origin: Origin) -> bool:
        """Return whether the table's recorded inputs include ``origin``."""
        version = self.latest()
        return version is not None and origin.items() <= (version.origin or {}).items()

    def schema(self) -> StructType:
        return StructType.fromJson(self.current().schema)

    def rule_outcomes(self) -> list[RuleResult]:
        """Return the data quality results for the last write."""
        return quality.build_rule_results(
            self.name, self.rules, self.current().rule_counts
        )

    def data_path(self) -> str:
        """Return the table location to register in a catalog."""
        return self.root.path

    def obsolete_paths(self) -> list[str]:
        """List directories this version does not reference, for a retention job to delete while no writer is active."""
        version = self.current()
        referenced_dirs = {
            folder.split("/")[0] for folder in (version.folder, *version.kept)
        }
        return self._abandoned() + [
            f"{self.root.path}/{f}"
            for f in self._version_folders()
            if f not in referenced_dirs
        ]

    def _abandoned(self) -> list[str]:
        return [
            f"{self.root.path}/{name}"
            for name in self.root.children()
            if name.startswith("_staging-")
        ]

    def _version_folders(self) -> list[str]:
        return [
            name
            for name in self.root.children()
            if name[0] == "v" and name[1:].isdigit()
        ]

    def _version(self, folder: str) -> TableVersion:
        return TableVersion(
            **json.loads((self.root / f"{folder}/{_VERSION_FILE}").read_text())
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(
        self,
        df: DataFrame,
        origin: Origin | None,
        on_staged: OnStaged | None = None,
        retained_dirs: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Stage ``rows``, count rule violations in the same pass, and publish."""
        staging_dir = self.root / f"_staging-{uuid.uuid4().hex}"
        schema = df.drop(*partition_by).schema
        observation = Observation()
        output_df = (
            df.observe(observation, *quality.build_rule_metrics(self.rules))
            if self.rules
            else df
        )
        codec = self.spark.conf.get(_CODEC_SETTING, _CODEC)
        output_df.write.parquet(
            staging_dir.path, partitionBy=list(partition_by), compression=codec
        )

        rule_counts = observation.get if self.rules else {}
        quality.enforce_rules(
            quality.build_rule_results(self.name, self.rules, rule_counts)
        )
        if on_staged:
            on_staged(self._scan(schema, [staging_dir.name]))
        self._publish(staging_dir, schema, origin, rule_counts, retained_dirs)

    def _publish(
        self,
        staging_dir: Location,
        schema: StructType,
        origin: Origin | None,
        rule_counts: dict,
        retained_dirs: Sequence[str] = (),
    ) -> None:
        number = (
            max((int(folder[1:]) for folder in self._version_folders()), default=0) + 1
        )
        version = TableVersion(
            number, schema.jsonValue(), list(retained_dirs), origin, rule_counts
        )
        (staging_dir / _VERSION_FILE).write_text(json.dumps(asdict(version)))
        staging_dir.move_to(self.root / version.folder)
        if self._held:
            self._held = version


class Table(StoredTable):
    """A table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        version = self.current()
        return self._scan(StructType.fromJson(version.schema), [version.folder])

    def replace(self, df: DataFrame, origin: Origin | None = None) -> None:
        """Overwrite the table with ``df``, or raise ``RuleViolation`` and leave it unchanged."""
        self._write(df, origin)

    def data_path(self) -> str:
        return f"{self.root.path}/{self.current().folder}"


class AppendTable(StoredTable):
    """An append-only table made up of all of its writes. Later writes may add columns."""

    def read(self, after: int = 0) -> DataFrame:
        """Read the whole table, or only the rows appended in versions later than ``after``."""
        return self._scan(
            self.schema(),
            list(map(_version_dir_name, range(after + 1, self.current().number + 1))),
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream rows as they are appended. ``options`` are passed to Spark's file source."""
        reader = self.spark.readStream.schema(self.schema()).options(**options)
        return reader.parquet(self.root.path, recursiveFileLookup=True)

    def append(self, df: DataFrame, origin: Origin | None = None) -> None:
        """Append ``df``, which must include all existing columns. ``origin`` is merged into the recorded origin."""
        self._write(df, self._with_earlier(origin))

    def append_with_rework(
        self,
        df: DataFrame,
        flag_column: str,
        reprocess: Callable[[DataFrame], DataFrame],
        origin: Origin,
    ) -> None:
        """Append ``df`` in a single pass, deferring rows where ``flag_column`` is true for reprocessing.

        ``reprocess`` receives a materialized copy of those rows, which it may read repeatedly, and returns their
        replacements, possibly with extra columns. Both sets are committed atomically, and the copy becomes obsolete.
        """
        staging_dir, deferred_dir = (
            self.root / f"_staging-{uuid.uuid4().hex}" for _ in range(2)
        )
        unflagged_dir = staging_dir / f"{flag_column}=false"
        flagged_dir = staging_dir / f"{flag_column}=true"
        codec = self.spark.conf.get(_CODEC_SETTING, _CODEC)
        df.write.parquet(staging_dir.path, partitionBy=flag_column, compression=codec)
        if has_flagged_rows := flagged_dir.exists():
            flagged_dir.move_to(deferred_dir)
        reprocessed_df = reprocess(
            self._scan(
                df.drop(flag_column).schema,
                [deferred_dir.name] if has_flagged_rows else [],
            )
        )
        # Write a file even for an empty batch so that streaming readers see every batch.
        if has_flagged_rows or not unflagged_dir.exists():
            reprocessed_df.write.parquet(flagged_dir.path, compression=codec)

        rule_counts = {}
        if self.rules:
            rule_counts = (
                self._scan(reprocessed_df.schema, [staging_dir.name])
                .agg(*quality.build_rule_metrics(self.rules))
                .first()
                .asDict()
            )
            quality.enforce_rules(
                quality.build_rule_results(self.name, self.rules, rule_counts)
            )
        self._publish(
            staging_dir, reprocessed_df.schema, self._with_earlier(origin), rule_counts
        )

    def obsolete_paths(self) -> list[str]:
        return self._abandoned()

    def _with_earlier(self, origin: Origin | None) -> Origin:
        earlier = self.latest()
        return {**(earlier.origin if earlier else {}), **(origin or {})}


@dataclass(frozen=True)
class Partitioning:
    """A low-cardinality integer SQL expression and the ``name`` of its partition column in a catalog. Null maps to 0."""

    name: str
    expression: str

    @classmethod
    def by_month(cls, time_column: str, name: str = "_month") -> Self:
        return cls(name, f"year(`{time_column}`) * 100 + month(`{time_column}`)")

    @property
    def value(self) -> Column:
        return F.expr(f"int(coalesce({self.expression}, 0))")


class PartitionedTable(StoredTable):
    """A table with one directory per partition value, such as a month. Writes can overwrite selected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning,
        rules: Sequence[Rule] = (),
    ):
        super().__init__(spark, path, rules)
        self.partitioning = partitioning

    def partitions(self) -> dict[int, str]:
        """Map the value of each non-empty partition to its directory."""
        version = self.current()
        written_dirs = [
            f"{version.folder}/{name}"
            for name in (self.root / version.folder).children()
            if "=" in name
        ]
        return {
            int(folder.split("=")[1]): folder
            for folder in (*version.kept, *written_dirs)
        }

    def read(self, values: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``values``."""
        version = self.current()
        if values is None:
            return self._scan(self.schema(), [*version.kept, version.folder])
        return self._scan(
            self.schema(),
            [folder for value, folder in self.partitions().items() if value in values],
        )

    def values_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        }

    def rewritten_since(self, earlier: Self) -> set[int]:
        """Return the partitions added, overwritten or dropped since an earlier version."""
        return {
            value
            for value, _ in self.partitions().items() ^ earlier.partitions().items()
        }

    def replace(
        self,
        df: DataFrame,
        origin: Origin | None = None,
        on_staged: OnStaged | None = None,
        *,
        values: Collection[int] | None = None,
        staying: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``values``. Partitions left empty are dropped.

        Rebalancing produces few files per partition while still splitting large partitions across tasks. ``staying``
        holds the unchanged rows of the overwritten partitions, read directly from their files and written without a shuffle.
        """
        partitioned_df = df.withColumn(_PART, self.partitioning.value)
        retained_dirs = []
        if values is not None:
            retained_dirs = [
                folder
                for value, folder in self.partitions().items()
                if value not in values
            ]
            partitioned_df = partitioned_df.filter(F.col(_PART).isin(list(values)))
        output_df = partitioned_df.hint("rebalance", _PART)
        if staying is not None:
            output_df = union_all(
                [output_df, staying.withColumn(_PART, self.partitioning.value)]
            )
        self._write(output_df, origin, on_staged, retained_dirs, [_PART])
