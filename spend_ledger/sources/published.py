"""Versioned output tables with atomic commits.

Spark's `overwrite` mode deletes before it writes, so a cluster failure mid-write would lose the table.
Instead, each write goes to a new folder and is committed by a small version file that references it::

    <root>/data/load=<id>/[<partition>=<value>/]part-*
    <root>/versions/<number>.json

Orphan files from an interrupted write are not referenced by any version, so they are never read.
Nothing is ever deleted, which also keeps every earlier version readable.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from spend_ledger.errors import ConcurrentPublishError, ConfigurationError
from spend_ledger.sources import files
from spend_ledger.sources.validation import (
    ValidationChecks,
    build_violation_count_aggs,
    raise_for_violations,
)
from spend_ledger.sources.workspace import create_empty_df


@dataclass(frozen=True)
class Version:
    """Manifest of one published table version. Version 0 means nothing has been published yet.

    It contains everything needed to read the table. `notes` holds job-defined progress metadata,
    committed atomically with the data.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    notes: dict = field(default_factory=dict)
    file_format: str = "parquet"
    partition_by: str | None = None


@dataclass
class PublishedTable:
    """A versioned table stored under `root`. `read` does not require any of the optional attributes.

    Attributes:
        schema: The declared schema. Defaults to the schema the table was written with.
        partition_by: The partition column.
        refuse: Validation checks that every published row must pass. Violations are counted during the write.
        file_format: The output file format.
    """

    spark: SparkSession
    root: str
    schema: StructType | None = None
    partition_by: str | None = None
    refuse: ValidationChecks = field(default_factory=dict)
    file_format: str = "parquet"
    _known: Version = field(default_factory=Version, init=False, repr=False)

    def current(self) -> Version:
        """Return the latest version."""
        number = self._known.number
        if number == 0:
            latest_file = files.find_last_glob_match(
                self.spark, f"{self.root}/versions/*.json"
            )
            number = int(latest_file.removesuffix(".json")) if latest_file else 0
        else:
            # Probe forward from the cached version: a stream creates too many to list on every micro-batch.
            while files.exists(self.spark, self._version_path(number + 1)):
                number += 1
        if number != self._known.number:
            self._known = self.version(number)
        return self._known

    def version(self, number: int) -> Version:
        """Load the version with the given number."""
        return Version(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def paths(self, version: Version | None = None) -> list[str]:
        """Return a version's data paths, for readers that do not use this class."""
        return [
            f"{self.root}/data/{folder}"
            for folder in (version or self.current()).folders
        ]

    def superseded_paths(self, keep: int) -> list[str]:
        """Return paths referenced only by versions older than the latest `keep`, for a retention job to delete."""
        path_sets = [
            set(self.paths(self.version(number)))
            for number in range(self.current().number, 0, -1)
        ]
        return sorted(set().union(*path_sets) - set().union(*path_sets[: max(keep, 1)]))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at `version` (default: latest)."""
        version = version or self.current()
        if self.schema is None and version.schema is None:
            raise ConfigurationError(f"nothing is published at {self.root}")
        schema = self.schema or StructType.fromJson(version.schema)
        if not version.folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(version.file_format).schema(schema)
        if version.partition_by is None:
            return reader.load(self.paths(version))
        return reader.load(self.paths(version), basePath=f"{self.root}/data").select(
            schema.names
        )

    def read_partitions(self, values: Iterable[str | int]) -> DataFrame:
        """Read the given partitions at the latest version, without listing files in any other partition."""
        version = self.current()
        partitions = {f"{self.partition_by}={value}" for value in values}
        folders = [
            folder
            for folder in version.folders
            if folder.partition("/")[2] in partitions
        ]
        return self.read(replace(version, folders=folders))

    def replace(
        self, df: DataFrame, notes: dict | None = None, base: Version | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back.

        If `df` was derived from this table, pass the version that was read as `base` to avoid
        overwriting a concurrent commit.
        """
        base = base or self.current()
        return self.read(self._commit(base, self._write(df), df.schema, notes))

    def append(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Append `df` and return the full table."""
        base = self.current()
        return self.read(
            self._commit(base, base.folders + self._write(df), df.schema, notes)
        )

    def replace_partitions(
        self, df: DataFrame, values: Iterable[str | int] = ()
    ) -> DataFrame:
        """Call `publish_partitions` and return the full table."""
        return self.read(self.publish_partitions(df, values))

    def publish_partitions(
        self, df: DataFrame, values: Iterable[str | int], notes: dict | None = None
    ) -> Version:
        """Overwrite the partitions present in `df` (dynamic partition overwrite).

        Partitions listed in `values` are also overwritten, even if `df` has no rows for them.
        """
        base = self.current()
        new_folders = self._write(df)
        replaced_partitions = {folder.partition("/")[2] for folder in new_folders}
        replaced_partitions.update(f"{self.partition_by}={value}" for value in values)
        unchanged_folders = [
            folder
            for folder in base.folders
            if folder.partition("/")[2] not in replaced_partitions
        ]
        return self._commit(base, unchanged_folders + new_folders, df.schema, notes)

    def _write(self, df: DataFrame) -> list[str]:
        load_folder = f"load={uuid.uuid4()}"
        observation = Observation()
        path = f"{self.root}/data/{load_folder}"
        if self.refuse:
            df = (
                df.withColumns(self.refuse)
                .observe(observation, *build_violation_count_aggs(self.refuse))
                .drop(*self.refuse)
            )
        df.write.save(path, format=self.file_format, partitionBy=self.partition_by)
        if self.refuse:
            raise_for_violations(observation.get)
        if self.partition_by is None:
            return [load_folder]
        return [f"{load_folder}/{name}" for name in files.list_names(self.spark, path)]

    def _commit(
        self, base: Version, folders: list[str], schema: StructType, notes: dict | None
    ) -> Version:
        version = Version(
            number=base.number + 1,
            folders=folders,
            schema=(self.schema or schema).jsonValue(),
            notes=base.notes | (notes or {}),
            file_format=self.file_format,
            partition_by=self.partition_by,
        )
        if not files.create_text(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentPublishError(
                f"{self.root} has changed since version {base.number} was read"
            )
        self._known = version
        return version

    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"
