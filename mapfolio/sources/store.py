"""Versioned outputs with atomic overwrites and upserts, on any file system Spark can write to.

Each write goes to a new numbered subdirectory, a *revision*, which is committed once its marker
file exists. An interrupted job therefore leaves the output unchanged and readers always see a
consistent snapshot. Nothing is deleted: :meth:`VersionedOutput.superseded` lists what the owner can
clean up. An output supports concurrent readers but only one writer at a time.

Use :class:`PublishedDirectory` for outputs that external tools read from a fixed path.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mapfolio.runtime import reliable_checkpoint, new_run_dir

COMMIT_MARKER = "_PUBLISHED"
# Compact a table with a full rewrite after this many updates, to keep reads cheap.
UPDATES_BEFORE_REWRITE = 16

_REVISION_NAME_PATTERN = re.compile(r"(?<=/)(\d+)-(full|update)-[0-9a-f]+(?=[,}])")


class Revision(NamedTuple):
    """One directory of an output: a ``full`` snapshot or an incremental update."""

    number: int
    full: bool
    path: str


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so it resolves identically in every task."""
    hadoop_fs, jpath = hadoop_path(spark, path)
    return hadoop_fs.makeQualified(jpath).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_fs, jpath = hadoop_path(spark, path)
    return hadoop_fs.isDirectory(jpath)


@contextmanager
def scratch_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in a temporary shared directory that is deleted on exit.

    Unlike a checkpoint, this is compact and supports column pruning. Any result needed afterwards
    must be written out before the context exits.
    """
    spark = rows.sparkSession
    temp_dir = new_run_dir(spark, name)
    try:
        rows.write.parquet(temp_dir, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        hadoop_fs, jpath = hadoop_path(spark, temp_dir)
        hadoop_fs.delete(jpath, True)


class PublishedDirectory:
    """A directory at a fixed path that contains only the latest published version.

    Each version is staged in the sibling ``<path>.archive`` directory, then renamed into place.
    Previous versions and failed writes remain in the archive until the owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._files, self._location = hadoop_path(spark, self.path)
        self._marker = self._location.suffix(f"/{COMMIT_MARKER}")

    def exists(self) -> bool:
        return self._files.exists(self._marker)

    def note(self) -> dict:
        """Return the current version's commit metadata, with its unique ID under ``edition``."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self._read_note(self._marker)

    def _read_note(self, marker_path) -> dict:
        with closing(self._files.open(marker_path)) as marker:
            return json.loads(marker.readAllBytes())

    def _write_note(self, marker_path, metadata: dict) -> None:
        with closing(self._files.create(marker_path)) as out:
            out.write(json.dumps(metadata).encode())

    def publish(
        self, write_fn: Callable[[str], object], metadata: dict | None = None
    ) -> str:
        """Write a new version with ``write_fn`` and publish it. Unmanaged files are never moved."""
        with self.drafting(metadata) as staging_dir:
            write_fn(staging_dir)
        return self.path

    @contextmanager
    def drafting(self, metadata: dict | None = None) -> Iterator[str]:
        """Yield a new staging directory and publish it if the context exits without error."""
        path_exists = self._files.exists(self._location)
        if (
            path_exists
            and not self.exists()
            and len(self._files.listStatus(self._location))
        ):
            raise FileExistsError(
                f"{self.path} holds files that were not published there"
            )
        version_id = uuid.uuid4().hex
        _, staging = hadoop_path(self.spark, f"{self.path}.archive/{version_id}")
        yield staging.toString()
        self._write_note(
            staging.suffix(f"/{COMMIT_MARKER}"),
            (metadata or {}) | {"edition": version_id},
        )
        self._files.mkdirs(self._location.getParent())
        cleared = not path_exists or self._files.rename(
            self._location, staging.suffix("-replaced")
        )
        if not (cleared and self._files.rename(staging, self._location)):
            raise OSError(f"could not publish {self.path}")


class VersionedOutput:
    """A directory of numbered revisions in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files, self._location = hadoop_path(spark, path)
        self.path = self._files.makeQualified(self._location).toString()

    def _folders(self) -> list[Revision]:
        if not self._files.exists(self._location):
            return []
        # Fetch the listing as one string: streams create too many directories for a Py4J call each.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        matches = _REVISION_NAME_PATTERN.finditer(
            apache.commons.lang3.ArrayUtils.toString(paths)
        )
        return sorted(
            Revision(int(m[1]), m[2] == "full", f"{self.path}/{m[0]}") for m in matches
        )

    def _marker(self, folder: str):
        return self._location.suffix(
            f"{folder.removeprefix(self.path)}/{COMMIT_MARKER}"
        )

    def revisions(self, before: int | None = None) -> list[Revision]:
        """Return the latest committed full snapshot and subsequent updates, oldest first."""
        active = []
        for revision in reversed(self._folders()):
            in_range = before is None or revision.number < before
            if in_range and self._files.exists(self._marker(revision.path)):
                active.insert(0, revision)
                if revision.full:
                    break
        return active

    def exists(self) -> bool:
        return bool(self.revisions())

    def current(self) -> str:
        """Return the directory of the latest committed revision."""
        if not (active := self.revisions()):
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return active[-1].path

    def superseded(self) -> list[str]:
        """Return the paths of obsolete revisions and failed writes that new readers do not need."""
        active = self.revisions()
        candidates = (
            rev for rev in self._folders() if active and rev.number <= active[-1].number
        )
        return [rev.path for rev in candidates if rev not in active]

    def publish(
        self,
        write_fn: Callable[[str], object],
        number: int | None = None,
        is_full: bool = True,
        metadata: dict | None = None,
    ) -> str:
        """Write a new revision with ``write_fn``, commit it and return its directory.

        An already committed ``number`` is skipped, so retries after a failure are idempotent.
        ``metadata`` is stored as JSON in the commit marker.
        """
        active = self.revisions()
        if number is None:
            number = active[-1].number + 1 if active else 0
        elif active and number <= active[-1].number:
            return active[-1].path
        folder = f"{self.path}/{number:08d}-{'full' if is_full else 'update'}-{uuid.uuid4().hex[:12]}"
        write_fn(folder)
        temp_marker = self._marker(folder).suffix(".part")
        with closing(self._files.create(temp_marker)) as out:
            out.write(json.dumps(metadata or {}).encode())
        if not self._files.rename(temp_marker, self._marker(folder)):
            raise OSError(f"could not publish {folder}")
        return folder

    def note(self, folder: str) -> dict:
        with closing(self._files.open(self._marker(folder))) as marker:
            return json.loads(marker.readAllBytes())


class Table(VersionedOutput):
    """A versioned Parquet table. With ``keys``, an update replaces all rows with matching keys.

    Keys and schema are stored in each revision's metadata, so readers need only the path.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        super().__init__(spark, path)
        self.keys = list(keys)

    def replace(self, rows: DataFrame, settings: dict | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        folder = self._write(rows, None, True, settings or {})
        return self.spark.read.schema(rows.schema).parquet(folder)

    def settings(self) -> dict:
        """Return the build settings passed to :meth:`replace`. Updates preserve them."""
        return self.note(self.current())["settings"]

    def update(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert ``rows`` by key, or append them if the table has no keys."""
        active = self.revisions()
        if should_compact := len(active) > UPDATES_BEFORE_REWRITE:
            rows = merge_layers_by_key(
                [self.read(), reliable_checkpoint(rows)], self.keys
            )
        self._write(
            rows,
            number,
            should_compact or not active,
            self.settings() if active else {},
        )

    def read(self) -> DataFrame:
        if (df := self.read_before(None)) is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return df

    def read_before(self, number: int | None) -> DataFrame | None:
        """Return the table as it was before revision ``number``, or None if it did not exist."""
        if not (active := self.revisions(number)):
            return None
        metadata = self.note(active[-1].path)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return merge_layers_by_key(
            [reader.parquet(rev.path) for rev in active], metadata["keys"]
        )

    def _write(
        self, rows: DataFrame, number: int | None, is_full: bool, settings: dict
    ) -> str:
        metadata = {
            "keys": self.keys,
            "settings": settings,
            "schema": rows.schema.jsonValue(),
        }
        return self.publish(rows.write.parquet, number, is_full, metadata)


def merge_layers_by_key(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Return each key's rows from the last DataFrame containing it. Without keys, union all."""
    if not keys or len(dfs) == 1:
        return reduce(DataFrame.unionByName, dfs)
    base_df, *update_dfs = dfs
    indexed_dfs = (
        df.withColumn("_layer", F.lit(index)) for index, df in enumerate(update_dfs)
    )
    changed_df = reduce(DataFrame.unionByName, indexed_dfs)
    unchanged_df = base_df.join(changed_df.select(*keys).distinct(), keys, "left_anti")
    if len(update_dfs) > 1:
        latest_df = changed_df.groupBy(*keys).agg(F.max("_layer").alias("_layer"))
        changed_df = changed_df.join(latest_df, [*keys, "_layer"], "left_semi")
    return unchanged_df.unionByName(changed_df.drop("_layer")).select(*base_df.columns)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, path).replace(rows)


def publish_parquet(
    rows: DataFrame, path: str, metadata: dict | None = None
) -> DataFrame:
    """Write ``rows`` as plain Parquet to a :class:`PublishedDirectory` and read them back."""
    folder = PublishedDirectory(rows.sparkSession, path).publish(
        rows.write.parquet, metadata
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
