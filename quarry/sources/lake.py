"""Tables kept as numbered versions, each in a folder of its own below ``<root>/<layer>/<table>/``.

Every attempt to write a version gets a new folder, and a small log beside the
folders (``_versions``) names the one that counts once its files are complete.
So an unfinished attempt is never read, blocks no later one and needs no
clean-up, and a replayed micro-batch that finds its version in the log changes
nothing. This rests on the log alone, not on marker files of the writer.

No version is ever deleted here: "overwrite" means publishing a new version whose rows
replace the old ones for readers, and the old folders stay readable (time
travel) until an operator expires them. As a version has its own folder, an
upsert can read version n while it writes version n + 1.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()     # folders that this object has written to

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def new_dir(self, layer: str, table: str, version: int) -> str:
        """A folder that no other attempt uses, for writing ``version``."""
        self.made.add(path := f"{self.table_dir(layer, table)}/v{version}-{uuid.uuid4().hex[:12]}")
        return path

    def _published(self, layer: str, table: str) -> dict[int, str]:
        """Folder of each published version, from the log; its size grows with versions, not with data files."""
        log = f"{self.table_dir(layer, table)}/_versions"
        try:
            rows = (self.spark.read.schema("version long, folder string").option("recursiveFileLookup", True).json(log)
                    .groupBy("version").agg(F.min("folder").alias("folder")).collect())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        return {r["version"]: f"{self.table_dir(layer, table)}/{r['folder']}" for r in sorted(rows)}

    def version_dir(self, layer: str, table: str, version: int) -> str:
        """Folder that holds a published version."""
        return self._published(layer, table)[version]

    def mark(self, layer: str, table: str, version: int, path: str) -> None:
        """Record ``path`` as the folder of ``version``; called only after its files are completely written."""
        (self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(path.rsplit("/", 1)[1]).alias("folder"))
         .coalesce(1).write.mode("append").json(f"{self.table_dir(layer, table)}/_versions/{version}"))

    def latest_version(self, layer: str, table: str) -> int | None:
        """Greatest published version, or None when the table does not exist yet."""
        return max(self._published(layer, table), default=None)

    def _next_version(self, layer: str, table: str) -> int:
        last = self.latest_version(layer, table)
        return 0 if last is None else last + 1

    def exists(self, layer: str, table: str) -> bool:
        return self.latest_version(layer, table) is not None

    def read(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest_version(layer, table)
            if version is None:
                raise FileNotFoundError(f"table {layer}.{table} has no version under {self.root}")
        return self.spark.read.parquet(self.version_dir(layer, table, version))

    def versions(self, layer: str, table: str) -> list[int]:
        return sorted(self._published(layer, table))

    def read_all(self, layer: str, table: str, versions: list[int] | None = None) -> DataFrame:
        """The rows of all (or some) versions together, for tables whose versions only add rows; columns are the union over them."""
        folders = [f for v, f in self._published(layer, table).items() if versions is None or v in versions]
        if not folders:
            raise FileNotFoundError(f"table {layer}.{table} has no version under {self.root}")
        return self.spark.read.option("mergeSchema", True).parquet(*folders)

    def publish(self, df: DataFrame, layer: str, table: str, version: int | None = None) -> int:
        """Write ``df`` as the next version (or ``version``) and return its number."""
        version = self._next_version(layer, table) if version is None else version
        df.write.parquet(path := self.new_dir(layer, table, version))
        self.mark(layer, table, version, path)
        return version

    def publish_with(self, write, layer: str, table: str) -> str:
        """Call ``write(folder)`` for the next version's new folder (any format); returns the folder."""
        version = self._next_version(layer, table)
        write(path := self.new_dir(layer, table, version))
        self.mark(layer, table, version, path)
        return path

    def register(self, layer: str, table: str, version: int | None = None) -> str:
        """Point the catalog table ``<layer>.<table>`` at a published version (the latest by default).

        The first call creates the schema and an external Parquet table; later
        calls move its location, so queries by name switch to the new version
        only after it was written completely. Returns the table name.
        """
        version = self.latest_version(layer, table) if version is None else version
        path = self.version_dir(layer, table, version)
        name = f"{layer}.{table}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{self.root}/_catalog/{layer}.db'")
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return name
            # A new version with other columns: re-create the external table (its files stay).
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet")
        return name

    def publish_once(self, df: DataFrame, layer: str, table: str, version: int) -> bool:
        """Publish ``version`` unless it is already committed (a replayed micro-batch); True if written."""
        if version in self._published(layer, table):
            return False
        self.publish(df, layer, table, version)
        return True

    def publish_keep_columns(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace the rows, keeping the union of the previous version's columns and ``df``'s.

        Columns only the previous version had come back as typed nulls; new
        columns are added at the end.
        """
        last = self.latest_version(layer, table)
        if last is not None:
            df = with_columns_of(df, self.read(layer, table, last).schema)
        return self.publish(df, layer, table)


def with_columns_of(df: DataFrame, schema) -> DataFrame:
    """``df`` padded with typed nulls for the fields of ``schema`` it lacks (old columns first)."""
    have = {c.lower() for c in df.columns}
    old = [f.name for f in schema.fields]
    cols = []
    for f in schema.fields:
        if f.name.lower() in have:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols += [F.col(c) for c in df.columns if c.lower() not in {o.lower() for o in old}]
    return df.select(*cols)
