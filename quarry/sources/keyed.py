"""Catalog tables of keyed rows whose partitions move one by one.

Rows are dealt into a fixed number of partitions by a hash of their key. A change reads and rewrites only the
partitions that its keys fall into: the new files go to a folder of their own, and once they are complete, the catalog's
entries of these partitions are pointed there (``ALTER TABLE ... PARTITION ... SET LOCATION``). All other partitions keep
their files. A key lies in one partition, so readers never see half of a changed row, and old files stay for readers that still use them.

The catalog knows where the partitions are, so a table that several sessions work on needs a catalog that outlives them.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.lake import Lake

PART = "_part"


class KeyedTable:
    def __init__(self, lake: Lake, layer: str, name: str, key: str):
        self.lake, self.spark, self.layer, self.short_name, self.key = lake, lake.spark, layer, name, key
        # Tables of different lakes live in different schemas of one catalog.
        self.schema = f"{layer}_{hashlib.sha1(lake.root.encode()).hexdigest()[:10]}"
        self.name = f"{self.schema}.{name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def version(self) -> int | None:
        """How many changes the table has seen, from 0; None before the first load."""
        return int(self._properties()["version"]) if self.exists() else None

    def with_part(self, rows: DataFrame, parts: int | None = None) -> DataFrame:
        """``rows`` with the partition of their key; ``parts`` is given for a new table."""
        known = {"parts": parts, "hash": "hash"} if parts else self._properties()
        # Tables made before the hash was noted use xxhash64.
        number = F.hash(self.key) if known.get("hash") == "hash" else F.xxhash64(self.key)
        return rows.withColumn(PART, F.pmod(number, F.lit(int(known["parts"]))).cast("int"))

    def parts(self) -> int:
        return int(self._properties()["parts"])

    def parts_of(self, keys: DataFrame, with_null: bool = False) -> list[int]:
        """The partitions that hold the keys in ``keys``, null only if asked for; at most the table's number of partitions."""
        keys = keys.select(self.key) if with_null else keys.select(self.key).where(F.col(self.key).isNotNull())
        return [r[0] for r in self.with_part(keys).select(PART).distinct().collect()]

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some partitions; the scan opens no others."""
        rows = self.spark.table(self.name)
        return (rows if parts is None else rows.where(F.col(PART).isin(parts))).drop(PART)

    def create(self, rows: DataFrame, parts: int | None = None, dealt: bool = False) -> None:
        """Write the first rows, by default into as many partitions as a shuffle has; ``dealt`` as in ``replace``."""
        parts = parts or self._shuffled()
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{self.lake.root}/_catalog/{self.schema}.db'")
        folder, written = self._write(self.with_part(rows, parts), 0, dealt and parts == self._shuffled())
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}, {PART} int) USING parquet PARTITIONED BY ({PART}) "
                       f"LOCATION '{self.lake.table_dir(self.layer, self.short_name)}' TBLPROPERTIES ('parts'='{parts}', 'hash'='hash', 'version'='0')")
        self._move(folder, written, [])

    def replace(self, parts: list[int], rows: DataFrame, dealt: bool = False) -> None:
        """Make ``rows`` the whole content of the partitions ``parts``; the others stay as they are.

        ``dealt`` says that ``rows`` were just grouped or repartitioned by the key. Spark does that by the hash which
        also numbers the partitions, so each lies in one task already and is written without another shuffle.
        """
        if not parts:
            return
        known = self._properties()
        version = int(known["version"]) + 1
        dealt = dealt and known.get("hash") == "hash" and int(known["parts"]) == self._shuffled()
        folder, written = self._write(self.with_part(rows.select(*self.read().columns)), version, dealt)
        self._move(folder, written, sorted(set(parts) - set(written)))
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('version'='{version}')")

    def _shuffled(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame, version: int, dealt: bool) -> tuple[str, list[int]]:
        """Write rows below a new folder, one folder for each partition; returns it and the partitions that have rows."""
        folder = self.lake.new_dir(self.layer, self.short_name, version)
        # Adaptive execution splits partitions that have outgrown a task and joins small ones.
        (rows if dealt else rows.hint("rebalance", PART)).write.partitionBy(PART).option("compression", "zstd").parquet(folder)
        # The listing of the new files names their partitions; with the schema given, there may be none.
        files = self.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        return folder, sorted({int(re.search(f"/{PART}=([0-9]+)/", f)[1]) for f in files})

    def _move(self, folder: str, written: list[int], emptied: list[int]) -> None:
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        new = [p for p in written if f"{PART}={p}" not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD " + " ".join(f"PARTITION ({PART}={p}) LOCATION '{folder}/{PART}={p}'" for p in new))
        for p in written:
            if p not in new:
                self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({PART}={p}) SET LOCATION '{folder}/{PART}={p}'")
        for p in emptied:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({PART}={p})")   # the files stay
        self.spark.catalog.refreshTable(self.name)

    def drop_replaced(self) -> list[str]:
        """Delete files that later ones replaced, where this run wrote them; returns the folders that earlier runs left.

        For data that must not outlive its replacement. Readers that still use the old files fail, and
        whoever keeps the storage removes the folders that are returned.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        top = path(self.lake.table_dir(self.layer, self.short_name))
        fs = top.getFileSystem(self.spark._jsc.hadoopConfiguration())
        used = {tuple(f.split("/")[-3:-1]) for f in self.spark.table(self.name).inputFiles()}
        own = {m.rsplit("/", 1)[1]: m for m in self.lake.made}
        left = []
        for found in fs.globStatus(path(top, f"v*/{PART}=*")):
            version, part = found.getPath().getParent().getName(), found.getPath().getName()
            if (version, part) in used:
                continue
            if version in own:
                fs.delete(path(f"{own[version]}/{part}"), True)
            else:
                left.append(found.getPath().toString())
        return left

    def publish_view(self) -> str:
        """Show the table as ``<layer>.<name>``, without its partition column; returns that name."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.layer} LOCATION '{self.lake.root}/_catalog/{self.layer}.db'")
        columns = ", ".join(f"`{c}`" for c in self.read().columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.layer}.{self.short_name} AS SELECT {columns} FROM {self.name}")
        return f"{self.layer}.{self.short_name}"
