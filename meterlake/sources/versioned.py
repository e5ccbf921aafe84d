"""Keyed tables stored as Parquet versions: upsert and insert-if-absent without a table format.

Each write produces a complete new version folder; Spark's job commit writes ``_SUCCESS`` last, and
readers take the newest version that has it, so no reader ever sees a half-written table. Versions
are numbered by the caller (a stream's batch id) or one past the newest, which makes a replayed
write land on the same version with the same content. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "version-"


def file_system(spark: SparkSession, path: str):
    """The file system that ``path`` lies on, and ``path`` as one of its paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders directly under ``path`` (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and not s.getPath().getName().startswith("_")]


class VersionedTable:
    """A keyed serving table at ``root`` with primary key ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType | None = None):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), list(keys), schema

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in child_dirs(self.spark, self.root):
            if name.startswith(_PREFIX) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        found = [v for v in self.versions() if before is None or v < before]
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: newest committed); None when nothing is published."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self._path(version))

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a whole new version, clustered by key so lookups skip row groups.

        Rows are rebalanced on the leading keys, so a hot organisation is split across tasks
        rather than written by one.
        """
        if version is None:
            last = self.latest()
            version = 0 if last is None else last + 1
        out = df if self.schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (out.hint("rebalance", *self.keys[:2])
         .sortWithinPartitions(*self.keys)
         .write.mode("overwrite").parquet(self._path(version)))
        return version

    def _base(self, version: int | None) -> DataFrame | None:
        return self.read(self.latest(before=version) if version is not None else None)

    def upsert(self, new: DataFrame, version: int | None = None) -> int:
        """New rows replace old ones by key; old rows with keys absent from ``new`` stay."""
        return self.publish(upsert_rows(self._base(version), new, self.keys), version)

    def insert_if_absent(self, new: DataFrame, version: int | None = None) -> int:
        """Rows of ``new`` are added only where their key is new; old values always win."""
        return self.publish(insert_absent_rows(self._base(version), new, self.keys), version)


class PartedTable(VersionedTable):
    """A keyed table that stores each value of the key column ``part`` (a day) apart.

    A version holds only the parts that it changed, so an upsert costs what these parts hold; readers take
    each part from the newest version that has it. Parts that this object wrote itself and has replaced since
    are removed one version later, so disk use doesn't grow with the number of upserts.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], part: str, schema: T.StructType | None = None):
        super().__init__(spark, root, keys, schema)
        self.part, self._own, self._replaced = part, set(), []

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        found = [name for name in child_dirs(self.spark, self.root) if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")]
        return sorted(int(name.split("=", 1)[1]) for name in found)

    def parts(self, before: int | None = None) -> dict[str, int]:
        """The folder name of each part, and the newest version that holds it."""
        return {name: v for v in self.versions() if before is None or v < before for name in child_dirs(self.spark, self._path(v))}

    def _read(self, parts: dict[str, int], spark: SparkSession | None = None) -> DataFrame | None:
        if not parts:
            return None
        reader = (spark or self.spark).read.option("basePath", self.root)
        reader = reader if self.schema is None else reader.schema(self.schema)
        rows = reader.parquet(*(f"{self._path(v)}/{name}" for name, v in parts.items())).drop("version")
        return rows.select(*self.keys, *[c for c in rows.columns if c not in self.keys])

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: newest); None when it has no rows."""
        return self._read(self.parts(None if version is None else version + 1))

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write the parts that ``df`` has rows for, replacing these parts whole.

        Rows are sorted by key, and Parquet bloom filters on the first key let lookups skip files.
        """
        version = 1 + max(self.versions(), default=-1) if version is None else version
        before = self.parts(before=version)
        (df.hint("rebalance", self.part).sortWithinPartitions(self.part, *self.keys)
         .write.mode("overwrite").option(f"parquet.bloom.filter.enabled#{self.keys[0]}", "true")
         .partitionBy(self.part).parquet(self._path(version)))
        self._clean(version, before)
        return version

    def _clean(self, version: int, before: dict[str, int]) -> None:
        fs, _ = file_system(self.spark, self.root)
        for path in self._replaced:
            fs.delete(file_system(self.spark, path)[1], True)
        new = child_dirs(self.spark, self._path(version))
        self._replaced = [f"{self._path(before[name])}/{name}" for name in new if (before.get(name), name) in self._own]
        self._own |= {(version, name) for name in new}

    def upsert(self, new: DataFrame, version: int | None = None) -> int:
        """New rows replace old ones by key; only parts that have other rows afterwards are written."""
        return self._merge(upsert_rows, new, version)

    def insert_if_absent(self, new: DataFrame, version: int | None = None) -> int:
        return self._merge(insert_absent_rows, new, version)

    def _merge(self, merge, new: DataFrame, version: int | None) -> int:
        new = new.persist()
        try:
            held = self._read(self.parts(before=version), new.sparkSession)  # a stream's session has settings of its own
            if held is None:
                return self.publish(new, version)
            held = held.select(*new.columns)
            named = [r[0] for r in new.select(self.part).distinct().collect()]  # days, or other values that are few
            old = held.filter(F.col(self.part).isin(named))
            merged = merge(old, new, self.keys).persist()
            try:
                print_of = lambda rows, name: rows.groupBy(self.part).agg(
                    F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).alias(name))
                changed = [r[0] for r in print_of(merged, "after").join(print_of(old, "before"), self.part, "left")
                           .filter(~F.col("after").eqNullSafe(F.col("before"))).select(self.part).collect()]
                return self.publish(merged.filter(F.col(self.part).isin(changed)), version)
            finally:
                merged.unpersist()
        finally:
            new.unpersist()


def _check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise ValueError("a keyed table needs at least one key column")


def _absent(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key is absent from ``other``; NULL key parts match each other."""
    other_keys = other.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    cond = None
    for k in keys:
        part = rows[k].eqNullSafe(other_keys[f"_key_{k}"])
        cond = part if cond is None else cond & part
    return rows.join(other_keys, cond, "left_anti")


def upsert_rows(old: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``new`` plus each row of ``old`` whose key is absent from ``new``."""
    _check_keys(new, keys)
    if old is None:
        return new
    return _absent(old, new, keys).unionByName(new.select(*old.columns))


def insert_absent_rows(old: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``old`` unchanged plus each row of ``new`` whose key is absent from ``old``."""
    _check_keys(new, keys)
    if old is None:
        return new
    return old.unionByName(_absent(new, old, keys).select(*old.columns))
