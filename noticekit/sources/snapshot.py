"""Schema-checked access to one snapshot of the library tables.

A snapshot is a folder holding one Parquet dataset per table, named ``<table>.parquet``.
Reading only touches Parquet footers; every filter and projection a job applies later is
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from noticekit.operators.common import broadcast_if, is_small
from noticekit.session import ensure_utc
from noticekit.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Jobs read with the declared schema, so no footer is sampled to infer one and a
    column stored with another type fails the scan. With ``validate`` the stored schema
    is first compared with the declared one, so a missing or mistyped column fails
    before any work starts (the snapshot load does this).
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if validate:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class LibrarySnapshot:
    """Lazily opened tables of one snapshot folder.

    Each table is opened once per snapshot object, so a job that uses a table in several
    branches of its plan shares one scan definition and Spark can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._flags: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @property
    def org_small(self) -> bool:
        """The organisation tree is within the dimension size limit, so it and frames
        derived from it (scopes, systems, thresholds) may be broadcast. Checked once per snapshot object."""
        if "org_small" not in self._flags:
            self._flags["org_small"] = is_small(self.org_unit)
        return self._flags["org_small"]

    def dim(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df``, a frame derived from the organisation tree, if the tree is small."""
        return broadcast_if(df, self.org_small)

    def derived(self, key: str, build) -> DataFrame:
        """Memoise a DataFrame built from this snapshot (for example the org closure)."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    org_unit = property(lambda self: self.table("org_unit"))
    usr = property(lambda self: self.table("usr"))
    card = property(lambda self: self.table("card"))
    usr_setting = property(lambda self: self.table("usr_setting"))
    standing_penalty = property(lambda self: self.table("standing_penalty"))
    circulation = property(lambda self: self.table("circulation"))
    hold_request = property(lambda self: self.table("hold_request"))
    hold_copy_map = property(lambda self: self.table("hold_copy_map"))
    asset_copy = property(lambda self: self.table("asset_copy"))
    call_number = property(lambda self: self.table("call_number"))
    bib_record = property(lambda self: self.table("bib_record"))
    extract_run = property(lambda self: self.table("extract_run"))
