"""Reading input tables and publishing result tables as Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from skylattice.sources import schemas
from skylattice.sources.folders import has_match

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables in ``data_dir``."""
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``.

    Raises ``ValueError`` if a declared column is missing, since it would silently read as nulls.
    """
    df = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)
    require_columns(spark.read.parquet(path), path, *df.columns)
    return df


def require_columns(df: DataFrame, path: str, *required_cols: str) -> DataFrame:
    """Validate that ``df``, read from ``path``, has all ``required_cols`` and return it."""
    if missing := sorted(set(required_cols) - {name.lower() for name in df.columns}):
        raise ValueError(f"The data at {path} has no {', '.join(missing)}")
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def one_row(spark: SparkSession, **values: object) -> DataFrame:
    """Build a single-row DataFrame from ``values``, for operators that take a table of queries."""
    columns = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def publish(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table ``name`` in ``output_dir`` with ``df`` and read it back."""
    path = f"{output_dir}/{name}"
    writer = df.write.options(partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_once(
    spark: SparkSession, output_dir: str, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name``, first publishing ``build_df()`` if it has no success marker."""
    if has_match(spark, f"{output_dir}/{name}/{SUCCESS_MARKER}"):
        return spark.read.parquet(f"{output_dir}/{name}")
    return publish(build_df(), output_dir, name)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata at ``path`` to detect added, deleted or rewritten files without reading them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return files.agg(F.hex(bit_xor(metadata_hash))).first()[0] or "empty"
