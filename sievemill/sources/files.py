"""I/O helpers for CSV folders, whole-file documents and streaming file sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sievemill.frames import create_local_df, union_by_name
from sievemill.sources.folders import get_file_sizes, read_bytes

BATCH_BYTES = 128 << 30
MAX_HIDDEN_BYTES = 64 << 20
_NAMES_PER_TASK = 5000

# RFC 4180 quoting. Spark's defaults escape with a backslash and trim values when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with CSV files that each begin with a header."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files with a header. Without a schema, an extra pass infers the types."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader for files of any age. Each micro-batch holds whole files totalling about `batch_bytes`."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def hash_file_metadata(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under `path`, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    (digest,) = files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return (digest or "0").lower()


def read_documents(
    spark: SparkSession, folder: str, suffix: str = ".json"
) -> DataFrame:
    """Read each file in `folder` whose name ends in `suffix` into a row of `file_name` and `body`.

    Spark's scan skips empty files and hidden files (names starting with '_' or '.'), so they are added separately.
    Hidden files are read on the driver. Raises ValueError if their total size exceeds `MAX_HIDDEN_BYTES`.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    file_name = _decode_file_name(col("_metadata.file_name"))
    document_dfs = [
        files_df.select(file_name, col("content").cast("string").alias("body"))
    ]

    hidden_files = get_file_sizes(spark, f"{folder}/[_.]*{suffix}")
    if sum(hidden_files.values()) > MAX_HIDDEN_BYTES:
        raise ValueError(
            f"rename the hidden files of {folder}, such as {min(hidden_files)}, so that Spark can read them"
        )
    if hidden_files:
        rows = (
            (path.rpartition("/")[2], read_bytes(spark, path).decode(errors="replace"))
            for path in hidden_files
        )
        document_dfs.append(
            create_local_df(spark, rows, "file_name string, body string")
        )

    # Only look for empty files if the listing has more entries than the scan returned.
    if len(files_df._jdf.inputFiles()) > files_df.count():
        # Use a sort-merge join, since a broadcast join would collect all file names on the driver.
        empty_files_df = _list_file_names(files_df).join(
            files_df.select(file_name).hint("merge"), "file_name", "left_anti"
        )
        document_dfs.append(empty_files_df.withColumn("body", lit("")))
    return union_by_name(document_dfs)


def _list_file_names(files_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of a scan, including empty files.

    The listing is parallelized directly in the JVM, which keeps the names out of Python and the query plan.
    """
    spark = files_df.sparkSession
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, uris.size() // _NAMES_PER_TASK
    )
    uris_rdd = spark._jsc.sc().parallelize(uris, n_partitions, string_encoder.clsTag())
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    )
    return uris_df.select(_decode_file_name(substring_index("value", "/", -1)))


def _decode_file_name(encoded_name: Column) -> Column:
    """Percent-decode the last path segment of a URI, preserving literal '+' characters."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")
