"""Readers and writers for the project's tables.

Each raw feed has a declared schema; nothing is inferred at read time.  Files
are Parquet between steps (column pruning and filter pushdown reach the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD_FEED_SCHEMA = T.StructType([
    T.StructField("accountNumber", T.LongType()),
    T.StructField("customerId", T.LongType()),
    T.StructField("creditLimit", T.LongType()),
    T.StructField("availableMoney", T.DoubleType()),
    T.StructField("transactionDateTime", T.StringType()),
    T.StructField("transactionAmount", T.DoubleType()),
    T.StructField("merchantName", T.StringType()),
    T.StructField("acqCountry", T.StringType()),
    T.StructField("merchantCountryCode", T.StringType()),
    T.StructField("posEntryMode", T.StringType()),
    T.StructField("posConditionCode", T.StringType()),
    T.StructField("merchantCategoryCode", T.StringType()),
    T.StructField("currentExpDate", T.StringType()),
    T.StructField("accountOpenDate", T.StringType()),
    T.StructField("dateOfLastAddressChange", T.StringType()),
    T.StructField("cardCVV", T.LongType()),
    T.StructField("enteredCVV", T.LongType()),
    T.StructField("cardLast4Digits", T.LongType()),
    T.StructField("transactionType", T.StringType()),
    T.StructField("echoBuffer", T.StringType()),
    T.StructField("currentBalance", T.DoubleType()),
    T.StructField("merchantCity", T.StringType()),
    T.StructField("merchantState", T.StringType()),
    T.StructField("merchantZip", T.StringType()),
    T.StructField("cardPresent", T.BooleanType()),
    T.StructField("posOnPremises", T.StringType()),
    T.StructField("recurringAuthInd", T.StringType()),
    T.StructField("expirationDateKeyInMatch", T.BooleanType()),
    T.StructField("isFraud", T.BooleanType()),
])

CARD_FEED_COLUMNS = [f.name for f in CARD_FEED_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet dataset per table)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_card_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The card authorisation feed with its declared 29-column schema."""
    return read_table(spark, folder, "card_txns", CARD_FEED_SCHEMA)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, quote: str | None = '"') -> DataFrame:
    """Comma, semicolon or tab separated text with a declared schema.

    ``quote=None`` turns quoting off, for raw message text that may start with
    an unbalanced quote.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    reader = reader.option("quote", "\u0000" if quote is None else quote).option("escape", '"')
    reader = reader.option("mode", "PERMISSIVE").option("multiLine", quote is not None)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON record per line, with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a result; ``partition_by`` enables partition pruning for later readers."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def files_identity(spark: SparkSession, path: str) -> str:
    """A name for the files that a path or pattern holds now; it changes with their paths, sizes and times."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    each = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(20,0)")
    count, total = files.agg(F.count("*"), F.sum(each)).first()
    return f"{count}-{int(total or 0) % 2**64:016x}"
