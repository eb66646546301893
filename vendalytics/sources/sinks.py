"""Writers: stored line tables (Parquet) and CSV text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Write modes of a stored table, by the names users give them.
MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists",
         "overwrite": "overwrite", "errorifexists": "errorifexists"}


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    bring_together: bool = True,
) -> int:
    """Write ``df`` as Parquet at ``path``; returns the rows written, observed during the write.

    With ``partition_by`` the table is stored in one folder per value (for
    partition pruning). Rows of a folder are brought together first, and
    adaptive execution splits folders that are too large for one task. Without
    ``bring_together`` each task writes to the folders that it has rows for.
    """
    if partition_by and bring_together:
        df = df.hint("rebalance", *partition_by)
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(MODES.get(mode, mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


class TableExistsError(RuntimeError):
    """A table was written in fail mode but already exists."""


def path_exists(spark, path: str) -> bool:
    """True when ``path`` exists on the session's file system (local, HDFS, S3, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def store_table(
    df: DataFrame,
    location: str,
    table_name: str,
    mode: str = "replace",
    partition_by: list[str] | None = None,
    bring_together: bool = True,
) -> DataFrame:
    """Write ``df`` as table ``table_name`` under ``location`` and report what was written.

    Modes: replace (the table holds exactly these rows), append (rows are
    added), fail (error, nothing written, when the table exists). The folders of
    ``partition_by`` are written as in :func:`write_table`. Returns one row:
    table_name, rows written, columns, created, column_names.
    """
    if mode not in ("replace", "append", "fail"):
        raise ValueError(f"unknown mode {mode!r}: use replace, append or fail")
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{table_name}"
    existed = path_exists(spark, path)
    if existed and mode == "fail":
        raise TableExistsError(f"table {table_name!r} already exists at {path}")
    rows = write_table(df, path, mode=mode, partition_by=partition_by, bring_together=bring_together)
    return spark.createDataFrame(
        [(table_name, rows, len(df.columns), not existed, list(df.columns))],
        "table_name string, rows bigint, columns int, created boolean, column_names array<string>",
    )


# Candidate numbers of decimals when rendering a double as plain text.
MAX_DECIMALS = 17


def plain_double_text(c: Column) -> Column:
    """Shortest plain decimal text of a double that reads back as the same double.

    Tries 1, 2, ... decimals (decimal casts round half up, i.e. to the
    nearest) and keeps the first that casts back to the same value, so 644.0
    stays '644.0' and 446.76 '446.76'; never an exponent. JVM-side, no UDF.
    """
    tries = []
    for k in range(1, MAX_DECIMALS + 1):
        dec = c.try_cast(f"decimal(38,{k})")
        tries.append(F.when(dec.cast("double") == c, dec.cast("string")))
    return F.coalesce(*tries, _without_exponent(c.cast("string")))


def _without_exponent(text: Column) -> Column:
    """Write out the text of a double such as 1.5E-7 or 1.0E38; other texts stay."""
    mantissa = F.regexp_extract(text, r"^-?([0-9]+[.][0-9]+)E", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[.]", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    large = F.concat(whole.substr(F.lit(1), exponent + 1), F.lit("."),
                     F.when(F.length(digits) > exponent + 1, F.substr(digits, exponent + 2)).otherwise("0"))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    plain = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV text files with a header: timestamps as yyyy-MM-dd HH:mm:ss,
    doubles as plain shortest text, fields quoted when needed (RFC 4180 quote doubling)."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f.name)
        if t.startswith("timestamp"):
            # The text of a zone-less time does not depend on the session's zone.
            c = F.substring(c.cast("string"), 1, 19)
        elif t in ("double", "float"):
            c = plain_double_text(c.cast("double"))
        elif t != "string":
            c = c.cast("string")
        cols.append(c.alias(f.name))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_stored_table(spark, location: str, table_name: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; ``schema`` restores the written column order (a partitioned table
    lists its partition columns last) and is needed if a partitioned table may be empty."""
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(f"{location.rstrip('/')}/{table_name}")
    return df.select(*schema.names) if schema else df
