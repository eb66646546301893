"""Reading raw sales exports delivered as CSV files with a header row."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vendalytics.sources.sinks import path_exists

# File names accepted as CSV exports, any letter case.
CSV_GLOB = "*.[cC][sS][vV]"


class FeedReadError(ValueError):
    """A raw export folder or its files cannot be used."""


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files of ``folder`` as one table of text columns named by the header.

    Quoted fields may hold commas, doubled quotes and line breaks, so each
    file is read whole by one task (exports arrive as many files, which are
    the unit of parallelism). Files whose header differs from the first one's
    are refused, as their values would land under the wrong names.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("pathGlobFilter", CSV_GLOB)
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def read_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of raw CSV exports; every column as text.

    Raises FeedReadError when the folder does not exist, holds no CSV file,
    or its CSV files hold only a header.
    """
    if not path_exists(spark, folder):
        raise FeedReadError(f"path does not exist: {folder}")
    try:
        df = read_csv_text(spark, folder)
    except AnalysisException as exc:
        raise FeedReadError(f"no readable .csv file in {folder}: {exc.getCondition()}") from exc
    if not df.columns:
        raise FeedReadError(f"no .csv file with a header in {folder}")
    if df.isEmpty():
        raise FeedReadError(f"the .csv files in {folder} hold a header but no rows")
    return df
