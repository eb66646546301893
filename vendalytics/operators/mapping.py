"""Confirmed header mappings: validation, application and header normalisation.

A mapping row says which canonical field a feed's source column stands for;
a null target means "do not map". Validation runs as DataFrame operations on
the mapping table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalytics.functions.text import trim_ws
from vendalytics.operators.schema_match import Field, normalize_name, normalize_name_col


class MappingError(ValueError):
    """The confirmed mapping of a feed is not usable."""


def header_names(header_map: DataFrame) -> DataFrame:
    """Each distinct source header with its snake-case and compact forms."""
    heads = header_map.select("source_column").distinct()
    norm = normalize_name_col(F.col("source_column"))
    return heads.select(
        "source_column",
        norm.alias("normalized_name"),
        F.regexp_replace(norm, "_", "").alias("compact_name"),
    ).orderBy("source_column")


def validate_mapping(header_map: DataFrame, field_vocab: DataFrame) -> DataFrame:
    """One row per feed: missing required fields, blank targets, targets claimed twice."""
    rows = header_map.dropDuplicates()
    feeds = rows.select("feed").distinct()
    mapped = rows.where(F.col("canonical_field").isNotNull()).withColumn(
        "target", trim_ws(F.col("canonical_field"))
    )
    required = field_vocab.where(F.col("required")).agg(
        F.array_sort(F.collect_list("field")).alias("required_fields")
    )
    per_feed = mapped.groupBy("feed").agg(
        F.collect_set("target").alias("targets"),
        F.array_sort(
            F.collect_list(F.when(F.col("target") == "", F.col("source_column")))
        ).alias("blank"),
    )
    dups = (
        mapped.where(F.col("target") != "")
        .groupBy("feed", "target")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("feed")
        .agg(F.array_sort(F.collect_list("target")).alias("dups"))
    )
    joined = (
        feeds.join(per_feed, "feed", "left")
        .join(dups, "feed", "left")
        .crossJoin(F.broadcast(required))
    )
    empty = F.array().cast("array<string>")
    missing = F.array_sort(
        F.array_except(F.col("required_fields"), F.coalesce(F.col("targets"), empty))
    )
    stop = F.size(missing) > 0
    blank = F.when(stop, empty).otherwise(F.coalesce(F.col("blank"), empty))
    dup = F.when(stop, empty).otherwise(F.coalesce(F.col("dups"), empty))
    return joined.select(
        "feed",
        ((F.size(missing) == 0) & (F.size(blank) == 0) & (F.size(dup) == 0)).alias("is_valid"),
        missing.alias("missing_required"),
        blank.alias("blank_targets"),
        dup.alias("duplicate_targets"),
    ).orderBy("feed")


def feed_mapping(header_map: DataFrame, feed: str) -> dict[str, str]:
    """source column -> trimmed canonical field for one feed (rows marked 'do not map' left out).

    A mapping has one row per source column, so it is metadata and is read
    to the driver.
    """
    rows = (
        header_map.where((F.col("feed") == feed) & F.col("canonical_field").isNotNull())
        .select("source_column", trim_ws(F.col("canonical_field")).alias("target"))
        .distinct()
        .collect()
    )
    return {r["source_column"]: r["target"] for r in rows}


def corrected_mapping(header_map: DataFrame, vocab: list[Field]) -> DataFrame:
    """One feed's mapping rows with a usable target, repaired from the headers known for each field.

    A blank target becomes the field that knows the header. Of several headers
    for one field stays one that the field knows, or else the leftmost.
    """
    known = {normalize_name(alias): f.name for f in reversed(vocab) for alias in f.aliases}
    # One row per source column of the feed.
    rows = header_map.where(F.col("canonical_field").isNotNull()).select(
        "feed", "position", "source_column", trim_ws(F.col("canonical_field")).alias("canonical_field")).distinct().collect()
    chosen: dict[str, tuple] = {}
    for row in rows:
        alias_of = known.get(normalize_name(row["source_column"]))
        field = row["canonical_field"] or alias_of
        if field:
            claim = (alias_of != field, row["position"], row["source_column"], row["feed"])
            chosen[field] = min(claim, chosen.get(field, claim))
    return header_map.sparkSession.createDataFrame(
        sorted((feed, position, source, field) for field, (_, position, source, feed) in chosen.items()),
        "feed string, position int, source_column string, canonical_field string")


def check_mapping(header_map: DataFrame, field_vocab: DataFrame, feed: str) -> None:
    """Raise MappingError when validation reports a problem for ``feed``."""
    rows = validate_mapping(header_map.where(F.col("feed") == feed), field_vocab).collect()
    if not rows:
        raise MappingError(f"no mapping rows for feed {feed!r}")
    r = rows[0]
    if not r["is_valid"]:
        raise MappingError(
            f"mapping of {feed!r} is invalid: missing required {list(r['missing_required'])}, "
            f"blank targets {list(r['blank_targets'])}, duplicate targets {list(r['duplicate_targets'])}"
        )


def apply_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename mapped columns; others keep their names. Refuses names that would collide."""
    absent = [s for s in mapping if s not in df.columns]
    if absent:
        raise MappingError(f"mapped source columns not in the table: {absent}")
    renamed = [mapping.get(c, c) for c in df.columns]
    dup = sorted({c for c in renamed if renamed.count(c) > 1})
    if dup:
        raise MappingError(f"mapping gives duplicate column names: {dup}")
    return df.withColumnsRenamed(mapping)
