"""File checks: which stored files are pending, valid, missing or mislabelled.

The check table is dirty: files may have no row, several rows (possibly
conflicting) or rows for files absent from the manifest.  Every rule here
is a semi-, anti- or outer equi-join on ``file_id`` or ``file_name``;
snapshot bodies are only read where a flag is computed from them, and then
only their lengths and parse results travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.feeds import classify, decoded_snapshots, entry_count

FLAGS = ["file_exists", "not_empty", "format_ok"]


def pending_checks(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Manifest files with a check row whose ``not_empty`` is exactly false."""
    pending = checks.filter(F.col("not_empty").eqNullSafe(F.lit(False))).select("file_id")
    return files.join(pending, "file_id", "left_semi").select(
        "file_id", "file_name", "source", "request_ts")


def unchecked_files(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Manifest files without a check row, and check rows without a manifest file."""
    ids = checks.select("file_id").distinct()
    no_check = files.join(ids, "file_id", "left_anti").select(
        "file_id", F.lit("no_check").alias("kind"), "file_name", "source", "request_ts")
    orphan = ids.join(files.select("file_id"), "file_id", "left_anti").select(
        "file_id", F.lit("orphan_check").alias("kind"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("timestamp").alias("request_ts"))
    return no_check.unionByName(orphan)


def valid_files(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Manifest files with at least one check row whose three flags are all true."""
    ok = checks.filter(F.coalesce(F.col("file_exists") & F.col("not_empty") & F.col("format_ok"),
                                  F.lit(False))).select("file_id")
    return files.join(ok, "file_id", "left_semi").select(
        "file_id", "file_name", "source", "request_ts")


def body_facts(snapshots: DataFrame) -> DataFrame:
    """Per stored file: ``file_name, byte_length, format, entry_count`` (parsed once)."""
    return classify(decoded_snapshots(snapshots)).select(
        "file_name", "byte_length", "format", entry_count().alias("entry_count"))


def computed_flags(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """All three flags for every manifest file, from the stored bodies alone."""
    facts = body_facts(snapshots)
    exists = F.col("byte_length").isNotNull()
    return (files.join(facts, "file_name", "left")
            .select("file_id", "source",
                    exists.alias("file_exists"),
                    F.when(exists, F.col("byte_length") > 0).alias("not_empty"),
                    F.when(exists, F.col("format").isin("rss", "atom")).alias("format_ok")))


def stored_without_manifest(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    return (snapshots.select("file_name", "stored_ts")
            .join(files.select("file_name"), "file_name", "left_anti"))


def check_not_empty(files: DataFrame, checks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """New ``not_empty`` per pending file: ``file_id, file_name, not_empty, missing``.

    A pending file with no stored body gets NULL and ``missing`` true.
    """
    sizes = snapshots.select("file_name", F.octet_length("body").alias("_bytes"))
    return (pending_checks(files, checks).join(sizes, "file_name", "left")
            .select("file_id", "file_name",
                    (F.col("_bytes") > 0).alias("not_empty"),
                    F.col("_bytes").isNull().alias("missing")))


def apply_not_empty(checks: DataFrame, updates: DataFrame) -> DataFrame:
    """The check table with ``not_empty`` replaced for the updated files only."""
    new = updates.select("file_id", F.col("not_empty").alias("_new"), F.lit(True).alias("_hit"))
    return (checks.join(new, "file_id", "left")
            .select("file_id", "file_exists",
                    F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("not_empty"))
                    .alias("not_empty"),
                    "format_ok"))


def _long_flags(df: DataFrame, value: str) -> DataFrame:
    return df.select("file_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).alias(value)) for f in FLAGS])).alias("_f")
    ).select("file_id", "_f.flag", f"_f.{value}")


def check_drift(files: DataFrame, checks: DataFrame, computed: DataFrame) -> DataFrame:
    """Given flags that differ from the computed ones (NULL counts as a value)."""
    given = _long_flags(checks.join(files.select("file_id"), "file_id", "left_semi"), "given")
    comp = _long_flags(computed, "computed")
    return (given.join(comp, ["file_id", "flag"])
            .filter(~F.col("given").eqNullSafe(F.col("computed")))
            .select("file_id", "flag", "given", "computed").distinct())


def manifest_reconcile(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every file name of the manifest or the store, where it occurs and whether it follows the rule."""
    manifest = files.select("file_name", "file_id", "source", "request_ts",
                            F.lit(True).alias("in_manifest"))
    store = snapshots.select("file_name", F.lit(True).alias("in_store")).distinct()
    expected = F.concat(F.date_format("request_ts", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("-"),
                        F.col("source"), F.lit(".xml"))
    return (manifest.join(store, "file_name", "full")
            .select("file_name", "file_id", "source",
                    F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
                    F.coalesce("in_store", F.lit(False)).alias("in_store"),
                    F.when(F.col("in_manifest"), F.col("file_name") == expected).alias("name_ok")))
