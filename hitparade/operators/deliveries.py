"""Delivered files: resends compared with the files they repeat.

A file delivered again arrives under the original name with ``.resend.txt``
in place of ``.txt``. A resend is *identical* when it holds exactly the same
lines (line number and text, each as often) as its original. The comparison
is exact: each side is counted per (original file, line number, text) and the
counts are matched with a full outer join, so no hash can collide and no file
is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESEND_SUFFIX = ".resend.txt"


def resent_file_check(lines: DataFrame) -> DataFrame:
    """One row per resend: source_file, original_file, arrived_at,
    original_arrived_at, n_lines, n_original_lines and identical."""
    is_resend = F.col("source_file").endswith(RESEND_SUFFIX)
    original = F.regexp_replace("source_file", r"\.resend\.txt$", ".txt")
    tagged = lines.select(
        "source_file", "line_no", "value", "arrived_at",
        is_resend.alias("resend"), original.alias("original_file"),
    )
    resends = tagged.where("resend")
    wanted = resends.select("original_file").distinct()
    originals = tagged.where(~F.col("resend")).join(wanted, "original_file", "left_semi")

    key = ["original_file", "line_no", "value"]
    resend_counts = resends.groupBy("source_file", *key).agg(F.count(F.lit(1)).alias("r"))
    original_counts = originals.groupBy(*key).agg(F.count(F.lit(1)).alias("o"))
    # Attach each original line to every resend of its file, then compare counts.
    resend_files = resends.select("source_file", "original_file").distinct()
    original_per_resend = original_counts.join(resend_files, "original_file")
    compared = resend_counts.join(original_per_resend, ["source_file", *key], "full_outer")
    mismatches = compared.groupBy("source_file").agg(
        F.count_if(F.coalesce(F.col("r"), F.lit(0)) != F.coalesce(F.col("o"), F.lit(0)))
        .alias("mismatched"),
    )

    resend_files_info = resends.groupBy("source_file", "original_file").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines"))
    original_info = originals.groupBy("original_file").agg(
        F.max("arrived_at").alias("original_arrived_at"),
        F.count(F.lit(1)).alias("n_original_lines"))
    return (
        resend_files_info.join(original_info, "original_file", "left")
        .join(mismatches, "source_file", "left")
        .select(
            "source_file",
            F.when(F.col("n_original_lines").isNotNull(), F.col("original_file")).alias("original_file"),
            "arrived_at",
            "original_arrived_at",
            "n_lines",
            F.coalesce("n_original_lines", F.lit(0)).alias("n_original_lines"),
            (F.col("n_original_lines").isNotNull() & (F.coalesce("mismatched", F.lit(0)) == 0))
            .alias("identical"),
        )
    )
