"""Whether every export arrived whole: files without records, records without a file, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Records of a file are looked through in blocks of so many numbers, each in one task.
BLOCK = 1 << 16
#: Neighbouring numbers that are kept as the bits of one mask.
WORD = 32


def record_gaps(rows: DataFrame, key: str, line: str, first: int, block: int = BLOCK) -> DataFrame:
    """Per file: its distinct records, the last number, and the numbers from ``first`` on that never came.

    The numbers become bits of masks before they are shuffled, so a task holds a small part
    of the records' number. A mask tells its own first gap; within a block, masks are in
    place if as many stand before each as should, and neighbouring blocks tell if whole
    ones are absent.
    """
    word = min(WORD, block)
    offset = F.col("number") - first
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(offset, F.lit(word)).cast("int"))
    masks = (
        rows.select(F.col(key).alias("file_id"), F.col(line).cast("long").alias("number"))
        .groupBy("file_id", F.floor(offset / word).alias("word"))
        .agg(F.bit_or(bit).alias("mask"), F.max("number").alias("last"))
        .withColumn("block", F.floor(F.col("word") * word / block))
    )
    start = F.col("block") * block
    place = F.row_number().over(Window.partitionBy("file_id", "block").orderBy("word")) - 1
    lowest_unset = F.bit_count(F.col("mask").bitwiseXOR(F.col("mask") + 1)) - 1
    blocks = (
        masks.withColumn("in_place", F.col("word") * word - start == place * word)
        .withColumn("hole", F.when(lowest_unset < word, F.col("word") * word + lowest_unset))
        .groupBy("file_id", "block")
        .agg(
            F.sum(F.bit_count("mask")).alias("records"),
            (F.count_if("in_place") * word).alias("in_place"),
            F.min("hole").alias("hole"),
            F.max("last").alias("last"),
        )
    )
    before = F.greatest(F.lag("block", 1, -1).over(Window.partitionBy("file_id").orderBy("block")), F.lit(-1))
    absent = F.when(F.col("block") > before + 1, (before + 1) * block)
    broken = F.when(F.col("in_place") < block, start + F.col("in_place"))
    gap = F.when(F.col("block") >= 0, F.least(absent, broken, "hole") + first)
    counted = F.coalesce(F.sum(F.when(F.col("block") >= 0, F.col("records"))), F.lit(0))
    return (
        blocks.withColumn("gap", gap)
        .groupBy("file_id")
        .agg(
            F.sum("records").alias("records"),
            F.max("last").alias("last_record"),
            F.greatest(F.max("last") - first + 1 - counted, F.lit(0)).alias("missing"),
            F.min("gap").alias("gap"),
        )
        # The number after the last record looks like a gap too, but only where there is no other.
        .select("file_id", "records", "last_record", "missing", F.when(F.col("missing") > 0, F.col("gap")).alias("first_missing"))
    )


def delivery_gaps(files: DataFrame, rows: DataFrame, kind: str, key: str, line: str, first: int) -> DataFrame:
    """One row per file found in the manifest or among the records, with its state."""
    manifest = files.select(F.col(key).alias("file_id"), "course_id", F.lit(True).alias("announced"))
    state = (
        F.when(F.col("announced").isNull(), "no_file")
        .when(F.col("records").isNull(), "no_records")
        .when(F.col("missing") > 0, "gaps")
        .otherwise("complete")
    )
    return manifest.join(record_gaps(rows, key, line, first), "file_id", "full").select(
        F.lit(kind).alias("kind"), "file_id", "course_id",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.col("last_record").cast("long"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.col("first_missing").cast("long"),
        state.alias("state"),
    )
