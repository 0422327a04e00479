"""Exports that land while a job runs: manifests and records, in any order.

An export arrives in two landing folders, its manifest in one and its records in the
other. Either may come first, late, in parts or twice. :class:`ExportStream` reads both
as streams and hands each record on exactly once, as soon as its file is known; until
then the record waits in the job's own tables. :func:`replay_arrivals` fills the landing
folders from export tables in ``received_at`` order, to backfill history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from lectern.session import work_root
from lectern.sources.runs import RunTable


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def schema_text(schema: StructType) -> str:
    """A schema as text, every column nullable."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class ExportStream:
    """One continuous job over manifests (``key``) and their records (``key``, ``line``).

    A micro-batch is stored as one run of ``runs``, which counts only once it is whole: a
    replayed batch finds itself stored and adds nothing. Subclasses say what to keep of
    newly matched records (:meth:`typed`), what to store for them (:meth:`results`) and what
    to refresh afterwards (:meth:`publish`).
    """

    key: str
    line: str
    #: Schemas of the parts that :meth:`results` gives.
    result_schemas: dict[str, str]
    #: The stored part that tells which courses a batch has changed.
    changes = "keys"

    def __init__(self, spark: SparkSession, root: str, file_schema: StructType, row_schema: StructType):
        self.spark = spark
        self.landed_files = f"{root}/landing/files"
        self.landed_rows = f"{root}/landing/rows"
        self.checkpoint = f"{root}/checkpoint"
        self.runs = RunTable(spark, f"{root}/store")
        self.file_schema, self.row_schema = file_schema, row_schema
        self._held: list[DataFrame] = []
        self.keys_schema = f"course_id bigint, {self.key} bigint, {self.line} bigint"
        self.schemas = {
            **self.result_schemas,
            "keys": self.keys_schema,
            "waiting": schema_text(row_schema),
            "files": schema_text(file_schema),
        }

    def typed(self, files: DataFrame, rows: DataFrame) -> DataFrame:
        """What the results need of records seen for the first time, with ``course_id`` and their key."""
        return rows.join(files.select(self.key, "course_id"), self.key)

    def results(self, files: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
        """The parts to store for newly typed records; ``files`` are all files known."""
        raise NotImplementedError

    def worked_out_once(self, rows: DataFrame) -> DataFrame:
        """Rows that several parts of a batch need, held on local disks until the batch is stored."""
        self._held.append(rows.persist(StorageLevel.DISK_ONLY))
        return self._held[-1]

    def fold(self, part: str, rows: DataFrame) -> DataFrame:
        """A part's rows of several batches in their shortest form."""
        if part == "waiting":  # records whose file has come were handed on then
            return rows.join(self.known_files().select(self.key), self.key, "left_anti").select(*rows.columns)
        return rows

    def publish(self, courses: DataFrame) -> None:
        """Refreshes what depends on the stored parts of these courses."""

    def known_files(self) -> DataFrame:
        return self.runs.read("files", schema_text(self.file_schema))

    def process_batch(self, landed: DataFrame, batch_id: int) -> None:
        """Stores a batch of landed ``file`` and ``row`` structs, either of them null."""
        files = landed.filter("file is not null").select("file.*")
        rows = landed.filter("row is not null").select("row.*")
        if not self.runs.has_batch(batch_id):
            try:
                self._store(files, rows, f"batch{batch_id}")
            finally:
                while self._held:
                    self._held.pop().unpersist()
        # Only new records change a course. They are looked up in the store, so that a batch
        # that was stopped after it was stored is published when it is repeated.
        stored = self.runs.read(self.changes, self.schemas[self.changes], self.runs.with_batch(batch_id))
        self.publish(stored.select("course_id").distinct())
        self.runs.merge_batches(batch_id, self.schemas, self.fold)

    def _store(self, files: DataFrame, rows: DataFrame, name: str) -> None:
        key, record = self.key, [self.key, self.line]
        stored = self.known_files()
        new_files = self.worked_out_once(files.dropDuplicates([key]).join(stored.select(key), key, "left_anti"))
        known = stored.unionByName(new_files)
        waiting = self.runs.read("waiting", schema_text(self.row_schema))
        # A file is new only once, so the records that waited for it are released only once.
        arrived = rows.unionByName(waiting.join(new_files.select(key), key, "left_semi"))
        # Copies of a record are identical, so they are removed without sorting.
        once = arrived.repartition(*record).distinct()
        fresh = once.join(self.runs.read("keys", self.keys_schema).select(*record), record, "left_anti")
        records = self.worked_out_once(self.typed(known, fresh))
        self.runs.add(
            {
                **self.results(known, records),
                "keys": records.select("course_id", *record),
                "waiting": rows.join(known.select(key), key, "left_anti"),
                "files": new_files,
            },
            prefix=name,
        )

    def run(self) -> None:
        """Processes everything landed so far, resuming from the saved progress."""

        def landing(folder: str, schema: StructType) -> DataFrame:
            return self.spark.readStream.schema(schema).parquet(f"{folder}/*")

        files = landing(self.landed_files, self.file_schema).select(F.struct("*").alias("file"))
        rows = landing(self.landed_rows, self.row_schema).select(F.struct("*").alias("row"))
        query = (
            files.unionByName(rows, allowMissingColumns=True)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def arrival_bounds(manifest: DataFrame, slices: int) -> list[int]:
    """``received_at`` cut points splitting the manifest into about equal slices.

    Uses Spark's distributed quantile sketch; only the cut points reach the
    driver.
    """
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    micros = manifest.select(F.unix_micros("received_at").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted({int(m) for m in micros})


def replay_arrivals(job: ExportStream, manifest: DataFrame, rows: DataFrame, slices: int = 4) -> None:
    """Lands the exports in ``received_at`` order, slice by slice, and runs the job after each.

    Every slice resumes the job from its saved progress. Records without a file land first.
    """
    cuts = arrival_bounds(manifest, slices)
    slice_of = F.lit(0)
    for cut in cuts:
        slice_of = slice_of + (F.unix_micros("received_at") >= cut).cast("int")
    numbered = manifest.withColumn("slice", slice_of)
    row_slices = rows.join(numbered.select(job.key, "slice"), job.key, "left").withColumn("slice", F.coalesce("slice", F.lit(0)))
    for k in range(len(cuts) + 1):
        numbered.filter(F.col("slice") == k).select(*manifest.columns).write.parquet(f"{job.landed_files}/slice-{k}")
        row_slices.filter(F.col("slice") == k).select(*rows.columns).write.parquet(f"{job.landed_rows}/slice-{k}")
        job.run()
