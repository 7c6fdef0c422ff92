"""A sink for streams whose readers see each micro-batch completely or not at all.

    spark.dataSource.register(PublishedSink)
    stream.writeStream.format("published").option("partitionBy", "hour_start").start(folder)
    read_published(spark, folder, schema)

Tasks write files that nobody knows of yet, and report them. One small record per
micro-batch then names its files, and readers read only files with a record. A micro-batch
that fails and runs again leaves unnamed files at most; one that was published already
isn't published twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage

from rivulet.sources.folders import opened
from rivulet.streaming.runner import path_exists

#: Files that a task keeps open for different partition values.
OPEN_FILES = 50


@dataclass
class Written(WriterCommitMessage):
    """Files of one task, below the folder."""

    files: list[str]


class PublishingWriter(DataSourceStreamArrowWriter):
    def __init__(self, options: dict):
        self.root, self.by = options["path"], options.get("partitionBy")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = opened(self.root)
        writers: dict[str, pq.ParquetWriter] = {}
        written = []
        for batch in iterator:
            for folder, rows in self._dealt(batch):
                if folder not in writers:
                    if len(writers) >= OPEN_FILES:
                        writers.pop(next(iter(writers))).close()
                    written.append(f"{folder}/{uuid.uuid4().hex}.parquet")
                    files.create_dir(f"{root}/{folder}")
                    writers[folder] = pq.ParquetWriter(f"{root}/{written[-1]}", rows.schema, filesystem=files)
                writers[folder].write_batch(rows)
        for writer in writers.values():
            writer.close()
        return Written(written)

    def _dealt(self, batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
        """Rows by the folder of their partition value, which the files then lack."""
        if not self.by:
            yield "data", batch
            return
        names = batch[self.by].cast(pa.string()) if not pa.types.is_timestamp(batch[self.by].type) else pc.strftime(batch[self.by], "%Y-%m-%d %H:%M:%S")
        names = pc.utf8_rtrim_whitespace(names)
        for name in pc.unique(names).to_pylist():
            rows = batch.filter(pc.is_null(names) if name is None else pc.equal(names, name)).drop_columns([self.by])
            yield f"data/{self.by}={'__HIVE_DEFAULT_PARTITION__' if name is None else quote(name, safe=' ')}", rows

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        files, root = opened(self.root)
        record = f"{root}/published/{batchId}.json"
        if files.get_file_info(record).type != pyarrow.fs.FileType.NotFound:
            return  # published before a failure, and run again since
        files.create_dir(f"{root}/published")
        files.create_dir(f"{root}/waiting")
        waiting = f"{root}/waiting/{uuid.uuid4().hex}"
        with files.open_output_stream(waiting) as out:
            out.write(json.dumps({"batch": batchId, "files": [f for m in messages if m for f in m.files]}).encode())
        files.move(waiting, record)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Files of a failed attempt stay unnamed."""


class PublishedSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "published"

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> PublishingWriter:
        return PublishingWriter(self.options)


def read_published(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """All rows of published micro-batches; filters on the partition column skip files."""
    files = []
    if path_exists(spark, f"{folder}/published"):
        records = spark.read.schema("batch long, files array<string>").json(f"{folder}/published")
        files = [f"{folder}/{name}" for row in records.select("files").toLocalIterator() for name in row["files"]]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/data").parquet(*files)
