"""Spark data source for WARC archives on any filesystem that ``pyarrow.fs`` supports."""

import io
import operator
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covermart.llm.warc_format import MalformedArchive, RecordCursor, compress_record

# Headers exposed as top-level columns. All others go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = (
    ", ".join(f"{column} string" for column in HEADER_COLUMNS)
    + ", content_length bigint, headers map<string, string>, file string"
)
SCHEMA = f"{HEADER_SCHEMA}, http_headers string, payload binary"

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_OTHER_FILTERS = (datasource.In, datasource.IsNull, datasource.IsNotNull)
_FILE_BYTES = 128 << 20
_OPENING_COST_BYTES = 64 << 10
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 2000


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    Filters on header columns are applied before a record's block is decompressed; all blocks are
    skipped if ``payloads`` is false. A missing header is null, an empty folder gives no rows, and a
    corrupt file raises an error with its path. Call this once per scan in a query: Spark keeps one
    set of pushed filters per load. Enables the session's filter pushdown for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    records = spark.read.format(WarcSource.name()).load(
        path,
        schema=SCHEMA if payloads else HEADER_SCHEMA,
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    # Always true. A query with no filter to push down would inherit the previous query's filters.
    return records.where("content_length IS NOT NULL")


def write_warc(records: DataFrame, folder: str, file_bytes: int = _FILE_BYTES) -> None:
    """Append records to a folder as gzipped archives of about ``file_bytes`` each.

    Expects the ``read_warc`` schema. Files stay hidden until the whole job has succeeded, so task
    retries do not create duplicates.
    """
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format(WarcSource.name()).mode("append").save(
        folder, file_bytes=file_bytes
    )


class WarcSource(datasource.DataSource):
    """The ``warc`` format. Options: ``path``, ``min_partitions``, ``file_bytes`` and ``level``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"], schema, int(self.options.get("min_partitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode 'append'.")
        file_bytes = int(self.options.get("file_bytes", _FILE_BYTES))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 1))
        )


class WarcReader(datasource.DataSourceReader):
    """Reads files without splitting them, as only a file's start is a known record boundary."""

    def __init__(self, path: str, schema: StructType, min_partitions: int):
        self.path = path
        self.min_partitions = min_partitions
        self.schema = to_arrow_schema(schema)
        self.conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack the files, largest first, into partitions of similar size."""
        files = sorted(self._files(), key=lambda file: (-file.size, file.path))
        costs = [file.size + _OPENING_COST_BYTES for file in files]
        target_bytes = min(_FILE_BYTES, sum(costs) / self.min_partitions)
        groups, group_bytes = [[]], 0
        for file, cost in zip(files, costs, strict=True):
            if group_bytes and group_bytes + cost > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += cost
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _files(self) -> list[fs.FileInfo]:
        storage, path = _resolve_path(self.path)
        if (file_info := storage.get_file_info(path)).is_file:
            return [file_info]
        entries = storage.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            f
            for f in entries
            if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = bool({"http_headers", "payload"} & set(self.schema.names))
        with _resolve_path(self.path)[0].open_input_file(path) as file:
            cursor = RecordCursor(io.BufferedReader(file, _BUFFER_BYTES))
            try:
                for headers in cursor:
                    row = {
                        c: headers.pop(name.lower(), None)
                        for c, name in HEADER_COLUMNS.items()
                    }
                    row["content_length"] = int(headers.pop("content-length"))
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        content = (
                            _split_block(row, cursor.read_block())
                            if needs_block
                            else {}
                        )
                        yield {**row, "headers": headers, "file": path, **content}
            except MalformedArchive as error:
                raise MalformedArchive(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes uniquely named hidden files for each task attempt and renames them on commit."""

    path: str
    file_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        storage, folder = _resolve_path(self.path)
        storage.create_dir(folder)
        records = (self._packed(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            names.append(f"{uuid4().hex}.warc.gz")
            path = _pending_path(folder, names[-1])
            with storage.open_output_stream(path, buffer_size=_BUFFER_BYTES) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        storage, folder = _resolve_path(self.path)
        storage.create_dir(folder)
        names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda n: storage.move(_pending_path(folder, n), f"{folder}/{n}"),
                    names,
                )
            )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        storage, folder = _resolve_path(self.path)
        for message in filter(None, messages):
            for name in message.names:
                storage.delete_file(_pending_path(folder, name))

    def _packed(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers.update(row.get("headers") or ())
        block = (row.get("http_headers") or "").encode("latin-1") + (
            row.get("payload") or b""
        )
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        return compress_record(non_null_headers, block, self.level)


def _pending_path(folder: str, name: str) -> str:
    return f"{folder}/.{name}.pending"


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _split_block(row: dict, block: bytes) -> dict:
    """Split a block into ``http_headers`` (if HTTP, including the blank line) and ``payload``."""
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    headers, separator, body = block.partition(b"\r\n\r\n")
    return {"http_headers": (headers + separator).decode("latin-1"), "payload": body}


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, *_OTHER_FILTERS))
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL's three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if value is None or condition.value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
