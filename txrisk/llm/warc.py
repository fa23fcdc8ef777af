"""Web archives (WARC 1.1): writing pages with Spark, and a data source that reads them.

Pages with equal content are archived once: the one with the smallest id as a
``response``, the others as ``revisit`` records that refer to it. Files are not
compressed as a whole, so that a reader can skip records without decoding them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from .repeats import repeat_candidates
from .storage import stored

SCHEMA = ("record_type string, page_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: The header field that each filterable column comes from.
FIELDS = {"record_type": "warc-type", "page_id": "x-page-id", "target_uri": "warc-target-uri",
          "refers_to": "x-refers-to-page-id", "payload_digest": "warc-payload-digest"}
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 digest in upper-case base 32, as archives write it."""
    digits = [F.lpad(F.conv(F.substr(sha1, F.lit(at), F.lit(10)), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks in it become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]+", " "),
                               F.lit(_END)), F.lit(""))


def write_warc(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as WARC files in the new folder ``path``.

    Null content is archived as empty. The first of equal contents is found on digests
    alone; only pages whose content may repeat are joined with it, and all others are
    archived where they are read. Of equal contents the smallest id is archived, as often
    as rows repeat it; pages without an id are archived only where no page with one has
    their content. An empty table gives an archive without records.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    first = stored(pages.sparkSession, rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("sha1", "first"), "repeated-pages")
    marked, may_repeat = repeat_candidates(rows, F.col("sha1"), first, F.col("sha1"))
    columns = ["page_id", "url", "html", "sha1"]
    rows = marked.where(~may_repeat).select(*columns, F.lit(None).cast(pages.schema["page_id"].dataType).alias("first")).union(
        marked.where(may_repeat).select(*columns).join(first, "sha1", "left").select(*columns, "first"))
    repeat = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END * 2))
    payload = F.when(repeat, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"), _field("WARC-Type", F.when(repeat, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                          "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")), _field("X-Page-ID", F.col("page_id")),
        _field("WARC-Profile", F.when(repeat, _REVISIT)), _field("X-Refers-To-Page-ID", F.when(repeat, F.col("first"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        F.lit(f"Content-Type: application/http;msgtype=response{_END}Content-Length: "),
        (F.length(http) + F.octet_length(payload)).cast("string"), F.lit(_END * 2), http, payload)
    rows.select(record.alias("value")).write.option("lineSep", _END * 2).text(path)


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans about equal groups of files and reads only the records that filters let through."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality and membership tests of header columns; Spark keeps the rest."""
        for item in filters:
            if isinstance(item, (EqualTo, In)) and len(item.attribute) == 1 and item.attribute[0] in FIELDS:
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                column = item.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield item

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        groups, size = [[]], 0
        for info in sorted(found, key=lambda x: x.path):
            if info.is_file and not info.base_name.startswith(("_", ".")):
                if groups[-1] and size + info.size > PARTITION_BYTES:
                    groups.append([])
                    size = 0
                groups[-1].append(info.path)
                size += info.size
        return [Files(group) for group in groups]

    def _records(self, file) -> Iterator[tuple]:
        """Rows of one file. Headers are parsed first; unwanted content is skipped unread."""
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = self._fields(file)
            length = int(fields["content-length"])
            row = {column: fields.get(field) for column, field in FIELDS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            if any(row[column] not in values for column, values in self.wanted.items()):
                file.seek(length, 1)
                continue
            begin = file.tell()
            http = {}
            if fields.get("content-type", "").startswith("application/http"):
                file.readline()
                http = self._fields(file)
            left = length - (file.tell() - begin)
            size, payload = int(http.get("content-length", left)), None
            if row["record_type"] == "revisit" or not self.payload:
                file.seek(left, 1)
            else:
                payload = file.read(left)
                if row["payload_digest"] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"damaged record of page {row['page_id']}: its content doesn't match its digest")
            yield *row.values(), size, payload

    @staticmethod
    def _fields(file) -> dict[str, str]:
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        return fields

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        types = [pa.string()] * len(FIELDS) + [pa.int64(), pa.binary()]
        names = [*FIELDS, "payload_bytes", "payload"]
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                rows, size = [], 0
                for row in self._records(io.BufferedReader(raw, 1 << 20)):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record, see ``SCHEMA``.
    The folder is given with its scheme, such as ``file:///archives``.

    Equality and ``IN`` filters on the header columns are applied while reading. With
    option ``payload`` set to ``false`` no content is read at all.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the WARC files in ``path``, with filter pushdown switched on.

    A path without a scheme is one of Spark's default file system, as it is for writers.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    if "://" not in path:
        path = os.path.dirname(spark.read.text(path).inputFiles()[0])
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
