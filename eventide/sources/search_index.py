"""A search-index connector as a Spark Python data source (format ``search_index``).

Writing appends every row as one JSON document (never an upsert); null
fields are left out of the document.  Reading returns every document of an
index projected onto a declared schema: field names match
case-insensitively, and a field missing from a document is null.

Two transports share that behaviour:

* ``host`` of the form ``http://...`` or ``https://...`` talks to an
  Elasticsearch-compatible REST endpoint: the bulk API for writes and a
  sliced scroll for reads, one slice per Spark partition;
* ``host`` of the form ``file:///folder`` keeps each index as a folder of
  newline-delimited JSON files on shared storage, one file per write task,
  which is also the format of an index export.

Options: ``host``, ``index``, optional ``user`` and ``password`` (HTTP basic
authentication), ``slices`` (read parallelism, HTTP only), ``page_size``.
"""

from __future__ import annotations

import base64
import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructType)

FORMAT = "search_index"


def register(spark: SparkSession) -> None:
    """Make ``format("search_index")`` available in this session."""
    spark.dataSource.register(SearchIndexDataSource)


def _convert(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StringType):
        return value if isinstance(value, str) else json.dumps(value)
    if isinstance(data_type, (IntegerType, LongType)):
        return int(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return float(value)
    if isinstance(data_type, BooleanType):
        return bool(value)
    return value


def project(doc: dict, schema: StructType) -> tuple:
    """Declared fields of one document; names match case-insensitively."""
    by_lower = {}
    for k, v in doc.items():
        by_lower.setdefault(k.lower(), v)
    return tuple(_convert(by_lower.get(f.name.lower()), f.dataType) for f in schema.fields)


def _file_root(host: str) -> str:
    """The folder of a ``file://`` host; ``file:/folder`` URIs are accepted too."""
    root = host[len("file:"):]
    while root.startswith("//"):
        root = root[1:]
    return root


def file_host(folder: str) -> str:
    """A ``file://`` host for a folder given as a path or a ``file:`` URI."""
    return "file://" + _file_root(folder if folder.startswith("file:") else "file:" + folder)


def _http(host: str, path: str, body: bytes, user: str | None, password: str | None,
          content_type: str = "application/json") -> dict:
    import urllib.request
    req = urllib.request.Request(host.rstrip("/") + path, data=body, method="POST",
                                 headers={"Content-Type": content_type})
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
        req.add_header("Authorization", f"Basic {token}")
    with urllib.request.urlopen(req, timeout=180) as resp:
        return json.loads(resp.read().decode("utf-8"))


@dataclass
class _Slice(InputPartition):
    index: int
    total: int
    path: str | None = None


class SearchIndexDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("search_index needs a declared schema: spark.read.schema(...)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("search_index only appends documents; use mode('append')")
        return _Writer(self.options, schema)


class _Reader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.host = options["host"]
        self.index = options["index"]
        self.user = options.get("user")
        self.password = options.get("password")
        self.slices = int(options.get("slices", "4"))
        self.page_size = int(options.get("page_size", "500"))
        self.schema = schema

    def partitions(self):
        if self.host.startswith("file:"):
            folder = os.path.join(_file_root(self.host), self.index)
            names = sorted(n for n in os.listdir(folder) if n.endswith(".ndjson")) if os.path.isdir(folder) else []
            return [_Slice(i, len(names), os.path.join(folder, n)) for i, n in enumerate(names)] or [_Slice(0, 0)]
        return [_Slice(i, self.slices) for i in range(self.slices)]

    def read(self, partition: _Slice):
        if self.host.startswith("file:"):
            if partition.path is None:
                return
            with open(partition.path, encoding="utf-8") as fh:
                for line in fh:
                    if line.strip():
                        yield project(json.loads(line), self.schema)
            return
        query = {"size": self.page_size, "query": {"match_all": {}}}
        if partition.total > 1:
            query["slice"] = {"id": partition.index, "max": partition.total}
        page = _http(self.host, f"/{self.index}/_search?scroll=3m", json.dumps(query).encode(),
                     self.user, self.password)
        while page.get("hits", {}).get("hits"):
            for hit in page["hits"]["hits"]:
                yield project(hit.get("_source", {}), self.schema)
            body = json.dumps({"scroll": "3m", "scroll_id": page["_scroll_id"]}).encode()
            page = _http(self.host, "/_search/scroll", body, self.user, self.password)


@dataclass
class _Written(WriterCommitMessage):
    temp_path: str | None
    final_path: str | None
    count: int


class _Writer(DataSourceWriter):
    def __init__(self, options, schema: StructType):
        self.host = options["host"]
        self.index = options["index"]
        self.user = options.get("user")
        self.password = options.get("password")
        self.batch = int(options.get("page_size", "500"))
        self.names = [f.name for f in schema.fields]

    def _doc(self, row) -> str:
        doc = {n: v for n, v in zip(self.names, row) if v is not None}
        return json.dumps(doc, ensure_ascii=False, default=str)

    def write(self, iterator):
        if self.host.startswith("file:"):
            folder = os.path.join(_file_root(self.host), self.index)
            os.makedirs(folder, exist_ok=True)
            name = f"part-{uuid.uuid4().hex}.ndjson"
            temp, final = os.path.join(folder, f"_{name}.tmp"), os.path.join(folder, name)
            n = 0
            with open(temp, "w", encoding="utf-8") as fh:
                for row in iterator:
                    fh.write(self._doc(row) + "\n")
                    n += 1
            return _Written(temp, final, n)
        n, buf = 0, []
        for row in iterator:
            buf.append('{"index":{}}\n' + self._doc(row) + "\n")
            n += 1
            if len(buf) >= self.batch:
                self._bulk(buf)
                buf = []
        if buf:
            self._bulk(buf)
        return _Written(None, None, n)

    def _bulk(self, lines):
        resp = _http(self.host, f"/{self.index}/_bulk", "".join(lines).encode("utf-8"),
                     self.user, self.password, "application/x-ndjson")
        if resp.get("errors"):
            raise RuntimeError(f"bulk request to index {self.index!r} reported errors")

    def commit(self, messages):
        # Publish task files only once the whole job has succeeded.
        for m in messages:
            if m is not None and m.temp_path:
                os.replace(m.temp_path, m.final_path)

    def abort(self, messages):
        for m in messages:
            if m is not None and m.temp_path and os.path.exists(m.temp_path):
                os.remove(m.temp_path)
