"""A Spark data source for the ads insights API: daily, ad-level metrics, page by page.

The API answers one account and date range at a time, 500 records per page,
with a ``paging.next`` link to the following page. The chain of links is
serial, so parallelism comes from splitting the work into requests: one input
partition per (account, date range), optionally split into single days, which
the daily grain allows; beyond 1,000 requests, several share a partition.
Executors walk their requests' pages; the driver only plans the requests.

Each page's records are handed on as it arrives, so a task holds one page
however many a request has. A failed response, a timeout, or a body that isn't
as expected ends the request: with ``onError=fail`` (the default) the read
fails; with ``onError=record`` the request's last row carries the error. Records
count only when their request has no such row, which :func:`completed_records`
sees to. Number tokens keep the text they were written with.

Transports: ``http`` (the live API; the access token travels in a header, never
in URLs, rows or errors) and ``replay`` (recorded responses in a Parquet table
of ``request_url``, ``http_status``, ``body`` and an optional scope column),
which is how the source is tested without a network. :func:`write_recording` lays
out many recordings so that each request reads only its own.

Usage::

    register(spark)
    spark.read.format("ads_insights")
        .option("requests", json.dumps([{"account": "1", "since": "2025-10-01", "until": "2025-10-03"}]))
        .option("transport", "http").option("token", token)
        .load()
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import urllib.error
import urllib.parse
import urllib.request
import zlib

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from spendlens.schemas import WIRE_FIELDS

DEFAULT_BASE_URL = "https://ads-api.example.test/v0"
PAGE_SIZE = 500
# Each task starts a reader, so beyond this many requests they share partitions.
MAX_PARTITIONS = 1000
# The fields to ask the API for by name; it adds the dates of the daily rows by itself.
FIELDS = [f for f in WIRE_FIELDS if f != "date_start"]
REQUEST = ["account_id", "since", "until", "request_tag"]

OUTPUT_SCHEMA = ", ".join(
    ["account_id string", "since date", "until date", "request_tag string", "page_no int", "position int",
     "error string"]
    + [
        "conversions array<struct<action_type:string,value:string>>" if f == "conversions" else f"{f} string"
        for f in WIRE_FIELDS
    ]
)


def first_url(
    base_url: str, account: str, since: str, until: str, page_size: int = PAGE_SIZE, fields: str | None = None
) -> str:
    """The first page's URL of an ad-level, daily request for ``fields`` (comma-separated)."""
    asked = {"level": "ad", "time_increment": 1, "limit": page_size, "since": since, "until": until}
    query = urllib.parse.urlencode(asked | ({"fields": fields} if fields else {}))
    return f"{base_url.rstrip('/')}/accounts/{account}/insights?{query}"


class HttpTransport:
    """GET with a bearer token; returns (status, body)."""

    def __init__(self, token: str | None, timeout: float = 60.0):
        self.token = token
        self.timeout = timeout

    def fetch(self, url: str):
        request = urllib.request.Request(url)
        if self.token:
            request.add_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace")


def write_recording(responses: DataFrame, path: str, scope: str, order: list[str], folders: int) -> None:
    """Write recorded responses for replays scoped by the column ``scope``, dealt over ``folders`` folders.

    A scope's responses lie together in one folder, in the given order and in small row groups, so
    a replay with ``replayFolders`` set to the same number reads little besides them.
    """
    folder = F.crc32(F.col(scope).cast("string").cast("binary")) % folders
    (
        responses.select(scope, "request_url", "http_status", "body", *[c for c in order if c != scope], folder.alias("folder"))
        .repartition(min(folders, MAX_PARTITIONS), "folder")
        .sortWithinPartitions("folder", scope, *order)
        .write.option("parquet.block.size", 1 << 20).option("parquet.page.size.row.check.min", 10)
        .partitionBy("folder").parquet(path)
    )


class ReplayTransport:
    """Serves recorded responses from a Parquet table, optionally scoped to one recording.

    It keeps the responses of the row group it read last, where a chain's next page often lies.
    """

    def __init__(self, path: str, scope_column: str | None, scope_value: str | None, folders: int = 0):
        if folders and scope_value is not None:
            path = f"{path}/folder={zlib.crc32(scope_value.encode()) % folders}"
        self.path = path
        self.scope_column = scope_column
        self.scope_value = scope_value
        self.data = None
        self.held = {}

    def fetch(self, url: str):
        if url not in self.held:
            self.held = self._group_with(url)
        return self.held.get(url, (404, '{"error": {"message": "no recorded response"}}'))

    def _group_with(self, url: str) -> dict:
        """The scope's responses by URL from the first row group that has ``url``."""
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        if self.data is None:
            try:
                self.data = ds.dataset(self.path, format="parquet")
            except FileNotFoundError:  # no scope of this folder has a response
                return {}
        scope = pc.scalar(True)
        if self.scope_column and self.scope_value is not None:
            scope_type = self.data.schema.field(self.scope_column).type
            scope = pc.field(self.scope_column) == pc.scalar(self.scope_value).cast(scope_type)
        wanted = scope & (pc.field("request_url") == url)
        for fragment in self.data.get_fragments():
            for group in fragment.split_by_row_group(wanted, schema=self.data.schema):
                if group.count_rows(filter=wanted):
                    found = {}
                    for row in group.to_table(filter=scope, columns=["request_url", "http_status", "body"]).to_pylist():
                        found.setdefault(row["request_url"], (row["http_status"], row["body"]))
                    return found
        return {}


class InsightsRequest(InputPartition):
    def __init__(self, account: str, since: str, until: str, tag: str | None):
        self.account = account
        self.since = since
        self.until = until
        self.tag = tag


class RequestGroup(InputPartition):
    """Requests that one task answers one after another."""

    def __init__(self, requests: list[InsightsRequest]):
        self.requests = requests


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def _record_row(record) -> list:
    """A record's wire fields; NULL for a null record, ValueError for anything but an object."""
    record = {} if record is None else record
    if not isinstance(record, dict):
        raise ValueError("has a record that is not an object")
    values = []
    for field in WIRE_FIELDS:
        value = record.get(field)
        if field == "conversions":
            if value is not None:
                if not isinstance(value, list) or not all(c is None or isinstance(c, dict) for c in value):
                    raise ValueError("has conversions that are not a list of objects")
                value = [
                    None if c is None else (_text(c.get("action_type")), _text(c.get("value")))
                    for c in value
                ]
        else:
            value = _text(value)
        values.append(value)
    return values


def _parsed_page(body: str) -> tuple[list[list], str | None]:
    """The records of a response and the URL of the page after it."""
    try:
        page = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        raise ValueError("is not valid JSON") from None
    if not isinstance(page, dict) or not isinstance(page.get("data"), list):
        raise ValueError("has no data array")
    paging = page.get("paging") or {}
    following = paging.get("next") if isinstance(paging, dict) else paging
    if following is not None and not isinstance(following, str):
        raise ValueError("has unreadable paging")
    return [_record_row(record) for record in page["data"]], following


def _without_requests(options):
    """The options as tasks need them: each gets its own requests, not the list of all."""
    return type(options)({k: v for k, v in options.items() if k != "requests"})


class InsightsApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.requests = json.loads(options.get("requests", "[]"))
        self.split_days = options.get("splitDays", "false").lower() == "true"
        self.base_url = options.get("baseUrl", DEFAULT_BASE_URL)
        self.page_size = int(options.get("pageSize", PAGE_SIZE))
        self.on_error = options.get("onError", "fail")
        # Recorded responses are found by their URL, which names no fields unless it is said to.
        self.fields = options.get("fields", "" if options.get("transport") == "replay" else ",".join(FIELDS))

    def __getstate__(self):
        return self.__dict__ | {"options": _without_requests(self.options), "requests": []}

    def partitions(self):
        parts = []
        for r in self.requests:
            since, until = dt.date.fromisoformat(r["since"]), dt.date.fromisoformat(r["until"])
            tag = r.get("tag")
            if self.split_days and since <= until:
                day = since
                while day <= until:
                    parts.append(InsightsRequest(r["account"], day.isoformat(), day.isoformat(), tag))
                    day += dt.timedelta(days=1)
            else:
                parts.append(InsightsRequest(r["account"], r["since"], r["until"], tag))
        if len(parts) <= MAX_PARTITIONS:
            return parts
        size = -(-len(parts) // MAX_PARTITIONS)
        return [RequestGroup(parts[i:i + size]) for i in range(0, len(parts), size)]

    def _transport(self, partition: InsightsRequest):
        kind = self.options.get("transport", "http")
        if kind == "http":
            return HttpTransport(self.options.get("token"), float(self.options.get("timeout", "60")))
        if kind == "replay":
            folders = int(self.options.get("replayFolders", "0"))
            return ReplayTransport(self.options["replayPath"], self.options.get("replayScope"), partition.tag, folders)
        raise ValueError(f"unknown transport {kind!r}")

    def read(self, partition: InsightsRequest | RequestGroup):
        for request in partition.requests if isinstance(partition, RequestGroup) else [partition]:
            yield from self._answered(request)

    def _answered(self, partition: InsightsRequest):
        transport = self._transport(partition)
        head = [
            partition.account, dt.date.fromisoformat(partition.since), dt.date.fromisoformat(partition.until),
            partition.tag,
        ]
        url = first_url(
            self.base_url, partition.account, partition.since, partition.until, self.page_size, self.fields
        )
        page_no, seen, error = 0, set(), None
        while url is not None and error is None:
            page_no += 1
            seen.add(url)
            try:
                status, body = transport.fetch(url)
                if status != 200:
                    raise ValueError(f"failed with status {status}")
                records, url = _parsed_page(body)
                if url in seen:
                    raise ValueError("links back to an earlier page")
            except (ValueError, OSError, http.client.HTTPException) as exc:
                # Of a network error only its kind: its text may hold more than rows should.
                error = f"page {page_no} {exc}" if type(exc) is ValueError else f"page {page_no} failed: {type(exc).__name__}"
                break
            for position, record in enumerate(records, start=1):
                yield tuple(head + [page_no, position, None] + record)
        if error is not None:
            if self.on_error != "record":
                raise RuntimeError(f"request for account {partition.account} {partition.since}..{partition.until}: {error}")
            yield tuple(head + [page_no, None, error] + [None] * len(WIRE_FIELDS))


def completed_records(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of requests that were answered to the end, and one row with the error of each other request.

    ``rows`` were read with ``onError=record``. They are used twice, so pass what has been
    written or checkpointed; reading them again would ask the API again.
    """
    failed = rows.where("error is not null")
    r, f = rows.where("error is null").alias("r"), failed.select(*REQUEST).distinct().alias("f")
    same = [r[c].eqNullSafe(f[c]) for c in REQUEST]
    return r.join(f, same[0] & same[1] & same[2] & same[3], "left_anti"), failed


class InsightsApiSource(DataSource):
    """``spark.read.format("ads_insights")``: daily ad-level insights from the ads API."""

    planned = False

    def __getstate__(self):
        return self.__dict__ | ({"options": _without_requests(self.options)} if self.planned else {})

    @classmethod
    def name(cls) -> str:
        return "ads_insights"

    def schema(self) -> str:
        return OUTPUT_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        self.planned = True
        return InsightsApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``ads_insights`` format with a session.

    This module is the only library code that runs in Python workers, so it is
    shipped to them by value; executors need PySpark and pyarrow, not this
    package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(InsightsApiSource)
