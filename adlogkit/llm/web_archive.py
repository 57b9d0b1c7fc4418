"""Write pages as WARC records, read the archives back and index every capture.

Pages with the same payload are stored once: the others become ``revisit``
records that name the stored one (WARC 1.1, profile identical-payload-digest).

The index is built by an external merge.  Each archive yields a run of captures
sorted by URL key and time.  Runs are cut at common splitters, and each range's
pieces are merged by a loser tree, so the ranges together are one globally
ordered list of capture histories.  Splitters are whole sort keys, so even a
single address with most captures spreads over many ranges.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.session import scratch_path, ship_package, stage
from adlogkit.sources.tables import read_table

#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
#: Records in one archive file; files are read whole, a few megabytes each.
RECORDS_PER_FILE = 4000
#: One capture in so many becomes a splitter; ranges hold about as many captures.
CAPTURES_PER_RANGE = 20_000
CAPTURED_AT = "2026-01-01T00:00:00Z"

_CRLF = "\r\n"
_CAPTURE = "url_key string, captured_at string, page_id {id}, record_type string, payload_bytes long, payload_digest string, refers_to {id}, archive string, offset long"


def _with_originals(pages: DataFrame) -> DataFrame:
    """Pages with ``original``: the page that stores their payload, null for those stored themselves."""
    p = pages.withColumn("n", F.octet_length("payload")).withColumn("digest", F.sha1("payload"))
    shared = p.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
    shared = stage(shared.where("copies > 1 and stored is not null").select("digest", "stored"), "warc-shared")
    p = p.join(shared, "digest", "left")
    return p.withColumn("original", F.when((F.col("n") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")))


def _record() -> Column:
    """One WARC record as text, without the two line ends that follow it."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"), line("Content-Length", F.col("n").cast("string")), F.lit(_CRLF)
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))
    # Blanks and control characters cannot stand in a header line.
    uri = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"\r", "%0D"), r"\n", "%0A")
    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Target-URI", uri),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", name(F.col("original"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")),
        F.lit(_CRLF), http, F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", time_col: str | None = None
) -> None:
    """Write one record per row as uncompressed WARC files in a new folder.

    The payload is the page in UTF-8, empty for a null page.  Of equal payloads
    of at least 1000 bytes the page with the largest id is stored.  ``time_col``
    names a column of ISO 8601 times; without it all pages share one time.
    """
    p = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("payload"),
        (F.coalesce(F.col(time_col).cast("string"), F.lit(CAPTURED_AT)) if time_col else F.lit(CAPTURED_AT)).alias("captured_at"),
    )
    records = _with_originals(p).select(_record().alias("value"))
    records.write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def records(data: memoryview) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """(offset, header fields, block) of every record of an uncompressed archive."""
    raw, at = bytes(data), 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        lines = raw[at:end].decode("utf-8").split(_CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at offset {at}")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield at, fields, data[end + 4 : stop]
        at = stop + 4


def url_key(url: str) -> str:
    """The sort key of an address: host parts reversed, then path and query, in small letters."""
    m = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::\d+)?([^#]*)", url, re.I | re.S)
    host, rest = (m[1], m[2]) if m else ("", url)
    return f"{','.join(reversed(host.lower().split('.')))}){unquote(rest).lower() or '/'}"


def _page(name: str, id_type: pa.DataType) -> object:
    value = name[len("<urn:page:") : -1]
    return None if value == "" else value if pa.types.is_string(id_type) else int(value)


def _read_runs(id_type: pa.DataType, names: list[str]):
    """The captures of each archive, sorted: one run per file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for offset, head, block in records(memoryview(content.as_buffer())):
                    http = bytes(block[:4096]).split(b"\r\n\r\n", 1)[0]
                    revisit = head["WARC-Type"] == "revisit"
                    payload = block[len(http) + 4 :]
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    digest = head["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                    refers = _page(head["WARC-Refers-To"], id_type) if revisit else None
                    rows.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], _page(head["WARC-Record-ID"], id_type), head["WARC-Type"], size, digest, refers, path, offset))
                rows.sort(key=sort_key)
                types = [pa.string(), pa.string(), id_type, pa.string(), pa.int64(), pa.string(), id_type, pa.string(), pa.int64()]
                columns = zip(*rows, strict=True) if rows else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def sort_key(capture: tuple) -> tuple:
    """URL key, time, page (those without an id first) and place."""
    return capture[0], capture[1], capture[2] is not None, capture[2] if capture[2] is not None else 0, capture[7], capture[8]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level and capture."""
    k = len(runs)
    if not k:
        return
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    keys = [(1,) if h is None else (0, *sort_key(h)) for h in heads]
    losers = [-1] * k

    def climb(leaf: int) -> int:
        winner, node = leaf, (leaf + k) // 2
        while node:
            if losers[node] == -1:  # while the tree is filled, the first to come waits
                losers[node] = winner
                return -1
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    best = -1
    for leaf in range(k):
        best = max(best, climb(leaf))
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        keys[best] = (1,) if heads[best] is None else (0, *sort_key(heads[best]))
        best = climb(best)


def _cut_runs(splitters: list[tuple], fields: pa.Schema):
    """(range, sorted piece of a run) for every range a run reaches into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            keys = [sort_key(r) for r in rows]
            cuts = [0, *(i for i in range(1, len(rows)) if keys[i] < keys[i - 1]), len(rows)]
            ranges, pieces = [], []
            for a, b in zip(cuts, cuts[1:], strict=False):
                while a < b:
                    r = bisect.bisect_right(splitters, keys[a])
                    stop = bisect.bisect_left(keys, splitters[r], a, b) if r < len(splitters) else b
                    ranges.append(r)
                    pieces.append([dict(zip(fields.names, x, strict=True)) for x in rows[a:stop]])
                    a = stop
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), pa.array(pieces, pa.list_(pa.struct(list(fields))))], ["range_no", "run"])

    return run


def _merge_range(fields: pa.Schema):
    def run(table: pa.Table) -> pa.Table:
        runs = [[tuple(x[n] for n in fields.names) for x in piece] for piece in table.column("run").to_pylist()]
        merged = list(merge_runs(runs))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*merged, strict=True), fields, strict=True)]
        number = pa.array([table.column("range_no")[0].as_py()] * len(merged), pa.int32())
        return pa.Table.from_arrays([*columns, number, pa.array(range(len(merged)), pa.int64())], [*fields.names, "range_no", "position"])

    return run


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every capture of the archives in a folder, in globally ordered ranges.

    Sorted by (range_no, position) the rows are one list ordered by url_key,
    captured_at and page_id.  Sizes and digests of stored payloads are taken
    from the bytes read, those of revisits from their record.
    """
    ship_package(spark)
    schema = _CAPTURE.format(id=id_type)
    fields = spark.createDataFrame([], schema).toArrow().schema
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = stage(files.mapInArrow(_read_runs(fields.field("page_id").type, fields.names), schema), "warc-runs")
    sample = runs.where(F.pmod(F.xxhash64("archive", "offset"), F.lit(CAPTURES_PER_RANGE)) == 0)
    splitters = sorted(sort_key(tuple(r)) for r in sample.collect())
    pieces = runs.mapInArrow(_cut_runs(splitters, fields), f"range_no int, run array<struct<{schema.replace(' ', ': ').replace(',: ', ', ')}>>")
    return pieces.groupBy("range_no").applyInArrow(_merge_range(fields), f"{schema}, range_no int, position long")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and index them: one row per page."""
    folder = scratch_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    write_archives(pages, folder)
    captures = read_archives(spark, folder, pages.schema["page_id"].dataType.simpleString())
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range_no", "position")
