"""Write web pages to WARC archives with an index, and read chosen records back.

Each record is a gzip member of its own, so it can be read without the rest of the file. The
index, a Parquet table, comes first in every read: the chosen records are sorted by file and
offset, and ranges that lie close together are fetched in one request.

Pages with equal payloads are stored once. The others become revisit records that refer to it.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm.columns import map_texts
from edrlens.llm.shared_files import locate, new_file

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, path string, offset long, length long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return b32encode(sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id, url, payload: bytes, digest: str, original: int | None, captured: str) -> bytes:
    """One record. A revisit keeps the reply's headers, so the payload's length stays known."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if original is not None else head + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {captured}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=_URL_CHARACTERS)}")
    fields.append(f"WARC-Payload-Digest: sha1:{digest}")
    if original is not None:
        fields += [f"WARC-Refers-To: {_name(original)}", f"WARC-Profile: {_SAME_PAYLOAD}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


#: Printable ASCII stays as it is in addresses.
_URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def write_archives(
    pages: DataFrame,
    folder: str,
    index: str,
    same_from: int = 0,
    level: int = 3,
    captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write ``pages`` (page_id, url, html) as archives in ``folder`` and their ``index`` table.

    NULL html is an empty payload. Of equal payloads of at least ``same_from`` bytes the one
    with the largest ``page_id`` is stored, also when its id repeats. ``captured`` is the date
    that all records carry.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))

    def digests():
        return lambda texts: {
            "digest": [payload_digest((t or "").encode()) for t in texts.to_pylist()], "html": texts.cast(pa.string())
        }

    added = {"digest": T.StringType(), "html": T.StringType()}
    known = map_texts(rows, digests, added, ["page_id", "url"], "html")
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    sizes = map_texts(rows, lambda: lambda texts: {"digest": digests()(texts)["digest"]}, {"digest": T.StringType()}, ["page_id"], "html")
    originals = sizes.groupBy("digest").agg(F.max("page_id").alias("original"))
    planned = known.join(originals, "digest").select(
        "page_id", "url", "html", "digest", F.when((size >= same_from) & (F.col("page_id") != F.col("original")), F.col("original")).alias("original")
    )

    def run(batches):
        file, path, offset = None, None, 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if file is None:
                    path, system, local = new_file(folder, ".warc.gz")
                    file = system.open_output_stream(local, compression=None)
                record = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["original"], captured)
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                packed = packer.compress(record) + packer.flush()
                file.write(packed)
                found.append({"page_id": row["page_id"], "url": row["url"], "digest": row["digest"], "path": path, "offset": offset, "length": len(packed)})
                offset += len(packed)
            if found:
                yield pa.RecordBatch.from_pylist(found, _INDEX_SCHEMA)
        if file is not None:
            file.close()

    planned.mapInArrow(run, INDEX).write.parquet(index)


_INDEX_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())
])
_RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _page_id(name: str | None) -> int | None:
    """The id in a record's name."""
    return int(name[len("<urn:page:") : -1]) if name and name != _name(None) else None


def parse_record(packed: bytes) -> dict:
    """The fields of one record. A stored payload that does not match its digest is an error."""
    raw = zlib.decompress(packed, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == "response"
    if stored and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")), "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest, "payload": payload if stored else None,
    }


def _together(rows: list[dict], gap: int, most: int):
    """Runs of sorted records that are worth fetching at once."""
    run: list[dict] = []
    for row in rows:
        if run and (row["path"] != run[0]["path"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + gap
                    or row["offset"] + row["length"] > run[0]["offset"] + most):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, payloads: bool = True, gap: int = 64 << 10, most: int = 2 << 20) -> DataFrame:
    """The records that the rows of ``index`` point to.

    Ranges at most ``gap`` bytes apart are fetched together, up to ``most`` bytes at a time. A
    task reads about ``8 * most`` bytes; index rows are small, so their own size says nothing.
    Revisits have no payload of their own, but its size and digest.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def run(batches):
        opened = None
        for batch in batches:
            for rows in _together(batch.to_pylist(), gap, most):
                if opened is None or opened[0] != rows[0]["path"]:
                    system, local = locate(rows[0]["path"])
                    opened = rows[0]["path"], system.open_input_file(local)
                start = rows[0]["offset"]
                data = memoryview(opened[1].read_at(rows[-1]["offset"] + rows[-1]["length"] - start, start))
                records = [parse_record(data[r["offset"] - start : r["offset"] - start + r["length"]]) for r in rows]
                if not payloads:
                    for record in records:
                        record["payload"] = None
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + size // (8 * most)
    ordered = index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(run, schema)
