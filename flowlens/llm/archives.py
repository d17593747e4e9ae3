"""Web archives: converts the older ARC format to WARC, and reads and writes WARC.

An ARC file opens with a block that names its version.  The version tells which fields a record's
header line has, the last of them is the length of what follows.  Conversion adds what ARC lacks:
record identifiers, ISO times, record types and payload digests.  Of captures with the same payload
only the latest keeps it, and the others become revisits of that one.

Archives are compressed with gzip, as usual, so Spark reads each file in one task from start to end.
Files are streamed: a task holds one record at a time and a batch of results, however large the file is.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.relational import sized_broadcast

#: Fields of a record's header line in each version of ARC.  The address may hold blanks, the others don't.
ARC_FIELDS = {1: "uri ip date mime length".split(), 2: "uri ip date mime status checksum location offset file length".split()}
#: Where Spark cuts a file into rows.  The cuts are undone before parsing, so they only have to be frequent.
ARC_CUT, WARC_CUT = "\nhttp", "\r\nWARC/"
#: Payloads below this size are kept in every capture.
LEAST_REVISIT = 1000
BATCH_BYTES = 8_000_000
#: How archives are written; more compression takes about twice as long and saves a tenth of the space.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
RECORD = "record_id string, type string, uri string, date string, ip string, mime string, payload_bytes long, payload_digest string"
BODY = "head binary, payload binary"
REVISIT = "refers_to string, refers_to_uri string, refers_to_date string"

Entry = dict[str, object]


class _Joined(io.RawIOBase):
    """The bytes of consecutive pieces as one stream."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, room: memoryview) -> int:
        while not self.rest:
            if (piece := next(self.pieces, None)) is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(room), len(self.rest))
        room[:n] = self.rest[:n]
        self.rest = self.rest[n:]
        return n


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Head and payload of an HTTP response; anything else is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def arc_entries(stream: io.BufferedReader, file: str) -> Iterator[Entry]:
    """The captures of one ARC file of either version.

    Lines that are no header line are skipped, so reading goes on after a damaged record.  A record that the file cuts
    short keeps what is there.
    """
    fields, place = ARC_FIELDS[1], 0
    while line := stream.readline():
        start, place = place, place + len(line)
        text = line.decode(errors="replace").strip()
        opening = text.startswith("filedesc:")
        values = text.rsplit(" ", 1) if opening else text.rsplit(" ", len(fields) - 1)
        if len(values) != (2 if opening else len(fields)) or not values[-1].isdecimal():
            continue
        block = stream.read(int(values[-1]))
        place += len(block)
        if opening:
            fields = ARC_FIELDS.get(int(found[0]) if (found := re.match(rb"\d+", block)) else 1, ARC_FIELDS[2])
            continue
        given = dict(zip(fields, values))
        head, payload = http_parts(block)
        date = given["date"].ljust(14, "0")
        yield {"record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{start}').urn}>", "type": "response" if head else "resource",
               "uri": given["uri"], "date": re.sub(r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"\1-\2-\3T\4:\5:\6Z", date), "ip": given["ip"], "mime": given["mime"],
               "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "head": head, "payload": payload}


def warc_entries(stream: io.BufferedReader, file: str) -> Iterator[Entry]:
    """The records of one WARC file; those without a payload of their own keep the size and digest that they state."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        given = {}
        while line := stream.readline().decode(errors="replace").strip():
            name, _, value = line.partition(":")
            given[name.lower()] = value.strip()
        block = stream.read(int(given.get("content-length", 0)))
        head, payload = http_parts(block)
        size, digest = given.get("x-payload-length"), given.get("warc-payload-digest", "").rpartition(":")[2]
        yield {"record_id": given.get("warc-record-id"), "type": given.get("warc-type"), "uri": given.get("warc-target-uri"), "date": given.get("warc-date"),
               "ip": given.get("warc-ip-address"), "mime": given.get("content-type"), "payload_bytes": int(size or len(payload)), "payload_digest": digest or None,
               "head": head, "payload": payload, "refers_to": given.get("warc-refers-to"), "refers_to_uri": given.get("warc-refers-to-target-uri"),
               "refers_to_date": given.get("warc-refers-to-date")}


def _entries(spark: SparkSession, path: str, cut: str, parse: Callable[[io.BufferedReader, str], Iterator[Entry]], schema: str) -> DataFrame:
    """What ``parse`` finds in each file under ``path``, with the columns of ``schema``."""
    columns = [part.split()[0] for part in schema.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist())

    def restored(rows: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
        yield next(rows)[1]
        for _, piece in rows:
            yield cut.encode() + piece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for file, rows in groupby(pieces(batches), key=lambda row: row[0]):
            for entry in parse(io.BufferedReader(_Joined(restored(rows)), 1 << 17), file):
                held.append({c: entry[c] for c in columns})
                size += 500 + sum(len(entry[c]) for c in ("head", "payload") if c in columns)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, kinds)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, kinds)

    kinds = pa.schema([(part.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]]) for part in schema.split(", ")])
    rows = spark.read.text(path, lineSep=cut).select(F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("piece"))
    return rows.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """The captures in the ARC files under ``path``; ``bodies`` adds the HTTP ``head`` and the ``payload``.

    Converting the same files again gives the same identifiers.  Dates have the form that WARC needs.
    """
    return _entries(spark, path, ARC_CUT, arc_entries, f"{RECORD}, {BODY}" if bodies else RECORD)


def read_warc(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """The records in the WARC files under ``path``; revisits have no payload, but its size and digest."""
    return _entries(spark, path, WARC_CUT, warc_entries, f"{RECORD}, {REVISIT}, {BODY}" if bodies else f"{RECORD}, {REVISIT}")


def convert_arc(spark: SparkSession, source: str, target: str, least_revisit: int = LEAST_REVISIT) -> None:
    """Write the captures in the ARC files under ``source`` as WARC files to the new folder ``target``.

    Among captures with the same payload of ``least_revisit`` bytes or more the latest, and among those the one with the
    last identifier, keeps it.
    """
    last = F.max(F.struct("date", "record_id", "uri")).alias("last")
    # the sources are read twice, so that payloads need not be shuffled to find the equal ones
    kept = (read_arc(spark, source, bodies=False).where(F.col("payload_bytes") >= least_revisit).groupBy("payload_digest").agg(last, F.count("*").alias("n"))
            .where("n > 1").select("payload_digest", "last"))
    kept, _ = sized_broadcast(kept)
    records = read_arc(spark, source).join(kept, "payload_digest", "left")
    again = (F.col("payload_bytes") >= least_revisit) & (F.col("last.record_id") != F.col("record_id"))
    write_warc(records.withColumns({"type": F.when(again, "revisit").otherwise(F.col("type")), "refers_to": F.when(again, F.col("last.record_id")),
                                    "refers_to_uri": F.when(again, F.col("last.uri")), "refers_to_date": F.when(again, F.col("last.date"))}), target)


def write_warc(records: DataFrame, target: str) -> None:
    """Write records with the columns that ``read_warc`` gives; revisits are written without their payload."""
    revisit, http = F.col("type") == "revisit", F.length("head") > 0
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value)  # NULL fields are left out

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", "type"), field("WARC-Record-ID", "record_id"), field("WARC-Date", "date"), field("WARC-Target-URI", "uri"),
        field("WARC-IP-Address", "ip"), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        field("WARC-Refers-To", "refers_to"), field("WARC-Refers-To-Target-URI", "refers_to_uri"), field("WARC-Refers-To-Date", "refers_to_date"),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))), field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    lines = records.select(F.concat(head.cast("binary"), block, F.lit(b"\r\n")).cast("string"))
    lines.write.options(**GZIP).text(target, lineSep="\r\n")
