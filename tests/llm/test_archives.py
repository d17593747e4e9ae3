"""ARC files made up for the tests, converted to WARC and read again."""

import gzip
import hashlib

from pyspark.sql import functions as F

from flowlens.llm.archives import convert_arc, read_arc, read_warc

OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"<p>" + b"same text " * 200
#: Payloads that could be mistaken for the start of another record.
TRAPS = [b"a\nhttp://x.example/ 1.2.3.4 20200101000000 text/html 5\nhello", b"b\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc", b"\nhttp", b"\r\nWARC/",
         bytes(range(256)) * 5, b"", b"\n", b"x" * 3_000_000]


def arc_file(path, version: int, records: list[tuple[str, str, bytes]]) -> None:
    about = f"{version} 0 Test\nURL ...\n\n".encode()
    more = " 200 - - 0 file.arc" if version == 2 else ""
    parts = [f"filedesc://{path.name} 0.0.0.0 20200101000000 text/plain{more} {len(about)}\n".encode() + about]
    parts += [f"{uri} 1.2.3.4 {date} text/html{more} {len(block)}\n".encode() + block + b"\n" for uri, date, block in records]
    path.write_bytes(b"".join(gzip.compress(part) for part in parts))


def test_arc_files_become_warc_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    first = [("http://a.example/1", "20200101000000", OK + LONG), ("http://a.example/with blank", "20200103", OK + LONG), ("dns:a.example", "20200101000001", b"1.2.3.4"),
             ("http://a.example/short", "20200101000000", OK + b"short"), ("http://b.example/short", "20200101000000", OK + b"short")]
    second = [("http://b.example/1", "20200102000000", OK + LONG), *((f"http://t.example/{k}", f"20210101{k:06}", OK + trap) for k, trap in enumerate(TRAPS))]
    arc_file(tmp_path / "old" / "a.arc.gz", 1, first)
    arc_file(tmp_path / "old" / "b.arc.gz", 2, second)
    convert_arc(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    got = {r.uri: r for r in read_warc(spark, str(tmp_path / "new")).collect()}
    assert set(got) == {uri for uri, _, _ in first + second}
    assert len({r.record_id for r in got.values()}) == len(got)
    kept = got["http://a.example/with blank"]
    for uri, date, block in first + second:
        r, payload = got[uri], block.removeprefix(OK)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.date.startswith(f"{date[:4]}-{date[4:6]}-{date[6:8]}T") and r.date.endswith("Z")
        again = payload == LONG and uri != kept.uri
        assert r.type == ("revisit" if again else "resource" if uri.startswith("dns") else "response")
        assert r.payload == (b"" if again else payload)
        assert (r.refers_to, r.refers_to_uri, r.refers_to_date) == ((kept.record_id, kept.uri, "2020-01-03T00:00:00Z") if again else (None, None, None))


def test_damaged_and_empty_arc_files(spark, tmp_path):
    path = tmp_path / "c.arc.gz"
    arc_file(path, 1, [("http://a.example/", "20200101000000", OK + b"whole")])
    data = gzip.decompress(path.read_bytes())
    path.write_bytes(gzip.compress(data + b"no header line\n\nhttp://b.example/ 1.2.3.4 20200101000000 text/html 900\n" + OK + b"cut sho"))
    (tmp_path / "d.arc.gz").write_bytes(gzip.compress(b""))
    got = read_arc(spark, str(tmp_path)).select("uri", F.col("payload").cast("string")).collect()
    assert sorted(map(tuple, got)) == [("http://a.example/", "whole"), ("http://b.example/", "cut sho")]
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "d.arc.gz").write_bytes(gzip.compress(b""))
    convert_arc(spark, str(tmp_path / "none"), str(tmp_path / "new"))
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
