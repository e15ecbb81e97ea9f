"""Small ARC files, made up by hand, converted to WARC and read back."""

import gzip
import io

from eventide.llm import web_archives
from eventide.llm.web_archives import sha1_base32

# Made-up archives: the first of version 1, with a page that has no HTTP headers, the second of version 2.
VERSION_1 = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
VERSION_2 = b"2 0 made-up\nURL and nine more fields\n"


def _http(number, payload, sep=b"\r\n"):
    return sep.join([b"HTTP/1.0 200 OK", b"X-Record-Number: %d" % number, b"", payload])


def _arc(version, records):
    long = version.startswith(b"2")
    more = b" 200 - - 0 a.arc" if long else b""
    out = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s" % (more, len(version), version)]
    out += [b"%s 192.0.2.7 %s text/html%s %d\n%s" % (url, date, more, len(c), c) for url, date, c in records]
    return b"\n".join(out) + b"\n"


def _write(folder, files):
    folder.mkdir()
    for name, data in files.items():
        (folder / name).write_bytes(data)
    return str(folder)


def test_archives_are_converted_and_read_back(spark, tmp_path):
    page = "<p>Ä漢\r\n\r\nWARC/1.1\n</p>".encode()
    first = _arc(VERSION_1, [(b"http://a.example/x y", b"20260302010203", _http(7, page)),
                             (b"http://a.example/raw", b"2001", b"\x00\xff no HTTP"),
                             (b"http://a.example/empty", b"20260302010203", _http(5, b""))])
    second = _arc(VERSION_2, [(b"http://b.example/", b"20260302010204", _http(3, page, b"\n")),
                              (b"http://b.example/long", b"20260302010204", _http(4, b"x" * 9_000_000)),
                              (b"http://b.example/none", b"20260302010204", _http(6, b"")),
                              (b"http://b.example/again", b"20260302010204", _http(9, page))])
    arc = _write(tmp_path / "arc", {"a.arc": first, "b.arc.gz": gzip.compress(second), "c.arc": b""})
    web_archives.convert_archives(spark, arc, str(tmp_path / "warc"))
    found = {r.number: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {n: (r.record_type, r.refers_to) for n, r in found.items()} == {
        3: ("response", None), 7: ("revisit", 3), 9: ("revisit", 3), 4: ("response", None),
        5: ("response", None), 6: ("revisit", 5), None: ("resource", None)}
    assert found[7].url == "http://a.example/x y" and found[7].date == "2026-03-02T01:02:03Z"
    assert found[None].date == "2001-01-01T00:00:00Z" and bytes(found[None].payload) == b"\x00\xff no HTTP"
    assert bytes(found[3].payload) == page and found[7].payload is None
    for number, payload in {3: page, 7: page, 9: page, 4: b"x" * 9_000_000, 5: b"", 6: b""}.items():
        assert (found[number].payload_bytes, found[number].payload_digest) == (len(payload), sha1_base32(payload))
    assert len({r.record_id for r in found.values()}) == len(found)


def test_archives_without_records_give_none(spark, tmp_path):
    arc = _write(tmp_path / "arc", {"a.arc": _arc(VERSION_1, [])})
    web_archives.convert_archives(spark, arc, str(tmp_path / "warc"))
    assert web_archives.read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_damaged_header_lines_are_skipped():
    # A deliberately broken line between two records.
    records = [(b"http://a.example/", b"20260302010203", b"one\n"), (b"http://b.example/", b"20260302010203", b"two")]
    data = _arc(VERSION_1, records).replace(b"one\n", b"one\n\n no header line\n")
    assert [c for _, c in web_archives.arc_records(io.BytesIO(data))] == [b"one\n", b"two"]
