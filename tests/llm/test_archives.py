"""Conversion of ARC archives, on small made-up ones."""

import os
import tempfile

from txnlake.llm.warc import convert_archives, read_warc

BLOCKS = {1: b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n",
          2: b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
PAGE = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def write_archive(path, version, records):
    more = b"200 - - 0 a.arc " if version == 2 else b""
    data = b"filedesc://a.arc 0.0.0.0 19970101000000 text/plain " + more + b"%d\n" % len(BLOCKS[version]) + BLOCKS[version]
    for url, mime, block in records:
        data += b"\n%s 192.0.2.1 19970203040506 %s %s%d\n%s" % (url, mime, more, len(block), block)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def converted(spark, root):
    damage = convert_archives(spark, f"{root}/arc", f"{root}/warc").collect()
    return {r.headers["warc-target-uri"]: r for r in read_warc(spark, f"{root}/warc").collect()}, damage


def test_archives_of_one_name_keep_all_pages(spark):
    root = tempfile.mkdtemp(prefix="archives-")
    same, other = PAGE + b"a" * 200, PAGE + b"b" * 200
    write_archive(f"{root}/arc/day=1/a.arc", 1, [(b"http://x/1", b"text/html", same), (b"http://x/a b", b"text/html", PAGE)])
    write_archive(f"{root}/arc/day=2/a.arc", 2, [(b"http://x/2", b"text/html", other), (b"http://x/3", b"text/html", same),
                                                 (b"dns:x", b"text/dns", b"19970203\nx. 1 IN A 192.0.2.1\n"), (b"ftp://x/f", b"text/plain", b"hello")])
    found, damage = converted(spark, root)
    assert not damage
    assert {url: (r.headers["warc-type"], r.headers["content-type"].split(";")[0]) for url, r in found.items()} == {
        "http://x/1": ("response", "application/http"), "http://x/a b": ("response", "application/http"),
        "http://x/2": ("response", "application/http"), "http://x/3": ("revisit", "application/http"),
        "dns:x": ("response", "text/dns"), "ftp://x/f": ("resource", "text/plain")}
    assert bytes(found["http://x/2"].block) == other and bytes(found["ftp://x/f"].block) == b"hello"
    assert found["http://x/3"].headers["warc-refers-to"] == found["http://x/1"].headers["warc-record-id"]
    assert found["http://x/1"].headers["warc-date"] == "1997-02-03T04:05:06Z"
    assert len({r.headers["warc-record-id"] for r in found.values()}) == 6


def test_damaged_archives_are_read_up_to_the_damage(spark):
    """Deliberately cut and senseless files."""
    root = tempfile.mkdtemp(prefix="archives-")
    write_archive(f"{root}/arc/cut.arc", 1, [(b"http://x/1", b"text/html", PAGE), (b"http://x/2", b"text/html", PAGE)])
    os.truncate(f"{root}/arc/cut.arc", os.path.getsize(f"{root}/arc/cut.arc") - 5)
    for name, content in (("junk.arc", b"\0junk\n"), ("empty.arc", b""), ("broken.arc.gz", b"\x1f\x8b\x08\0broken")):
        with open(f"{root}/arc/{name}", "wb") as out:
            out.write(content)
    found, damage = converted(spark, root)
    assert set(found) == {"http://x/1"}
    assert {(r.archive.rsplit("/", 1)[1], r.position) for r in damage} == {("cut.arc", 1), ("junk.arc", 0), ("broken.arc.gz", 0)}
