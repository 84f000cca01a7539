import gzip
import io
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pytest

from ledgerloom.llm import web_archive
from ledgerloom.llm.web_archive import archive_pages, build_index, find_captures, near_ranges, parse_record, read_records, url_key, warc_record, write_archives

SCHEMA = "page_id long, url string, html string, row int, sha string, line string"
#: Made-up pages: missing, odd and very long URLs and texts, and several pages under one URL.
URLS = [None, "", "http://a.example/x", "http://a.example/x", "https://www.b.example:8080/p?q=1 2", "http://[broken", "no url", "http://é.example/ü\r\nX: 1", "http://c.example/" + "y" * 3000, "http://c.example/" + "y" * 3001]
TEXTS = [None, "", "one", "two", "one", "\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "ÄÖ 漢字 😀", "one", "%0D%0A"]


def table(spark, rows):
    return spark.createDataFrame([(i, u, t, 1, "s", "l") for i, u, t in rows], SCHEMA).repartition(3)


def digest(text):
    return b32encode(sha1((text or "").encode()).digest()).decode()


def test_url_keys_sort_a_site_together():
    assert url_key("HTTP://www.Example.com/A?b=c#d") == "com,example,www)/A?b=c"
    assert url_key("http://a.example:81") == "example,a:81)/"
    assert len({url_key(u) for u in URLS[-2:]}) == 2 and all(" " not in url_key(u) and len(url_key(u)) < 400 for u in URLS)


def test_round_trip(spark, scratch):
    rows = list(zip(range(10), URLS, TEXTS, strict=True))
    found = {r["page_id"]: r for r in archive_pages(table(spark, rows), scratch, payloads=True).collect()}
    assert len(found) == 10
    for i, url, text in rows:
        first = min(j for j, _, t in rows if (t or "") == (text or ""))
        r, payload = found[i], (text or "").encode()
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(payload), digest(text))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert (None if r["payload"] is None else bytes(r["payload"])) == (payload if first == i else None)
    members = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch, "archives").glob("*.warc.gz"))
    assert members.count(b"WARC/1.1\r\nWARC-Type: ") == 10


def test_search_by_url_over_many_blocks(spark, scratch):
    """With blocks of two lines, and one URL that holds a third of the pages."""
    rows = [(i, "http://hot.example/" if i % 3 == 0 else f"http://s{i % 7}.example/{i}", f"t{i}") for i in range(90)]
    captures = write_archives(table(spark, rows), f"{scratch}/archives")
    index = build_index(captures, f"{scratch}/index", block_lines=2)
    assert len(index.firsts) >= 45 and index.firsts == sorted(index.firsts)
    wanted = table(spark, [(0, u, "") for u in ("http://hot.example/", "http://hot.example/", "http://s1.example/1", "http://none.example/")])
    got = read_records(find_captures(index, wanted.select("url")), f"{scratch}/archives").collect()
    assert Counter(r["page_id"] for r in got) == Counter([*range(0, 90, 3), 1])


def test_repeated_rows_small_payloads_and_empty_tables(spark):
    rows = [(5, "u", "same")] * 3 + [(None, None, "same"), (7, "u", "a"), (8, "u", "a")]
    found = archive_pages(table(spark, rows), least_bytes=2).collect()
    kinds = Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in found)
    assert kinds == {(5, "response", None): 1, (5, "revisit", 5): 2, (None, "revisit", 5): 1, (7, "response", None): 1, (8, "response", None): 1}
    assert archive_pages(table(spark, [])).count() == 0


def test_damaged_payloads_are_found():
    good = warc_record(1, "u", b"abc", "2020-01-01T00:00:00Z", False, None)
    bad = io.BytesIO(gzip.decompress(good).replace(b"abc", b"abd")).read()
    assert parse_record(good)["payload"] == b"abc"
    with pytest.raises(ValueError):
        parse_record(gzip.compress(bad))


def test_far_ranges_are_read_apart():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 20 + web_archive.GAP, 5), ("b", 0, web_archive.READ), ("b", web_archive.READ, 1)]
    assert list(map(len, near_ranges(iter(places)))) == [2, 1, 1, 1]
