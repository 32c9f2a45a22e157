"""Archives written and read back; all pages are made up for the tests."""

import hashlib
import random

import pytest

from markloom.llm import web_archive

SCHEMA = "page_id long, url string, html string, payload string, content string, name string"


def table(spark, rows):
    """Pages with extra columns whose names the writer uses itself."""
    return spark.createDataFrame([(*r, "p", "c", "n") for r in rows], SCHEMA)


def page(i, n):
    rng = random.Random(i)
    items = "".join(f'<li class="entry"><a href="/{rng.random()}">{rng.random()}</a></li>' for _ in range(n))
    return f"<!DOCTYPE html><html><body><ul>{items}</ul></body></html>"


ODD = [
    (900, None, None), (901, "", ""), (902, "http://a.example/ä b\r\nWARC-Type: metadata", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
    (903, "http://a.example/long", "<p>" * 1_000_000), (None, "http://a.example/none", "no number"), (904, "http://a.example/", "s" * 999),
    (905, "http://a.example/", "s" * 999), (906, "u", "t" * 1000), (907, "v", "t" * 1000), (907, "v", "t" * 1000), (None, "w", "t" * 1000),
]


def expected(rows):
    last = {}
    for number, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if number is None else number)
    out = []
    for number, _, html in rows:
        payload = (html or "").encode()
        again = len(payload) >= 1000 and last[html] not in (-1, number)
        out.append((
            number, "revisit" if again else "response", len(payload), hashlib.sha1(payload).hexdigest(),
            last[html] if again else None, None if again else payload,
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("archive_bytes", [1 << 30, 200_000])
def test_archives_return_every_page_and_store_equal_payloads_once(spark, scratch_dir, monkeypatch, archive_bytes):
    monkeypatch.setattr(web_archive, "CROWD", 5)
    rows = [(i, f"http://site.example/{i}", page(i % 150, i % 40 + 30)) for i in range(200)] + ODD
    rows += [(1000 + i, None, "crowded " * 200) for i in range(20)]
    written = web_archive.write_archives(table(spark, rows).repartition(2), scratch_dir, archive_bytes).collect()
    assert sum(r["records"] for r in written) == len(rows)
    assert archive_bytes == 1 << 30 or len(written) > 2
    got = web_archive.read_archives(spark, scratch_dir).drop("url").select(
        "page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"
    ).collect()
    assert sorted(((*r[:5], r[5] and bytes(r[5]) if r[5] is not None else None) for r in got), key=str) == expected(rows)


def test_the_dictionary_leads_the_archive_and_saves_space():
    records = [page(i, 5).encode() for i in range(2000)]
    dictionary = web_archive.build_dictionary(records)

    def size(**options):
        packer = web_archive.zstandard.ZstdCompressor(**options)
        return sum(len(packer.compress(r)) for r in records)

    assert size(dict_data=dictionary) < 0.8 * size()


def test_archives_open_with_a_dictionary_frame_that_other_readers_skip(spark, scratch_dir):
    rows = [(i, None, page(i, 20)) for i in range(300)]
    name = web_archive.write_archives(table(spark, rows).coalesce(1), scratch_dir).first()["name"]
    with open(f"{scratch_dir}/{name}", "rb") as f:
        head = f.read(12)
    assert head[:4] == b"\x5d\x2a\x4d\x18" and head[8:] == b"\x37\xa4\x30\xec"


def test_no_pages_give_no_archive(spark, scratch_dir):
    assert web_archive.write_archives(table(spark, []), scratch_dir).count() == 0
    assert web_archive.read_archives(spark, scratch_dir).count() == 0
