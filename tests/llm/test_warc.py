import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from skillatlas.llm import queries
from skillatlas.llm.warc import ArchiveFormat, read_archive, write_archive
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.effort import effort
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROLLING_FORMAT = ArchiveFormat(max_file_bytes=4_000)

# Synthetic pages, a third of which have the same payload.
CRAWL_PAGES = [
    (n, f"http://t.test/{n}", "same" if n % 3 == 1 else generate_text(n, n))
    for n in range(2, 150)
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def reference_records(pages: list[tuple]) -> list[tuple]:
    first_page_ids = {}
    for page_id, _, html in sorted(pages):
        first_page_ids.setdefault(html, page_id)
    return [
        (
            i,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if first_page_ids[html] == i
                else ("revisit", first_page_ids[html])
            ),
        )
        for i, _, html in pages
    ]


def files(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.glob("*.warc.gz")}


def test_rolled_files_match_manifest_regardless_of_input_order(spark, tmp_path):
    manifest_df = write_archive(
        create_local_df(spark, CRAWL_PAGES, PAGES_SCHEMA),
        str(tmp_path / "a b"),
        ROLLING_FORMAT,
        5,
    )
    write_archive(
        create_local_df(spark, CRAWL_PAGES[::-1], PAGES_SCHEMA).repartition(7),
        str(tmp_path / "c"),
        ROLLING_FORMAT,
        5,
    )
    warc_files = files(tmp_path / "a b")
    assert warc_files == files(tmp_path / "c") and len(warc_files) > 10
    assert max(map(len, warc_files.values())) <= 4_000 and not list(
        tmp_path.rglob("*.open")
    )
    assert_rows(
        manifest_df.select("file", "bytes", "sha256"),
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in warc_files.items()
        ],
    )
    records_df = read_archive(spark, str(tmp_path / "a b"))
    assert_rows(
        records_df.selectExpr(
            "bigint(id)",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "bigint(refers_to)",
        ),
        reference_records(CRAWL_PAGES),
    )
    record_ids = {row.id: row.record_id for row in records_df.collect()}
    decompressed = b"".join(map(gzip.decompress, warc_files.values()))
    assert decompressed.count(f"WARC-Refers-To: {record_ids['4']}\r\n".encode()) == 48
    first_member = zlib.decompressobj(31).decompress(
        warc_files["part-00000-00000.warc.gz"]
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC/") == 1
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Include a synthetic payload and URL that mimic WARC record framing.
    warc_like_html = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = generate_text(0, 400_000)
    pages = [
        (5, None, None),
        (6, "", ""),
        (None, "x://n", warc_like_html),
        (-9, "x://a b\r\nX: é", warc_like_html),
    ]
    pages += [(1, "x://l", large_html)] * 2 + [(None, "x://u", "unique")]
    write_archive(
        with_conflicting_columns(create_local_df(spark, pages, PAGES_SCHEMA)),
        str(tmp_path),
        ROLLING_FORMAT,
    )
    records_df = read_archive(spark, str(tmp_path))
    assert records_df.select("record_id").distinct().count() == len(pages)
    assert_rows(
        records_df.selectExpr(
            "id", "url", "refers_to", "payload_digest", "string(payload)"
        ),
        [
            ("5", "about:blank", None, digest(""), ""),
            ("6", "about:blank", "5", digest(""), None),
            (
                "-9",
                "x://a%20b%0D%0AX:%20%C3%A9",
                None,
                digest(warc_like_html),
                warc_like_html,
            ),
            (None, "x://n", "-9", digest(warc_like_html), None),
            ("1", "x://l", None, digest(large_html), large_html),
            ("1", "x://l", "1", digest(large_html), None),
            (None, "x://u", None, digest("unique"), "unique"),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, "x://a", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_archive(
        create_local_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        ArchiveFormat(min_revisit_bytes=3),
    )
    assert_rows(
        read_archive(spark, str(tmp_path))
        .where("record_type = 'revisit'")
        .select("id"),
        [("3",)],
    )


@pytest.mark.parametrize("min_revisit_bytes, stored", [(4, 1), (5, 60)])
def test_duplicate_payload_can_span_all_shards(
    spark, tmp_path, min_revisit_bytes, stored
):
    pages_df = create_local_df(
        spark, [(n, "x://a", "same") for n in range(60)], PAGES_SCHEMA
    )
    archive_format = ArchiveFormat(min_revisit_bytes=min_revisit_bytes)
    assert write_archive(pages_df, str(tmp_path), archive_format, shards=6).count() == 6
    records_df = read_archive(spark, str(tmp_path))
    assert_rows(
        records_df.selectExpr("string(payload)", "payload_bytes", "refers_to"),
        [("same", 4, None)] * stored + [(None, 4, "0")] * (60 - stored),
    )


def test_hot_payload_is_shuffled_only_to_its_first_shard(spark, tmp_path):
    html = generate_text(0, 20_000)
    pages_df = create_local_df(
        spark, [(n, "x://a", html) for n in range(60)], PAGES_SCHEMA
    )
    with effort(spark) as dedup_metrics:
        write_archive(pages_df, str(tmp_path / "a"), shards=6)
    with effort(spark) as baseline_metrics:
        write_archive(
            pages_df, str(tmp_path / "b"), ArchiveFormat(min_revisit_bytes=1 << 30), 6
        )
    assert 0 < dedup_metrics.bytes_shuffled < baseline_metrics.bytes_shuffled / 4


def test_read_rejects_uncommitted_or_corrupt_archive(spark, tmp_path):
    pages_df = create_local_df(spark, CRAWL_PAGES, PAGES_SCHEMA)
    write_archive(pages_df, str(tmp_path), shards=3)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))
    # Simulate a job that failed before committing its manifest.
    next(tmp_path.glob("manifest-*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(pages_df, str(tmp_path), shards=1)
    assert read_archive(spark, str(tmp_path)).count() == len(CRAWL_PAGES)

    warc_path = tmp_path / "part-00000-00000.warc.gz"
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"1970", b"1971"))
    )
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path)).count()
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"same", b"sane"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).count()


def test_empty_input_round_trips(spark, tmp_path):
    assert (
        collect_rows(
            write_archive(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        )
        == []
    )
    assert collect_rows(read_archive(spark, str(tmp_path))) == []


def test_sample_pages_round_trip(spark, sample_dir, sample):
    pages = [(row["page_id"], row["url"], row["html"]) for row in sample("pages")]
    assert_rows(
        queries.archived_pages(spark, sample_dir).drop("file"), reference_records(pages)
    )
