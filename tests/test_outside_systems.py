"""Tests for feed downloads, database import and the CLI. All feeds are synthetic local files."""

from datetime import timedelta
from itertools import count, islice
from threading import Event

import pytest

from newsloom.cli import main
from newsloom.jobs import upkeep
from newsloom.schemas import CATEGORY_GROUPS, CORE_TABLES, NEWS, PAYLOADS, RAW_RESPONSES
from newsloom.sources import decoding, fetch
from newsloom.sources.warehouse import Warehouse
from newsloom.streaming.polls import FEED_OUTAGES
from tests.compare import assert_rows
from tests.odd_tables import NOON, make_df, rss, make_rss_item

CYRILLIC = '<?xml version="1.0" encoding="windows-1251"?><rss>Мир</rss>'
# (raw bytes, header charset, expected text, expected encoding)
DECODING_CASES = [
    (f"\ufeff{CYRILLIC}\r\n".encode(), None, f"\ufeff{CYRILLIC}\r\n", "utf-8"),
    (CYRILLIC.encode("windows-1251"), "no-such-charset", CYRILLIC, "windows-1251"),
    (f" \n{CYRILLIC}".encode("windows-1251"), None, f" \n{CYRILLIC}", "windows-1251"),
    (CYRILLIC.encode("koi8-r"), "KOI8-R", CYRILLIC, "koi8-r"),
    ("Мир".encode(), "CP1251", "РњРёСЂ", "windows-1251"),
    ("<rss>Мир</rss>".encode("utf-16"), None, "<rss>Мир</rss>", "utf-16"),
    (b"caf\xe9", "latin-1", "café", "iso-8859-1"),
    (b"caf\xe9", None, "caf\ufffd", "utf-8"),
    (b"\xed\xa0\x80", "UTF-8", "\ufffd" * 3, "utf-8"),
    (b"\x98", "windows-1251", "\ufffd", "windows-1251"),
    (
        b"<?xml encoding='hex'?>\xff",
        "unicode_escape",
        "<?xml encoding='hex'?>\ufffd",
        "utf-8",
    ),
    (b"+2AA-", "utf-7", "\ufffd", "utf-7"),
    (b"", "koi8-r", "", "koi8-r"),
    (b"", "\0", "", "utf-8"),
]


@pytest.mark.parametrize(
    ("content", "charset", "text", "encoding"), DECODING_CASES, ids=count()
)
def test_decoding_prefers_header_then_utf8_then_xml_declaration(
    content, charset, text, encoding
):
    assert decoding.decode_body(content, charset) == (text, encoding)


def test_stored_and_downloaded_responses_decode_identically(spark, tmp_path):
    rows = [(n, "feed", NOON, *case[:2], None) for n, case in enumerate(DECODING_CASES)]
    failed_row = (-1, "feed", NOON, None, None, "timeout")
    decoded = decoding.feed_decode(
        spark.createDataFrame([*rows, failed_row], RAW_RESPONSES.ddl)
    )
    assert decoded.dtypes[:5] == list(PAYLOADS.columns.items())
    expected = [
        (n, text, None, encoding, len(raw))
        for n, (raw, _, text, encoding) in enumerate(DECODING_CASES)
    ]
    actual = decoded.drop("source_url", "fetched_at")
    assert_rows(actual, [*expected, (-1, None, "timeout", None, None)])
    (tmp_path / "feed").write_bytes(CYRILLIC.encode("windows-1251"))
    assert fetch.download((tmp_path / "feed").as_uri(), 5, ["file"]) == CYRILLIC


def test_large_bodies_are_emitted_intact_in_bounded_batches():
    max_bytes = 2**20
    sizes = [10, 300_000, 700_000, 5_000_000] * 15
    started = []

    def fake_fetch(feed):
        started.append(feed)
        return {**feed, "body": "я" * (sizes[feed["poll_id"]] // 2)}

    received_sizes = {}
    responses = fetch.fetch_as_completed(
        fake_fetch, ({"poll_id": n} for n in range(len(sizes)))
    )
    for batch in fetch.batch_responses(responses, max_bytes):
        assert batch.nbytes <= max_bytes + 2**10 or len(batch) == 1
        received_sizes |= {
            row["poll_id"]: len(row["body"].encode()) for row in batch.to_pylist()
        }
        assert len(started) - len(received_sizes) <= fetch.DOWNLOADS_PER_TASK
    assert received_sizes == dict(enumerate(sizes))


def test_stalled_download_does_not_block_others():
    release_event = Event()

    def fake_fetch(feed):
        return feed if feed["poll_id"] or release_event.wait(30) else None

    responses = fetch.fetch_as_completed(
        fake_fetch, ({"poll_id": n} for n in range(100))
    )
    assert {feed["poll_id"] for feed in islice(responses, 99)} == set(range(1, 100))
    release_event.set()
    assert list(responses) == [{"poll_id": 0}]


def test_fetch_returns_rows_for_successful_and_failed_downloads(spark, tmp_path):
    bodies = {"лента.xml": " \ufeffМир\r\n" * 50_000, "empty.xml": ""}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    expected = {f"file://{tmp_path}/{name}": body for name, body in bodies.items()}
    expected |= dict.fromkeys(
        [f"file://{tmp_path}/missing.xml", "not an address", "data:,x"]
    )
    feeds = make_df(spark, PAYLOADS, [(1, url) for url in expected])
    rows = fetch.feed_fetch(feeds, schemes=["file"], batch_bytes=2**16).collect()
    assert {row.source_url: row.body for row in rows} == expected
    assert all(row.fetched_at and bool(row.error) == (row.body is None) for row in rows)


def test_download_rejects_file_urls_by_default_and_enforces_timeout(tmp_path):
    (tmp_path / "feed").write_text("text")
    with pytest.raises(ValueError, match="not allowed"):
        fetch.download((tmp_path / "feed").as_uri(), 1)
    with pytest.raises(TimeoutError):
        fetch.download((tmp_path / "feed").as_uri(), 0, ["file"])


def test_cli_end_to_end_from_feed_list_to_mart(spark, tmp_path):
    root, inbox, output = (
        str(tmp_path / name) for name in ("warehouse", "inbox", "mart")
    )
    feed = tmp_path / "feed.xml"
    feed_list = tmp_path / "feeds.txt"
    feed_list.write_text(f"{feed.as_uri()}\n{tmp_path.as_uri()}/broken.xml\n")
    items = [
        make_rss_item(NOON + timedelta(hours=n), link=f"u{n}", categories=["Tech"])
        for n in (2, 1)
    ]
    for snapshot in (items[1:], items):
        feed.write_text(rss(*snapshot))
        main(["fetch", str(feed_list), inbox, "--allow-files"])
    main(["stream", root, inbox, "--drain"])
    main(["compact", root])
    main(["maintain", root, "--as-of", "2024-04-10T13:30"])
    main(["mart", root, "--output", output])
    mart = spark.read.parquet(output)
    assert len(mart.columns) == 12 + 2 * 2
    assert_rows(
        mart.select("categ_name", "total_count", "total_count_24"), [("Tech", 2, 1)]
    )

    main(["live", "feed_outages", str(tmp_path / "outages"), inbox, "--drain"])
    outages = Warehouse(spark, str(tmp_path / "outages")).read(FEED_OUTAGES)
    assert_rows(
        outages.select("first_poll_id", "failures", "recovered_at"), [(1, 2, None)]
    )


def test_cli_regroup_archive_retire_and_sql(spark, odd, tmp_path):
    root, polls, edits, output = (
        str(tmp_path / name) for name in ("w", "polls", "edits", "out")
    )
    main(["import-export", root, odd])
    main(["send-edits", odd, edits])
    main(["stream", root, polls, "--edits", edits, "--drain"])
    assert not Warehouse(spark, root).read(upkeep.APPLIED_EDITS).isEmpty()
    main(["archive", root, "2024-04-01"])
    (tmp_path / "feeds.txt").write_text("https://another.example/rss")
    main(["retire", root, str(tmp_path / "feeds.txt")])
    main(
        [
            "sql",
            root,
            "SELECT count(source_url) AS urls FROM sources",
            "--output",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output), [(0,)])


def test_cli_import_audit_and_report(spark, odd, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    main(["import-export", root, odd])
    assert Warehouse(spark, root).read(NEWS).count() == 403
    main(["audit", root])
    main(["plan", "category_trending", root, "--as-of", "2024-04-05"])
    stdout = capsys.readouterr().out
    assert "news_duplicate" in stdout and "baseline_count" in stdout


def test_cli_decode_stream_groups_and_unblock(spark, tmp_path):
    root, polls, groups, export = (
        str(tmp_path / name) for name in ("w", "polls", "groups", "in")
    )
    bodies = [
        rss(make_rss_item(NOON + timedelta(days), "Мир", f"u{days}"))
        for days in (900, 0)
    ]
    raw = [
        (n, "feed", NOON, xml.encode("koi8-r"), "koi8-r", None)
        for n, xml in enumerate(bodies)
    ]
    spark.createDataFrame(raw, RAW_RESPONSES.ddl).write.parquet(
        f"{export}/raw_responses.parquet"
    )
    make_df(spark, CATEGORY_GROUPS, [(1, "World")]).write.parquet(
        f"{export}/category_groups.parquet"
    )
    main(["decode", export, polls])
    main(["send-groups", export, groups])
    main(["stream", root, polls, "--groups", groups, "--drain"])
    spark.read.parquet(f"{polls}/ready/*").write.parquet(f"{export}/payloads.parquet")
    main(["unblock", root, export, "2024-04-10"])
    assert_rows(Warehouse(spark, root).read(CATEGORY_GROUPS), [(1, "World")])
    assert_rows(
        Warehouse(spark, root).read(NEWS).select("item_title", "item_url"),
        [("Мир", "u0")],
    )
