"""Tests for parsing feed responses. All documents, including malformed ones, are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from random import Random

from newsloom.functions.dates import parse_published_at
from newsloom.functions.entries import split_entries
from newsloom.operators import feeds
from newsloom.plans import feeds as plans
from newsloom.plans import steps
from newsloom.schemas import PAYLOADS
from tests import brute_force
from tests.compare import assert_rows
from tests.odd_tables import NOON, make_df, rss

DATE = "<pubDate>9 Apr 2024 12:00 GMT</pubDate>"
FIELDS = ["item_title", "item_url", "item_description", "categ_name"]


def make_payloads(spark, *bodies):
    return make_df(
        spark,
        PAYLOADS,
        [(n, "feed", NOON, body, None) for n, body in enumerate(bodies)],
    )


def make_fields(title=None, url=None, text=None, category=None):
    return title, url, text, category


def test_parses_supported_date_formats_and_time_zones(spark):
    expected = {
        "Tue, 10 Jan 2023 01:30:00 +0300": datetime(2023, 1, 9, 22, 30),
        "Fri, 3 Jan 2023 12:00 -03:30": datetime(2023, 1, 3, 15, 30),
        "10 Jan 2023 12:00 -0045": datetime(2023, 1, 10, 12, 45),
        "10 Dec 2023 12:00:07": datetime(2023, 12, 10, 12, 0, 7),
        "Mon, 10 Jul 2023 12:00:00 EST": datetime(2023, 7, 10, 17),
        "10 Jan 2023 12:00:00 PDT": datetime(2023, 1, 10, 19),
        "10 Mar 2024 02:30:00 UT": datetime(2024, 3, 10, 2, 30),
        "29 Feb 2024 00:00 UTC": datetime(2024, 2, 29),
        "2023-01-10T12:00:00.999999999+05:45": datetime(2023, 1, 10, 6, 15),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59),
        "2023-01-10T12:00:00": datetime(2023, 1, 10, 12),
    }
    unparseable_dates = [
        *(
            None,
            "",
            "soon",
            "10.01.2023 12:00",
            "10 янв 2023 12:00:00 +0300",
            "2023-01-10",
        ),
        *("10 Jan 23 12:00 GMT", "29 Feb 2023 00:00 GMT", "10 Jan 2023 24:00 GMT"),
        *("2023-01-10T12:00:60Z", "2023-13-01T00:00:00Z"),
        *("2023-01-10 12:00:00", "2023-01-10T12:00Z", "2023 01 10 12:00 Z"),
        *(
            "10 Jan 2023 12:00 MSK",
            "10 Jan 2023 12:00 +0360",
            "0001-01-01T00:00:00+01:00",
        ),
    ]
    expected |= dict.fromkeys(unparseable_dates)
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(input_df.select("text", parse_published_at("text")).collect()) == expected
    )


def test_extracts_fields_from_well_formed_entries(spark):
    html = "<b>&lt;</item><item></b>"
    literal_markup = "see <item> and <![CDATA[ x"
    inline_html = "a<br/>b <A  HREF='u'>c</A><link REL='x' />"
    cases = {
        "<title> A &amp;amp; B&#160;</title><title>no</title><link/>": make_fields(
            "A &amp; B\xa0", ""
        ),
        f"<description>\n<![CDATA[{html}]]> </description>": make_fields(text=html),
        "<media:title>no</media:title><source><title>no</title></source>": make_fields(),
        "<TITLE>no</TITLE><title><![CDATA[<Title>]]></title><!-- </item> -->": make_fields(
            "<Title>"
        ),
        '<category domain="d">Мир</category><category>no</category>': make_fields(
            category="Мир"
        ),
        "<dc:subject>no</dc:subject><category>Tech</category>": make_fields(
            category="Tech"
        ),
        "<dc:subject> 007 </dc:subject><Link>no</Link>": make_fields(category="007"),
        "<category> </category><description><p>kept</p></description>": make_fields(
            text="<p>kept</p>"
        ),
        "<title>a</title><ext><item><item/>in</item></ext><link>u</link>": make_fields(
            "a", "u"
        ),
        f"<description><![CDATA[{literal_markup}]]></description>": make_fields(
            text=literal_markup
        ),
        f"<description>&amp;{inline_html}</description>": make_fields(
            text=f"&{inline_html}"
        ),
        f"<title>{'long&amp;' * 20_000}</title>": make_fields("long&" * 20_000),
    }
    body = rss(
        "<!-- <item>not one</item> -->",
        *(f"<item>{DATE}{text}</item>" for text in cases),
    )
    parsed_df = feeds.feed_parse(make_payloads(spark, body)).select("pos", *FIELDS)
    assert_rows(
        parsed_df, [(pos, *fields) for pos, fields in enumerate(cases.values())]
    )


def test_handles_deeply_nested_entries_and_cdata_boundaries(spark):
    def make_entry(title, extra_xml="", tag="item"):
        return f"<{tag}>{DATE}<title>{title}</title>{extra_xml}</{tag}>"

    nested_xml = [
        "<item>" * n + "<![CDATA[<item>]]>" + "</item >" * n for n in (1, 9, 50, 300)
    ]
    nested_xml += [
        "<entry><item><entry/></item></entry>" * 3,
        "<item>a</item><item>b</item>",
    ]
    cdata_texts = [
        "a </item> b <![CDATA[ c",
        "<![CDATA[" * 50,
        "</item><item>",
        "<item> <![CDATA[ d",
    ]
    entries = [make_entry(f"nested {n}", inner) for n, inner in enumerate(nested_xml)]
    entries += [
        make_entry(f"<![CDATA[{text}]]>", inner)
        for text in cdata_texts
        for inner in ("", nested_xml[1])
    ]
    titles = [f"nested {n}" for n in range(len(nested_xml))] + [
        t for t in cdata_texts for _ in range(2)
    ]
    unbalanced_xml = [
        "</item>",
        "<item>",
        *entries,
        "<entry>",
        make_entry("last", tag="entry"),
    ]
    parsed_df = feeds.read_feeds(
        make_payloads(spark, rss(*entries), rss(*unbalanced_xml))
    ).filter("pos IS NOT NULL")
    expected = [
        (n, pos, title, None) for n in (0, 1) for pos, title in enumerate(titles)
    ]
    actual_df = parsed_df.select("poll_id", "pos", "item_title", "reason")
    assert_rows(actual_df, [*expected, (1, len(titles), "last", None)])


def test_split_entries_matches_stack_based_reference_on_random_tags(spark):
    rng, rows = Random(5), []
    for _ in range(400):
        tags = rng.choices(["<item>", "</item>", "<item/>", "x"], k=rng.randrange(30))
        stack, spans = [], []
        for pos, tag in enumerate(tags):
            stack += [pos] * tag.startswith("<item")
            if "/" in tag and stack:
                start = stack.pop()
                spans = [span for span in spans if span[0] < start] + [(start, pos + 1)]
        rows.append(("".join(tags), ["".join(tags[a:b]) for a, b in spans]))
    bodies_df = spark.createDataFrame(rows, "body string, expected array<string>")
    assert_rows(bodies_df.select("body", split_entries("body")), rows)


def test_unclosed_cdata_invalidates_only_its_own_entry(spark):
    valid_entry = f"<item>{DATE}<title><![CDATA[kept]]></title></item>"
    unclosed_cdata = "<title><![CDATA[never closed</title>"
    body = rss(
        unclosed_cdata, valid_entry, f"<item>{unclosed_cdata}</item>", valid_entry
    )
    parsed_df = feeds.read_feeds(make_payloads(spark, body))
    actual_df = parsed_df.filter("pos IS NOT NULL").select(
        "pos", "item_title", "reason"
    )
    assert_rows(
        actual_df, [(0, "kept", None), (1, None, "malformed_entry"), (2, "kept", None)]
    )


def test_attribute_names_are_case_sensitive(spark):
    links = [
        '<link HREF="no" href="yes"/>',
        '<link REL="self" href="yes"/><category Term="no"/>',
    ]
    body = "".join(f"<entry>{DATE}{text}</entry>" for text in links)
    parsed_df = feeds.feed_parse(make_payloads(spark, f"<feed>{body}</feed>"))
    assert_rows(parsed_df.select(*FIELDS), [make_fields(url="yes")] * 2)


def test_lenient_mode_parses_partial_dates_and_falls_back_to_guid_and_content(spark):
    cases = {
        "<pubDate>Tue, 9 Apr 24 15:00 +0300</pubDate><guid> g </guid>": (NOON, "g"),
        "<pubDate>1 Jan 90</pubDate><guid isPermaLink='true'>g</guid>": (
            datetime(1990, 1, 1),
            "g",
        ),
        "<pubDate>1 Jan 89</pubDate><guid isPermaLink='no'>g</guid>": (
            datetime(2089, 1, 1),
            None,
        ),
        "<dc:date>2024-04-09</dc:date><link/><guid>g</guid>": (
            datetime(2024, 4, 9),
            "",
        ),
        f"{DATE}<guid>g?a&b</guid><content>only read in Atom</content>": (
            NOON,
            "g?a&b",
        ),
        f"{DATE}<guid/>": (NOON, ""),
    }
    invalid_dates = ["<pubDate>2024-04-09Z</pubDate>", "<pubDate>30 Feb 24</pubDate>"]
    atom = f"<feed><entry>{DATE}<content type='html'>a&lt;b</content></entry></feed>"
    payloads_df = make_payloads(
        spark, rss(*(f"<item>{text}</item>" for text in [*cases, *invalid_dates])), atom
    )
    valid_df = feeds.filter_valid_entries(
        feeds.read_feeds(payloads_df, repair=True, lenient=True)
    )
    expected = [(*case, None) for case in cases.values()] + [(NOON, None, "a<b")]
    assert_rows(valid_df.select("item_date", "item_url", "item_description"), expected)


def test_rejects_invalid_input_without_dropping_valid_entries(spark):
    valid_entry = f"<item>{DATE}</item>"
    prolog = '\ufeff \n<?xml version="1.0" encoding="koi8-r"?><!-- x -->'
    prolog += '<!DOCTYPE rss [<!ENTITY a "b">]>'
    malformed = [
        f"<item>{DATE}<title>{text}</title></item>"
        for text in ("a & b", "&nbsp;", "<br>")
    ]
    undated = [
        "<item/>",
        "<item><pubDate/></item>",
        "<item><pubDate>soon</pubDate></item>",
    ]
    parsed_df = feeds.read_feeds(
        make_payloads(
            spark,
            prolog
            + rss(
                "stray & text",
                *malformed,
                *undated,
                "<item><title>never closed",
                valid_entry,
            ),
            f"<rss>{valid_entry}<item><description><![CDATA[</rss>]]>",
            f"<html>{rss(valid_entry)}</html>",
            "<rssish></rssish>",
            '<feed xmlns="a/b"/>',
            rss() + "<!-- served from cache -->",
            "\t\n",
            rss("<item><title><![CDATA[never closed</title></item>", valid_entry),
        )
    )
    assert_rows(
        feeds.filter_valid_entries(parsed_df).select("poll_id", "pos"),
        [(0, 6), (1, 0), (7, 1)],
    )
    entry_reasons = ["malformed_entry"] * 3 + ["no_date", "no_date", "bad_date"]
    snapshot_reasons = {
        1: "truncated",
        2: "not_a_feed",
        3: "not_a_feed",
        6: "empty_body",
    }
    entry_rejects = [(0, *entry) for entry in enumerate(entry_reasons)] + [
        (7, 0, "malformed_entry")
    ]
    snapshot_rejects = [
        (poll_id, None, reason) for poll_id, reason in snapshot_reasons.items()
    ]
    assert_rows(
        feeds.rejects(parsed_df).select("poll_id", "pos", "reason"),
        entry_rejects + snapshot_rejects,
    )


def test_pathological_payloads_do_not_fail_or_stall_job(spark):
    valid_entry = f"<item>{DATE}<title><![CDATA[kept]]></title></item>"
    fragments = ["<!--", "<![CDATA[", "<item>", "<a>", "<item a='", "&", "]", " "]
    fragments += [
        "</item>",
        "<item><![CDATA[",
        "<![CDATA[</item>",
        "<title><![CDATA[",
        "<entry>",
    ]
    bodies = [
        rss(f"<item><title>{text * 200_000}</title></item>", valid_entry)
        for text in fragments
    ]
    bodies.append(
        rss(
            f"<item><title>{'<a>' * 20_000}{'</a>' * 20_000}</title></item>",
            valid_entry,
        )
    )
    parsed_df = feeds.feed_parse(make_payloads(spark, *bodies))
    assert_rows(
        parsed_df.select("poll_id", "item_title"),
        [(n, "kept") for n in range(len(bodies))],
    )


def test_malformed_entry_detection_matches_xml_parser_on_fuzzed_input(spark):
    rng = Random(2)
    children = (
        f'<guid a="1"><n:x/>7</guid>{DATE}<title>A &amp; B</title><link>u</link>'
        "<description><![CDATA[<p>]]></description><category>c</category><!-- note -->"
    )
    bodies = []
    for _ in range(1500):
        offset = rng.randrange(len(children))
        insertion = rng.choice(
            ["", "", " ", "<", ">", "&", "/", '"', "]]>", "<b>", "</b>", "\x01"]
        )
        suffix = children[offset + rng.randrange(3) :]
        bodies.append(rss(f"<item>{children[:offset]}{insertion}{suffix}</item>"))
    payloads_df = make_payloads(spark, *bodies)
    entries = [
        entry
        for row in payloads_df.collect()
        for entry in brute_force.parse_snapshot(row)[1]
    ]
    expected = [(entry.poll_id, entry.reason == "malformed_entry") for entry in entries]
    parsed_df = feeds.read_feeds(payloads_df).filter("pos IS NOT NULL")
    assert_rows(
        parsed_df.selectExpr("poll_id", "reason <=> 'malformed_entry'"), expected
    )


def test_repairs_malformed_entries(spark):
    html = "<p><title>inner</title>"
    cases = {
        "<title>AT&T &amp; Co&nbsp;&#33;</title>": make_fields("AT&T & Co\xa0!"),
        "<title>a<br>b</title><link>u?a=1&b=2</link>": make_fields(
            "a<br>b", "u?a=1&b=2"
        ),
        "<description><![CDATA[&nbsp;<i>]]></description><guid>": make_fields(
            text="&nbsp;<i>"
        ),
        "<title>open<link>u</link>": make_fields("open", "u"),
        "<category domain=d>1 < 2</category>": make_fields(category="1 < 2"),
        "<title>bell\x07&#x1;&#0; &what;</title>": make_fields("bell &what;"),
        f"<description>{html}</description><title>outer</title>": make_fields(
            "outer", text=html
        ),
        "<description><![CDATA[cut <b>off</description>": make_fields(
            text="cut <b>off"
        ),
    }
    atom = """<feed><entry><published>2024-04-09T12:00:00Z</published><category term=Tech />
              <link rel="self" href="no"/><link href="u?a&b"><summary>s</summary></entry></feed>"""
    valid_entry = f"<item>{DATE}<title>sound</title></item>"
    payloads_df = make_payloads(
        spark, rss(*(f"<item>{DATE}{text}</item>" for text in cases), valid_entry), atom
    )
    expected = [
        (NOON, *fields) for fields in (*cases.values(), (None, "u?a&b", "s", "Tech"))
    ]
    assert_rows(
        feeds.feed_entry_repair(payloads_df).select("item_date", *FIELDS), expected
    )
    valid_df = feeds.filter_valid_entries(feeds.read_feeds(payloads_df, repair=True))
    assert_rows(
        valid_df.select("item_date", *FIELDS),
        [*expected, (NOON, "sound", None, None, None)],
    )


def test_parsing_matches_brute_force(spark, export):
    parsed = [
        (snapshot, *brute_force.parse_snapshot(snapshot))
        for snapshot in brute_force.snapshots(export)
    ]
    entries = [entry for _, _, snapshot_entries in parsed for entry in snapshot_entries]
    items_df = plans.feed_parse(spark, export)
    assert_rows(
        items_df,
        brute_force.values([e for e in entries if not e.reason], items_df.columns),
    )

    well_formed = [entry for entry in entries if entry.reason != "malformed_entry"]
    assert_rows(
        steps.item_project(spark, export),
        brute_force.values(well_formed, items_df.columns),
    )
    dates_df = plans.feed_dates(spark, export)
    assert_rows(dates_df, brute_force.values(well_formed, dates_df.columns))
    totals_df = (
        steps.published_at(spark, export)
        .groupBy()
        .sum("readable", "unreadable", "absent")
    )
    reason_counts = Counter(entry.reason for entry in well_formed)
    assert_rows(
        totals_df,
        [(reason_counts[None], reason_counts["bad_date"], reason_counts["no_date"])],
    )

    rejects_df = plans.feed_rejects(spark, export).drop("raw")
    expected_rejects = [
        (s.poll_id, s.source_url, None, reason) for s, reason, _ in parsed if reason
    ]
    expected_rejects += brute_force.values(
        [entry for entry in entries if entry.reason], rejects_df.columns
    )
    assert_rows(rejects_df, expected_rejects)

    repaired = plans.feed_entry_repair(spark, export).collect()
    assert len(repaired) == len(entries) - len(well_formed) > 0
    assert sum(row.loadable for row in repaired) > len(repaired) / 2


def test_feed_health_matches_brute_force(spark, export):
    listed_urls = brute_force.read_listed_urls(export)
    snapshots_by_url = defaultdict(list, {url: [] for url in listed_urls})
    for snapshot in brute_force.snapshots(export):
        snapshots_by_url[snapshot.source_url].append(snapshot)
    expected = []
    for url, snapshots in snapshots_by_url.items():
        successful = [snapshot for snapshot in snapshots if snapshot.error is None]
        usable_fetch_times = [
            snapshot.fetched_at
            for snapshot in successful
            if brute_force.usable(snapshot)
        ]
        dates = [
            entry.item_date
            for snapshot in successful
            for entry in brute_force.usable(snapshot)
        ]
        unchanged_count = sum(
            curr.body is not None and prev.body == curr.body
            for prev, curr in pairwise(successful)
        )
        counts = (
            len(snapshots),
            len(snapshots) - len(successful),
            len(successful) - len(usable_fetch_times),
            unchanged_count,
        )
        latest_timestamps = max(usable_fetch_times, default=None), max(
            dates, default=None
        )
        expected.append(
            (url, url in listed_urls, *counts, len(dates), *latest_timestamps)
        )
    assert_rows(plans.feed_health(spark, export), expected)
