"""Tests for sanitising HTML descriptions. All malicious markup here is synthetic."""

from html.parser import HTMLParser
from random import Random
from urllib.parse import urlsplit

from pyspark.sql.functions import col

from newsloom.functions import html
from newsloom.plans import news as plans
from tests import brute_force

SAFE_INPUTS = [
    None,
    "",
    "5 > 3 & так",
    '<p>a&hellip; <a href="https://x.example/?a=1&amp;b=2">b</a></p><br><br/>',
    '<img src="/i.jpg" alt=""/>\n<b>' + "long " * 50_000 + "</b>",
]
SANITISE_CASES = {
    '<div onclick="go()"><b>x</b></div><script>a("<b>")</script>y': "<div><b>x</b></div>y",
    f"<b {'a' * 200_000}>x": "<b>x",
    "<SCRIPT src=x>never closed": "",
    "<A HREF='java&#115;cript:a()' title='a\"b>'>x</A>": '<a title="a&quot;b&gt;">x</a>',
    '<a href=" java\tscript:a()">x</a><img src=data:x onerror=a()>': "<a>x</a><img>",
    '<p style="x"><font>1 < 2</font><!-- <script> --></p>': "<p>1 &lt; 2</p>",
    "<<script></script>script>a()": "&lt;script>a()",
    "<iframe src=x><b>gone</b></iframe><img src=x onerror=a() ": "&lt;img src=x onerror=a() ",
}


def sanitise_texts(spark, texts):
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(input_df.select("text", html.sanitize_html(col("text"))).collect())


class SafeHtmlValidator(HTMLParser):
    def handle_starttag(self, tag, attrs):
        assert tag in html.SAFE_TAGS
        for name, value in attrs:
            if name not in html.TEXT_ATTRIBUTES:
                assert name in html.URL_ATTRIBUTES
                assert urlsplit(value).scheme in ("", *html.SAFE_SCHEMES)


def test_preserves_safe_markup_and_removes_unsafe_markup(spark):
    expected = {text: text for text in SAFE_INPUTS} | SANITISE_CASES
    assert sanitise_texts(spark, expected) == expected


def test_sanitiser_is_safe_and_idempotent_on_fuzzed_input(spark):
    fragments = (
        "<|>|</|/|=|\"|'| |\n|\0|<a |<img |<p|<script>|</script>|script|<svg|<!--|-->|href=|src=|"
        "title=|onload=|javascript:|&#106;avascript:|https://x|x"
    ).split("|")
    rng = Random(5)
    sanitised = sanitise_texts(
        spark, {"".join(rng.choices(fragments, k=12)) for _ in range(5000)}
    )
    for text in sanitised.values():
        SafeHtmlValidator().feed(text)
    for text, resanitised in sanitise_texts(spark, set(sanitised.values())).items():
        assert resanitised == text


def test_only_descriptions_with_scripts_change(spark, sample):
    raw_descriptions = {
        row.item_id: row.item_description
        for row in brute_force.read_rows(sample, "news")
    }
    rows = plans.description_sanitize(spark, sample).collect()
    assert len(rows) == len(raw_descriptions) and any(row.changed for row in rows)
    for row in rows:
        SafeHtmlValidator().feed(row.safe_description or "")
        assert row.changed == ("<script" in (raw_descriptions[row.item_id] or ""))
