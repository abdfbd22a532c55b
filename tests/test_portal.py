"""Portal link extraction and navigation on small hand-built pages.

All pages below are made up for the test.
"""

from __future__ import annotations

LANDING = (
    '<html><body><div class="notice"><a href="/de/asset/detail.9.html">old</a></div>'
    '<div class="notice notice--latest"><a name="top">top</a><span>New</span>'
    '<div><a href=" /de/asset/detail.2.html?x=1&amp;y=2 ">open</a></div></div>'
    '<div class="notice notice--latest"><a href="/de/asset/detail.3.html">second box</a></div>'
    "</body></html>"
)
VERSION = (
    '<html><body><a class="link link--file" href="https://f.example.test/no">no</a>'
    '<a class="link link--file js-download">no href</a>'
    '<a class="link link--file js-download" href="https://f.example.test/dam/2-0/master">x</a>'
    '<a class="link link--file js-download" href="https://f.example.test/dam/2-1/master">y</a>'
    "</body></html>"
)


def test_the_named_landing_page_decides_which_export_is_read(spark, tmp_path):
    """Two landing pages lead to different exports."""
    import datetime as dt

    import pytest

    from caseflow.plans.statistics import newest_weekly_export_link

    host = "https://www.stat.example.test"
    other = VERSION.replace("2-0", "7-0")
    rows = [
        (1, f"{host}/a.html", dt.datetime(2023, 1, 2), LANDING),
        (2, f"{host}/b.html", dt.datetime(2023, 1, 1), LANDING.replace("detail.2.html?x=1&amp;y=2", "detail.7.html")),
        (3, f"{host}/de/asset/detail.2.html?x=1&y=2", dt.datetime(2023, 1, 1), VERSION),
        (4, f"{host}/de/asset/detail.7.html", dt.datetime(2023, 1, 1), other),
    ]
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string").write.parquet(str(tmp_path / "portal_pages.parquet"))
    assert newest_weekly_export_link(spark, str(tmp_path), f"{host}/b.html").endswith("7-0/master")
    assert newest_weekly_export_link(spark, str(tmp_path)).endswith("2-0/master")
    with pytest.raises(FileNotFoundError):
        newest_weekly_export_link(spark, str(tmp_path), f"{host}/none.html")
