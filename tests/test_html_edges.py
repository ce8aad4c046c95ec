"""Card and ad-page extraction on unusual markup.

Every page here is made up for the test.
"""

BASE = "https://rent.example.test/"


def test_page_that_the_parser_gives_up_on_is_a_parse_error(spark):
    from datetime import date, datetime

    from rentlens import schemas
    from rentlens.operators.captures import parse_ad_pages

    when = datetime(2026, 5, 1, 10)
    pages = spark.createDataFrame(
        [(1, "https://rent.example.test/d/a-IDa1.html", 200, None, "<p>x<![foo[x]]>", when, date(2026, 5, 1)),
         (2, "https://rent.example.test/d/b-IDb2.html", 200, None, "<p>x", when, date(2026, 5, 1))], schemas.AD_PAGES)
    assert {r.capture_id: r.outcome for r in parse_ad_pages(pages).collect()} == {1: "parse_error", 2: "ok"}
