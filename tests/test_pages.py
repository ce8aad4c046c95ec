"""Search and ad pages: card extraction, pagination cutoff and crawl statistics.

The pages below are made up for the tests, in the shape of the archived pages.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import captures, cards
from rentlens.session import apply_runtime_conf

GRID_PAGE = """
<div data-testid="listing-grid">
  <div class="css-1sw7q4x">
    <div><a class="css-1tqlkj0" href="/d/flat-IDa17.html"><img src="x.jpg"></a></div>
    <div>
      <a class="css-1tqlkj0" href="/d/flat-IDa17.html"><h4>Two rooms</h4></a>
      <p data-testid="ad-price">1 200 у.е.<span>Договорная</span></p>
      <p data-testid="location-date">Город, Район - Сегодня в 10:47</p>
    </div>
  </div>
</div>"""

OLD_LAYOUT_PAGE = GRID_PAGE.replace('<div data-testid="listing-grid">', "<div>")

AD_PAGE = """
<div data-testid="ad-parameters-container">
  <p>Количество комнат: 2</p><p>Общая площадь: 55.20</p>
  <p>Меблирована: Да</p><p>Ремонт: Евроремонт</p>
</div>
<span data-testid="ad-posted-at">21 ноября 2024 г.</span>"""


def test_entities_are_decoded_and_last_line_wins(spark):
    html = ('<div data-testid="ad-parameters-container"><p>Ремонт: a</p>'
            '<p>Ремонт: b &amp; c</p><p>Меблирована: да</p><p>Количество комнат: x</p></div>')
    pages = spark.createDataFrame(
        [(1, "https://rent.example.test/d/x-IDAb1.html", 200, None, html,
          datetime(2025, 3, 5, 10), date(2025, 3, 5))], schemas.AD_PAGES)
    r = captures.parse_ad_pages(pages).first()
    assert (r.condition, r.furniture, r.number_rooms, r.card_id, r.outcome) == (
        "b & c", 1, None, "Ab1", "ok")


def test_ad_page_attributes(spark):
    pages = spark.createDataFrame(
        [(1, "https://rent.example.test/d/x-IDq1.html", 200, None, AD_PAGE,
          datetime(2025, 3, 5, 10), date(2025, 3, 5)),
         (2, "https://rent.example.test/d/x-IDq2.html", 404, None, "gone",
          datetime(2025, 3, 5, 11), date(2025, 3, 5)),
         (3, "https://rent.example.test/d/x-IDq3.html", None, "timeout", None,
          datetime(2025, 3, 5, 12), date(2025, 3, 5)),
         (4, "https://rent.example.test/d/x-IDq4.html", 200, None,
          '<span data-testid="ad-posted-at">21 ноября</span>',
          datetime(2025, 3, 5, 13), date(2025, 3, 5))], schemas.AD_PAGES)
    rows = {r.capture_id: r for r in captures.parse_ad_pages(pages).collect()}
    r = rows[1]
    assert (r.area, r.number_rooms, r.furniture, r.condition, r.date, r.outcome) == (
        "55.20", 2, 1, "Евроремонт", date(2024, 11, 21), "ok")
    assert rows[2].outcome == "http_error"
    assert rows[3].outcome == "fetch_error"
    assert rows[4].outcome == "parse_error"


def _page(capture_id, crawl_id, district_id, page, status, html, minute, error=None):
    return (capture_id, crawl_id, district_id, page, f"u{capture_id}", status, error, html,
            datetime(2025, 3, 5, 10, minute), date(2025, 3, 5))


def _district_table(spark):
    return spark.createDataFrame([(41, "riverside", "Riverside", 1), (40, "northgate", "Northgate", 2)],
                                 schemas.DISTRICTS)


EMPTY = '<div data-testid="listing-grid"></div>'


def test_cutoff_keeps_pages_before_first_bad_one(spark):
    rows = [
        # crawl 1: pages 1, 2 and 4 good, page 3 empty -> pages 1 and 2
        _page(1, 1, 41, 1, 200, GRID_PAGE, 1), _page(2, 1, 41, 2, 200, GRID_PAGE, 2),
        _page(3, 1, 41, 3, 200, EMPTY, 3), _page(4, 1, 41, 4, 200, GRID_PAGE, 4),
        # crawl 2: page 2 failed, retried later with success; page 3 missing -> pages 1, 2
        _page(5, 2, 40, 1, 200, GRID_PAGE, 1), _page(6, 2, 40, 2, 500, None, 2),
        _page(7, 2, 40, 2, 200, GRID_PAGE, 9), _page(8, 2, 40, 4, 200, GRID_PAGE, 4),
        # crawl 3: page 1 fails -> nothing
        _page(9, 3, 41, 1, None, None, 1, error="timeout"), _page(10, 3, 41, 2, 200, GRID_PAGE, 2),
        # crawl 4: unknown district -> ignored
        _page(11, 4, 99, 1, 200, GRID_PAGE, 1),
        # a stored repeat of capture 1
        _page(1, 1, 41, 1, 200, GRID_PAGE, 1),
    ]
    pages = spark.createDataFrame(rows, schemas.SEARCH_PAGES)
    kept = cards.pagination_cutoff(pages, _district_table(spark))
    assert sorted((r.crawl_id, r.page, r.capture_id, r.cards) for r in kept.collect()) == [
        (1, 1, 1, 2), (1, 2, 2, 2), (2, 1, 5, 2), (2, 2, 7, 2)]
    stats = {(r.district_id, r.crawl_id): r for r in
             cards.crawl_stats(pages, _district_table(spark)).collect()}
    assert stats[(41, 1)].stop_reason == "empty"
    assert stats[(40, 2)].stop_reason == "missing"
    assert stats[(41, 3)].stop_reason == "failed" and stats[(41, 3)].failed_crawls == 1
    assert (stats[(None, None)].pages, stats[(None, None)].cards,
            stats[(None, None)].failed_crawls) == (4, 8, 1)
    assert stats[(41, None)].pages == 2 and stats[(41, None)].stop_reason is None
    rows = cards.build_listing_rows(pages, _district_table(spark)).collect()
    assert len(rows) == 8
    assert {r.district for r in rows} == {"riverside", "northgate"}
    assert all(r.card_id == "a17" for r in rows)


def test_page_plan_urls(spark):
    plan = cards.page_plan(_district_table(spark), [41, 99], max_pages=2).orderBy("page").collect()
    assert [r.url for r in plan] == [
        "https://rent.example.test/nedvizhimost/kvartiry/arenda-dolgosrochnaya/mirgrad/"
        f"?search[district_id]=41&currency=UZS&page={p}" for p in (1, 2)]
    assert cards.page_plan(_district_table(spark), [], 3).count() == 6
    assert cards.page_plan(_district_table(spark), [99], 3).count() == 0


def test_python_workers_get_long_pages_in_small_batches(spark):
    apply_runtime_conf(spark)

    @F.pandas_udf("long")
    def batch_bytes(html):
        return html.str.len() * 0 + int(html.str.len().sum())

    pages = spark.range(0, 600, 1, 1).select(F.repeat(F.lit("x"), F.lit(20_000)).alias("html"))
    largest = pages.select(batch_bytes("html").alias("n")).agg(F.max("n")).first()[0]
    assert 20_000 <= largest <= 3_000_000
