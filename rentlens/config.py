"""Default parameters of the jobs.

Every job takes these as keyword arguments, so a caller can point the engine at
another site, currency or label set without touching the code.
"""

from __future__ import annotations

# Site that the page archives were fetched from; links on result cards are
# resolved against it.
BASE_URL = "https://rent.example.test/"

# Category path of the search-result pages (long-term apartment rentals).
CATEGORY_PATH = "nedvizhimost/kvartiry/arenda-dolgosrochnaya/mirgrad/"

# Default number of search-result pages requested per district crawl.
MAX_PAGES = 10

# The local currency token and the fixed rate applied to every other amount
# (foreign tokens, misspelt tokens and a missing token alike).
LOCAL_CURRENCY = "сум"
EXCHANGE_RATE = 13933.0

# Label that stands for a missing renovation condition in reports.
NOT_SPECIFIED = "Not Specified"

# Russian genitive month names, January to December, as written in posting dates.
MONTHS_GENITIVE = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]

# Relative-date words on result cards and ad pages ("today", "yesterday").
TODAY_WORD = "Сегодня"
YESTERDAY_WORD = "Вчера"

# Line prefixes of the ad-parameters block on an ad page.
ROOMS_PREFIX = "Количество комнат"
AREA_PREFIX = "Общая площадь"
FURNITURE_PREFIX = "Меблирована"
CONDITION_PREFIX = "Ремонт"
# Furniture value meaning "yes" (compared without case).
FURNITURE_YES = "да"

# CSS hooks of the search-result and ad pages.
LISTING_GRID_TESTID = "listing-grid"
CARD_LINK_CLASS = "css-1tqlkj0"
FALLBACK_CARD_CLASS = "css-1sw7q4x"
PRICE_TESTID = "ad-price"
FOOTER_TESTID = "location-date"
PARAMETERS_TESTID = "ad-parameters-container"
POSTED_AT_TESTID = "ad-posted-at"

# Pattern of the ad id inside an ad URL (case-sensitive).
CARD_ID_PATTERN = r"ID([A-Za-z0-9]+)"

# Width of the price-per-square-metre histogram buckets, in local currency.
HISTOGRAM_BUCKET = 10000.0
