"""Price text, currency conversion and price per square metre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens import config
from rentlens.functions.text import U, WS, let, nullif_empty, ustrip

# A character of a number run: a digit, white space, comma or point.
_RUN_CHAR = r"\d" + WS[1:-1] + ",."
_AMOUNT_RUN = U + "([" + _RUN_CHAR + "]+)"
_CURRENCY = U + "[" + _RUN_CHAR + "]+" + WS + "*([^" + _RUN_CHAR + "]+(?:\\.[^" + _RUN_CHAR + "]+)?)"
# What a decimal reader accepts once the run is cleaned: digits with at most one point.
_DECIMAL = r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"


def _normalised(text: Column) -> Column:
    return F.translate(ustrip(text), "\u00a0", " ")


def price_fields(text: Column) -> Column:
    """``struct(price_value, price_currency)`` of a price text, the text read once.

    The amount is the first run of digits, spaces, commas and points, with
    ASCII spaces removed and commas turned into points, so a comma is always a
    decimal mark ('1,200' is 1.2).  A run that is not one decimal number
    (U+202F between digit groups, two points, only spaces) gives NULL.  The
    currency is the first non-numeric word after a number run, case kept, one
    inner point allowed ('у.е.' gives 'у.е'); text with no number run before a
    word ('$500') gives NULL.  NULL or empty text gives two NULLs.
    """
    def fields(raw: Column, s: Column) -> Column:
        def amount(num: Column) -> Column:
            return F.when(num.rlike(_DECIMAL), num.try_cast("double"))

        run = F.regexp_extract(s, _AMOUNT_RUN, 1)
        num = ustrip(F.replace(F.replace(run, F.lit(" "), F.lit("")), F.lit(","), F.lit(".")))
        token = nullif_empty(F.regexp_extract(s, _CURRENCY, 1))
        empty = raw.isNull() | (raw == "")
        return F.struct(
            F.when(empty, F.lit(None).cast("double")).otherwise(let(amount, num=num)).alias("price_value"),
            F.when(empty, F.lit(None).cast("string")).otherwise(token).alias("price_currency"))

    return let(fields, raw=text, s=_normalised(text))


def price_value(text: Column) -> Column:
    """Amount of a price text (see ``price_fields``)."""
    return price_fields(text)["price_value"]


def price_currency(text: Column) -> Column:
    """Currency token of a price text (see ``price_fields``)."""
    return price_fields(text)["price_currency"]


def price_uzs(value: Column, currency: Column, local_currency: str = config.LOCAL_CURRENCY,
              rate: float = config.EXCHANGE_RATE) -> Column:
    """Amount in local money.

    Only the exact local token keeps its amount; every other token, a misspelt
    or differently cased one and a missing one included, is multiplied by the
    fixed rate.  This follows the collected data's convention and overstates
    amounts whose token was lost.
    """
    return F.when(currency == F.lit(local_currency), value).otherwise(value * F.lit(rate))


def area_value(area: Column) -> Column:
    """Floor area: the first number written in the text.

    The match stops at a space or comma, so '1 000' reads as 1 and '45,5' as 45,
    as the collected data has always been read.
    """
    token = F.regexp_extract(area, r"([0-9]+\.?[0-9]*)", 1)
    return F.when(token != "", token.try_cast("double"))


def price_per_sq_meter(price: Column, area: Column) -> Column:
    """Price divided by area; NULL when the area is 0 or missing."""
    return F.try_divide(price, area)


def card_id_from_url(url: Column) -> Column:
    """Ad id: the first case-sensitive ``ID<letters and digits>`` in the URL."""
    return nullif_empty(F.regexp_extract(url, config.CARD_ID_PATTERN, 1))
