"""Posting dates written as relative words, day and month, or dotted numbers.

"Today" is always a column, normally the fetch day of the page the text came
from, so a rerun over the same archive gives the same dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens import config
from rentlens.functions.text import U, WS, let, ustrip

_TIME = r"([0-2]?\d:[0-5]\d)"
_DAY_MONTH = "(?iU)(\\d{1,2})" + WS + "+([а-я]+)" + WS + "*(?:в" + WS + "*" + _TIME + ")?"
_DOTTED = U + r"(\d{1,2})\.(\d{1,2})(?:\.(\d{2,4}))?"


def _month_number(name: Column, months: list[str]) -> Column:
    """1-12 for a genitive month name in any case, 0 when unknown."""
    return F.array_position(F.array(*[F.lit(m) for m in months]), F.lower(name)).cast("int")


def _date_of(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or NULL when it does not exist."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def _time_after(word: str, text: Column) -> Column:
    t = F.regexp_extract(text, U + word + WS + "*в" + WS + "*" + _TIME, 1)
    return F.when(t != "", t)


def resolve_posted_date(text: Column, today: Column,
                        months: list[str] = config.MONTHS_GENITIVE,
                        today_word: str = config.TODAY_WORD,
                        yesterday_word: str = config.YESTERDAY_WORD) -> Column:
    """``struct(posted_date, time_raw)`` of a result card's date text.

    The first rule that matches decides, even when it yields NULL:

    1. contains the word for today: ``today``, time after 'в';
    2. contains the word for yesterday: ``today - 1``, time likewise;
    3. 'D month' in any case: that day in today's year, or the year before when
       the month is after today's month.  A written year is ignored, as the
       collected data always did; an unknown month gives NULL date and time,
       an impossible day a NULL date with the time kept;
    4. 'D.M', 'D.M.YY' or 'D.M.YYYY': that date, today's year when none is
       written, two-digit years in 2000-2099; no time.

    Each rule's patterns run only when the rules before it did not match.
    """
    def result(date: Column, time: Column) -> Column:
        return F.struct(date.cast("date").alias("posted_date"), time.cast("string").alias("time_raw"))

    def dotted(t: Column, d: Column) -> Column:
        def build(day: Column, month: Column, year_text: Column) -> Column:
            written = year_text.try_cast("int")
            year = F.when(year_text == "", F.year(d)).otherwise(
                F.when(written < 100, written + 2000).otherwise(written))
            date = F.when(day != "", _date_of(year, month.try_cast("int"), day.try_cast("int")))
            return result(date, F.lit(None))
        return let(build, day=F.regexp_extract(t, _DOTTED, 1), month=F.regexp_extract(t, _DOTTED, 2),
                   year_text=F.regexp_extract(t, _DOTTED, 3))

    def day_month(t: Column, d: Column) -> Column:
        def build(day: Column, name: Column, time: Column) -> Column:
            def with_month(month: Column) -> Column:
                year = F.year(d) - F.when(month > F.month(d), 1).otherwise(0)
                known = month > 0
                return result(F.when(known, _date_of(year, month, day.try_cast("int"))),
                              F.when(known & (time != ""), time))
            return F.when(day == "", dotted(t, d)).otherwise(
                let(with_month, month=_month_number(name, months)))
        return let(build, day=F.regexp_extract(t, _DAY_MONTH, 1),
                   name=F.regexp_extract(t, _DAY_MONTH, 2), time=F.regexp_extract(t, _DAY_MONTH, 3))

    def resolve(t: Column, d: Column) -> Column:
        return (F.when(t.isNull(), result(F.lit(None), F.lit(None)))
                .when(F.instr(t, today_word) > 0, result(d, _time_after(today_word, t)))
                .when(F.instr(t, yesterday_word) > 0,
                      result(F.date_sub(d, 1), _time_after(yesterday_word, t)))
                .otherwise(day_month(t, d)))

    return let(resolve, t=text, d=today)


def resolve_detail_date(date_text: Column, today: Column,
                        months: list[str] = config.MONTHS_GENITIVE,
                        today_word: str = config.TODAY_WORD,
                        yesterday_word: str = config.YESTERDAY_WORD) -> Column:
    """``struct(date, parse_ok)`` of an ad page's posting-date text.

    Text starting with the word for today or yesterday is relative to
    ``today``.  Otherwise every ' г.' is removed and the first three
    white-space separated tokens are day, genitive month and year; an unknown
    month or an impossible date gives NULL.  ``parse_ok`` is false only when
    such text has fewer than three tokens, which makes the ad a parse failure.
    """
    def resolve(raw: Column, text: Column, d: Column) -> Column:
        starts_today = text.startswith(today_word)
        starts_yesterday = text.startswith(yesterday_word)

        def written(tokens: Column, n_tokens: Column) -> Column:
            day = F.try_element_at(tokens, F.lit(1))
            month = _month_number(F.try_element_at(tokens, F.lit(2)), months)
            year = F.try_element_at(tokens, F.lit(3))
            digits = r"^[0-9]+$"
            date = F.when((n_tokens >= 3) & (month > 0) & day.rlike(digits) & year.rlike(digits),
                          _date_of(year.try_cast("int"), month, day.try_cast("int")))
            return F.struct(date.alias("date"), (n_tokens >= 3).alias("parse_ok"))

        def tokenised(body: Column) -> Column:
            tokens = F.split(body, U + WS + "+")
            return let(written, tokens=tokens,
                       n_tokens=F.when(body == "", 0).otherwise(F.size(tokens)))

        ok = F.lit(True)
        return (F.when(raw.isNull(), F.struct(F.lit(None).cast("date").alias("date"), ok.alias("parse_ok")))
                .when(starts_today, F.struct(d.alias("date"), ok.alias("parse_ok")))
                .when(starts_yesterday, F.struct(F.date_sub(d, 1).alias("date"), ok.alias("parse_ok")))
                .otherwise(let(tokenised, body=ustrip(F.replace(text, F.lit(" г."), F.lit(""))))))

    return let(resolve, raw=date_text, text=ustrip(date_text), d=today)
