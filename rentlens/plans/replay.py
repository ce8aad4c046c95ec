"""Day-by-day replay of the details run, expressed as joins and windows.

Running the details run once per fetch day would need a driver loop with one
job per day.  The outcome of that loop is determined per ad page: on any day
the run uses the page's latest capture fetched on or before that day, so the
page's state only changes on days it was captured.  The replay therefore
builds, per URL, the intervals between its capture days with the state in
force, and derives every day's appended rows from them in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.captures import OUTCOME_OK
from rentlens.operators.details import done_keys
from rentlens.operators.dims import broadcast_if_small
from rentlens.schemas import DETAIL_COLUMNS

_ATTRS = ["number_rooms", "area", "furniture", "condition", "date", "outcome"]


def url_states(parsed: DataFrame) -> DataFrame:
    """Per URL and capture day: the latest capture as of that day and until when it holds."""
    order = F.struct("fetched_at", "capture_id")
    payload = F.struct(*_ATTRS, "fetched_at", "capture_id")
    per_day = parsed.groupBy("url", "fetched_on").agg(F.max_by(payload, order).alias("last"))
    upto = Window.partitionBy("url").orderBy("fetched_on").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy("url").orderBy("fetched_on")
    latest = F.max_by(F.col("last"), F.struct(F.col("last.fetched_at"), F.col("last.capture_id")))
    return per_day.select(
        "url", F.col("fetched_on").alias("day_from"),
        F.lead("fetched_on").over(ordered).alias("day_to"),
        latest.over(upto).alias("s")).select("url", "day_from", "day_to", "s.*")


def replay_details(cleaned: DataFrame, existing: DataFrame, parsed: DataFrame) -> DataFrame:
    """The details table after replaying one details run per archive fetch day."""
    pending = cleaned.join(done_keys(existing), ["district", "card_id"], "left_anti").select(
        "district", "card_id", "url")
    ok_states = url_states(parsed).filter(F.col("outcome") == OUTCOME_OK)
    ok_rows = pending.join(ok_states, "url")

    # A (district, id) pair is done on the first day any of its rows found a usable page.
    keyed = ok_rows.filter(F.col("card_id").isNotNull())
    first_day = keyed.groupBy("district", "card_id").agg(F.min("day_from").alias("done_on"))
    in_force = (F.col("day_from") <= F.col("done_on")) & (
        F.col("day_to").isNull() | (F.col("done_on") < F.col("day_to")))
    keyed_new = keyed.join(first_day, ["district", "card_id"]).filter(in_force)

    # Rows without an id are never done: one appended row per archive day in each usable interval.
    days = broadcast_if_small(parsed.select(F.col("fetched_on").alias("day")).distinct())
    unkeyed = ok_rows.filter(F.col("card_id").isNull())
    unkeyed_new = unkeyed.join(
        days, (F.col("day") >= F.col("day_from"))
        & (F.col("day_to").isNull() | (F.col("day") < F.col("day_to"))))

    cols = [c for c in DETAIL_COLUMNS]
    appended = keyed_new.select(*cols).unionByName(unkeyed_new.select(*cols))
    return existing.select(*cols).unionByName(appended)
