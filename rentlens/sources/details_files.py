"""Details files as crawler runs saved them: every good record kept, every bad one reported.

Such files are CSV text of changing shape.  Columns come in any order, some are missing or
extra, and a run that was stopped leaves its last record cut off.  A record that doesn't fit
is marked with what is wrong, so neither it nor its file ever stops a load.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens import schemas

FIELDS = schemas.DETAIL_FIELDS.names
# Records that a task holds at once while it reads a long file.
CHUNK_RECORDS = 20_000

# A field, in quotes or not, and what ends it.
_FIELD = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)")?([^,\n]*?)(,|\r?\n|\Z)')
_RAW = ", ".join(f"{name} string" for name in FIELDS)


def split_records(content: str) -> Iterator[tuple[list[str], bool]]:
    """``(fields, whole)`` of each record; ``whole`` is false where a quote never closes.

    A byte-order mark at the start and empty lines outside quotes are skipped.
    """
    at, fields = int(content.startswith("\ufeff")), []
    while at < len(content) or fields:
        found = _FIELD.match(content, at)
        if found[1] is None and content.startswith('"', at):
            yield [*fields, content[at:]], False
            return
        at = found.end()
        fields.append((found[1] or "").replace('""', '"') + found[2])
        if found[3] != ",":
            if fields != [""] or found[1] is not None:
                yield fields, True
            fields = []


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "district", "record_no", "problem", *FIELDS]
    for batch in batches:
        rows = []
        for file_id, district, content in zip(batch["file_id"], batch["district"], batch["content"]):
            records = split_records(content or "")
            header, _ = next(records, ([], True))
            if "card_id" not in header:
                rows.append((file_id, district, 0, "header", *[None] * len(FIELDS)))
                continue
            places = [header.index(name) if name in header else None for name in FIELDS]
            for number, (fields, whole) in enumerate(records, 1):
                fits = whole and len(fields) == len(header)
                values = [fields[p] or None if fits and p is not None else None for p in places]
                rows.append((file_id, district, number, None if fits else "fields", *values))
                if len(rows) >= CHUNK_RECORDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+(?:\.0+)?$"), F.substring_index(text, ".", 1).try_cast("int"))


def _date(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), text.try_cast("date"))


def read_details_files(files: DataFrame) -> DataFrame:
    """Every record of ``files`` (``file_id, district, content``) with its problem, if it has one.

    Columns: ``file_id, record_no``, those of the details table, and ``problem``:

    * ``header``: the file's first record is missing or names no ``card_id``; the file has one row, number 0
    * ``fields``: too few or too many fields, or a quote that never closes; no value is read
    * ``number_rooms``, ``furniture`` or ``date``: the first of these that can't be read; only such values are NULL

    A long file is read in pieces, so a task never holds all its records.
    """
    raw = files.select("file_id", "district", "content").mapInPandas(
        _records, f"file_id bigint, district string, record_no int, problem string, {_RAW}")
    typed = {"number_rooms": _whole_number(F.col("number_rooms")), "furniture": _whole_number(F.col("furniture")),
             "date": _date(F.col("date"))}
    problem = F.coalesce("problem", *[F.when(F.col(name).isNotNull() & value.isNull(), name) for name, value in typed.items()])
    return raw.select("file_id", "record_no", "district",
                      *[typed[name].alias(name) if name in typed else F.col(name) for name in FIELDS],
                      problem.alias("problem"))
