"""Batches of a versioned table appear whole or not at all."""

import pytest

from rentlens import schemas
from rentlens.operators import details
from rentlens.plans import inputs
from rentlens.sources import tables
from rentlens.streaming import jobs
from rentlens.streaming.versions import VersionedTable
from tests.conftest import data_dir


def _table(spark, path, **options):
    return VersionedTable(spark, str(path), spark.range(0).schema, **options)


def _ids(table):
    return sorted(r.id for r in table.read().collect())


def test_a_stop_before_publishing_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    assert table.version() is None and _ids(table) == []
    table.append(0, spark.range(3))

    def stop(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(table, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        table.append(1, spark.range(3, 9))
    assert _ids(_table(spark, tmp_path)) == [0, 1, 2]
    monkeypatch.undo()
    table.append(1, spark.range(3, 9))
    table.append(1, spark.range(3, 9))
    assert table.version() == 1 and _ids(table) == list(range(9))


def test_folders_are_merged_in_tiers(spark, tmp_path):
    table = _table(spark, tmp_path, merge=lambda rows: rows.distinct(), merged_folders=2)
    for batch in range(7):
        table.append(batch, spark.range(batch, batch + 2))
    assert sorted(f[:5] for f in table.folders()) == ["tier0", "tier1", "tier2"]
    assert set(_ids(table)) == set(range(8))


def test_a_stopped_details_run_resumes(spark, tmp_path, monkeypatch):
    path, landing = data_dir("sf0.001"), str(tmp_path / "landing pages")
    spark.read.parquet(f"{path}/ad_pages.parquet").repartition(4).write.parquet(landing)
    cleaned, existing = inputs.cleaned(spark, path), tables.card_details(spark, path)
    publish = VersionedTable.publish

    def stop_at_second(self, batch, folders):
        if batch == 1:
            raise RuntimeError("stopped between writing and publishing")
        publish(self, batch, folders)

    monkeypatch.setattr(VersionedTable, "publish", stop_at_second)
    with pytest.raises(Exception):
        jobs.incremental_details_to(spark, (landing, None), cleaned, existing, str(tmp_path / "out"), batch_bytes=1)
    monkeypatch.undo()
    table = VersionedTable(spark, str(tmp_path / "out/captures"), schemas.AD_PAGES)
    assert table.version() == 0 and len(table.folders()) == 1
    out = jobs.incremental_details_to(spark, (landing, None), cleaned, existing, str(tmp_path / "out"), batch_bytes=1)
    batch = details.build_details(cleaned, existing, inputs.parsed_ads(spark, path))
    assert sorted(map(repr, out.collect())) == sorted(map(repr, batch.select(*out.columns).collect()))
