"""How the hourly table of a stay is computed; its rows are compared with reference SQL."""

from __future__ import annotations

from cohortflow.plans import timeline
from cohortflow.sources.storage import TableStore


def test_labs_of_an_hour_are_found_without_sorting_draws(spark, small_dir, scratch_dir, monkeypatch):
    save, plans = TableStore.save, {}

    def seen(self, df, name, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return save(self, df, name, **options)

    monkeypatch.setattr(TableStore, "save", seen)
    timeline.hourly_state_table(spark, small_dir, scratch_dir)
    assert "HashAggregate" in plans["hourly_state_table"] and "SortAggregate" not in plans["hourly_state_table"]
