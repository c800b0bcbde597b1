"""Incrementally load one batch into an existing warehouse, as an alternative to a full refresh."""

from __future__ import annotations

from playmart.jobs import etl, merges
from playmart.schema import SONGPLAYS, STAGING_SONGS
from playmart.warehouse import Warehouse


def update_warehouse(
    warehouse: Warehouse, source: etl.InputSource, run_id: str
) -> list[etl.StepResult]:
    """Stage a batch and merge it into the star schema. The result is equivalent to a full rebuild from staging.

    New plays are matched against the full catalog, and historical plays against newly added recordings. Malformed
    lines and invalid rows are quarantined. Rerunning with the same ``run_id`` resumes the run.
    """
    etl.create_tables(warehouse)
    steps = etl.load_staging(warehouse, source, run_id=run_id, quarantine=True)
    new_events, new_catalog = (
        warehouse.read(step.table, load=step.load) for step in steps
    )
    old_events, old_catalog = (
        warehouse.read(step.table, before=step.load) for step in steps
    )

    merge_load = merges.merge_plays(
        warehouse, new_events, warehouse.read(STAGING_SONGS), run_id
    )
    backfill_load = merges.backfill_plays(
        warehouse, old_events, old_catalog, new_catalog, f"{run_id}-backfill"
    )
    dimension_results = merges.merge_dimensions(
        warehouse, new_events, new_catalog, run_id
    )
    steps += [
        etl.StepResult(SONGPLAYS, merge_load),
        etl.StepResult(SONGPLAYS, backfill_load),
    ]
    return steps + [
        etl.StepResult(table, result.load)
        for table, result in dimension_results.items()
    ]
