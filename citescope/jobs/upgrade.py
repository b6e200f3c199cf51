"""Migrate a stored fact table from a legacy schema."""

from citescope.jobs.publishing import Publication
from citescope.jobs.run import Run
from citescope.operators.upgrade import upgrade_schema
from citescope.sources.country_slices import is_sliced_by_country, assign_country_slices
from citescope.sources.datasets import Dataset
from citescope.sources.tables import Table


def migrate_fact_schema(run: Run, fact: Table, dataset: Dataset) -> None:
    """Atomically migrate the dataset to the current schema. Rows whose region can't be backfilled are quarantined."""
    upgraded = upgrade_schema(
        dataset.read(), fact, run.inputs.markets, run.inputs.regions
    )

    publication = Publication(run)
    dataset_type = "files" if dataset.is_csv else "table"
    publication.reject(
        f"{fact.name}_{dataset_type}_upgraded",
        upgraded.rejected.select(*fact.as_text(), "reason"),
    )
    publication.write(
        dataset,
        (
            assign_country_slices(upgraded.rows)
            if is_sliced_by_country(dataset)
            else upgraded.rows
        ),
    )
    publication.commit()
