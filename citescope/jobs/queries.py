"""Trial runs of the jobs: each runs end to end against a scratch warehouse and returns the published data."""

from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.literals import create_literal_df
from citescope.jobs.publishing import Publication
from citescope.jobs.reload import load_table
from citescope.jobs.run import RunReport, Run
from citescope.operators.conform import conform
from citescope.periods import SNAPSHOT, Calendar
from citescope.plans.staging import stage
from citescope.sources.csv_files import read_csv
from citescope.sources.inputs import Folder
from citescope.sources.tables import CITATIONS, DIMENSIONS, FACTS, SCORES, Table


def _loaded(run: Run, fact: Table) -> DataFrame:
    publication = Publication(run)
    load_table(publication, fact, run.stored(fact))
    publication.commit()
    return run.warehouse.table(fact).read().select(fact.columns)


def scores_conform(spark: SparkSession, folder: Folder) -> DataFrame:
    """Conform the stored raw scores to the typed schema, with one row per key."""
    return _loaded(Run.trial(spark, folder, SNAPSHOT), SCORES)


def citations_conform(spark: SparkSession, folder: Folder) -> DataFrame:
    """Conform the stored raw citations to the typed schema, preserving duplicates and long text."""
    return _loaded(Run.trial(spark, folder, SNAPSHOT), CITATIONS)


def citations_csv_roundtrip(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the stored citations to the shared CSV export and read them back as a reporting tool would."""
    run = Run.trial(spark, folder, SNAPSHOT)
    csv_dataset = run.warehouse.files(CITATIONS)
    stored_df = run.inputs.stored_citations
    csv_dataset.replace(stored_df)
    return read_csv(spark, csv_dataset.folders(), stored_df.columns)
