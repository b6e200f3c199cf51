"""Incrementally update a streaming table from newly arrived file drops."""

from enum import StrEnum

from pyspark.sql import DataFrame

from citescope.jobs.run import Run
from citescope.sources import schemas
from citescope.sources.datasets import Dataset
from citescope.streaming import citations, scores
from citescope.streaming.drops import read_drops


class Stream(StrEnum):
    CITATIONS = "citations"
    CITATION_REFRESH = "citation-refresh"
    LOOKUP_QUEUE = "lookup-queue"
    VISIBILITY = "visibility"
    SENTIMENT = "sentiment"
    OWNED_MENTIONS = "owned-mentions"


def catch_up(run: Run, stream: Stream, landing_path: str) -> Dataset:
    """Process new Parquet files under `landing_path/TABLE/` and return the stream's target dataset.

    Each file is read once. Rows dated on or after the run date are deferred until their day has ended.
    """
    inputs = run.inputs
    calendar = run.calendar
    target = run.warehouse.stream(stream)

    def read_stream(table_name: str) -> DataFrame:
        return read_drops(
            run.spark, f"{landing_path}/{table_name}", schemas.INPUT_TABLES[table_name]
        )

    match Stream(stream):
        case Stream.CITATIONS:
            quarantine = run.warehouse.quarantine(f"{stream}_streamed")
            citations.ingest_citations(
                read_stream("answers"), inputs, calendar, target, quarantine
            )
        case Stream.CITATION_REFRESH:
            citations.refresh_window(read_stream("answers"), inputs, calendar, target)
        case Stream.LOOKUP_QUEUE:
            citations.queue_lookups(read_stream("answers"), inputs, calendar, target)
        case Stream.VISIBILITY:
            scores.upsert_visibility(
                read_stream("visibility_records"), calendar.scan, target
            )
        case Stream.SENTIMENT:
            scores.attach_sentiment(
                read_stream("visibility_records"),
                read_stream("sentiment_records"),
                calendar.scan,
                target,
            )
        case Stream.OWNED_MENTIONS:
            scores.track_owned_mentions(
                read_stream("answers"), inputs.markets, calendar.scan, target
            )
    return target
