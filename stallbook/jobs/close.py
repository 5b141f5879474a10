"""Nightly close job: merge listing reports, process purchases, then write the daily snapshot."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from stallbook.jobs.listings import merge_item_reports
from stallbook.jobs.purchases import book_live_purchases, place_purchases
from stallbook.jobs.snapshots import populate_snapshot
from stallbook.sources.warehouse import Warehouse


def close_day(
    warehouse: Warehouse,
    reports: DataFrame,
    requests: DataFrame,
    business_date: date | None = None,
    run_time: datetime | None = None,
) -> None:
    """Close a business day (default: today). Each stage reads the tables as committed by the previous stage.

    Every stage skips messages it has already processed, so restarts are idempotent and rerunning the close
    picks up any messages that have arrived since.
    """
    business_date = business_date or date.today()
    run_time = run_time or datetime.now()
    merge_item_reports(warehouse, reports, run_time)
    book_live_purchases(warehouse, run_time)
    place_purchases(warehouse, requests, run_time)
    populate_snapshot(warehouse, business_date, run_time)
    warehouse.commit(marks={f"closed/{business_date}": True})


def is_closed(warehouse: Warehouse, business_date: date) -> bool:
    """Return whether a close has ever completed for the date. This does not prevent rerunning ``close_day``."""
    return warehouse.mark(f"closed/{business_date}", False)
