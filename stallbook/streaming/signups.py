"""Streaming job that registers users from the signup feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stallbook.jobs.signups import signup_writes
from stallbook.model.tables import SIGNUPS
from stallbook.sources.warehouse import Warehouse, Write
from stallbook.streaming.runner import StreamJob


@dataclass
class Signups(StreamJob):
    """Run the registration job on each micro-batch. Its log keeps emails and national ids unique across batches.

    New rows are timestamped with ``run_time``, which defaults to the micro-batch's processing time.
    """

    run_time: datetime | None = None

    name = "signups"
    feeds = (SIGNUPS,)

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        return signup_writes(
            warehouse, batch, self.run_time or datetime.now(), is_streamed=True
        )
