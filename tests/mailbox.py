"""A fake receiver that records delivered events independently of the delivery receipts."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

from tests.building import collect_sorted_rows
from tilltrace import Sender


class RecordingReceiver:
    """A receiver that accepts every event and writes it to a file so tests can count deliveries."""

    def __init__(self, folder: Path) -> None:
        def send(event: dict) -> int:
            (folder / f"{uuid.uuid4().hex}.event").write_text(
                json.dumps(event, default=str)
            )
            return 200

        self.sender = Sender(send, tasks=3, threads=2)
        self._folder = folder

    def events(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in self._folder.glob("*.event")]

    def unrecorded(self, receipts_df: DataFrame) -> Counter:
        """Count the deliveries that have no receipt, per event id."""
        delivery_counts = Counter((event["event_id"],) for event in self.events())
        return delivery_counts - Counter(collect_sorted_rows(receipts_df, "event_id"))
