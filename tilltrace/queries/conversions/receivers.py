"""In-process event receiver stubs for testing delivery without network access."""

from __future__ import annotations

from tilltrace.rules import HTTP_OK
from tilltrace.sinks.delivery import Sender


def reliable_receiver() -> Sender:
    """Return a stub that accepts every event."""
    return Sender(lambda event: HTTP_OK)


def unreliable_receiver() -> Sender:
    """Return a stub that simulates a real receiver's failure modes based on the label suffix."""
    status_by_suffix = {"00": 500, "01": 429, "02": 204}

    def send(event: dict) -> int:
        if event["label"] is None:
            raise ValueError("an event needs a label")
        return status_by_suffix.get(event["label"][-2:], HTTP_OK)

    return Sender(send)
