"""Offline conversion attribution on Spark: match offline orders to website visitors."""

from tilltrace.plans.daily import rehearse_yesterday, run_daily
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import Rules, TouchSource
from tilltrace.session import build_session
from tilltrace.sinks.delivery import Sender
from tilltrace.sinks.store import Store
from tilltrace.sources.report_service import ReportService
from tilltrace.sources.tables import Tables

__all__ = [
    "Inputs",
    "ReportService",
    "Rules",
    "Sender",
    "Store",
    "Tables",
    "TouchSource",
    "build_session",
    "rehearse_yesterday",
    "run_daily",
]
