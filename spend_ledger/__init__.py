"""Link ledger, cost roll-ups, alerts and job monitoring for a cloud reseller, on Apache Spark."""

from spend_ledger.settings import Settings
from spend_ledger.sources.tables import Tables

__all__ = ["Settings", "Tables"]
