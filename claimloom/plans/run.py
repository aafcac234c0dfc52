"""The timestamp, user and ID of a job run.

Jobs never read the wall clock. The run time is passed as an argument, so reruns are deterministic.
"""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

# Default as-of time for jobs called from Python without an explicit run time.
PERIOD_END = datetime(2025, 10, 31, 18)
SERVICE_USER = "svc"


@dataclass(frozen=True)
class RunContext:
    """The user and as-of time of a job run. Both are recorded on the rows that the job writes."""

    at: datetime = PERIOD_END
    user: str = SERVICE_USER

    @property
    def id(self) -> str:
        """The run ID used in step and export names. Reusing a run time restarts that run."""
        return self.at.strftime("%Y%m%dT%H%M%S")


def start_of_day(timestamp: datetime, days_before: int = 0) -> datetime:
    """Return the start of the day `days_before` days before `timestamp`."""
    return datetime.combine(timestamp.date() - timedelta(days=days_before), time.min)
