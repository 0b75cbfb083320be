"""Business-hours time arithmetic for the support office."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.columns import floor_div
from ticketloom.functions.times import DAY, HOUR, micros

OFFICE_ZONE = "Europe/Paris"

_WORKDAYS_PER_WEEK = 5
# 1 January 1970 was a Thursday; counting from the Monday before it puts weekends at days 5 and 6.
_MONDAY_TO_EPOCH_MICROS = micros(3 * DAY)


@dataclass(frozen=True)
class OfficeHours:
    """Business hours, Monday to Friday from `opens` to `closes` in `zone`. DST transitions must fall outside them.

    Converts between timestamps and business time elapsed since a reference Monday. Computing an SLA
    deadline is then a single addition, however many nights and weekends it spans.
    """

    zone: str = OFFICE_ZONE
    opens: timedelta = 8 * HOUR
    closes: timedelta = 18 * HOUR

    def __post_init__(self) -> None:
        if not timedelta() <= self.opens < self.closes <= DAY:
            raise ValueError("The office must open before it closes, within one day.")

    def reading_at(self, timestamp: Column | str) -> Column:
        """Return the business time elapsed from the reference Monday to `timestamp`, in microseconds."""
        workday_micros = micros(self.closes - self.opens)
        local_micros = (
            F.unix_micros(F.from_utc_timestamp(timestamp, self.zone))
            + _MONDAY_TO_EPOCH_MICROS
            - micros(self.opens)
        )
        day_index = floor_div(local_micros, micros(DAY))
        elapsed_in_day = F.least(
            F.pmod(local_micros, F.lit(micros(DAY))), F.lit(workday_micros)
        )
        elapsed_in_week = F.least(
            F.pmod(day_index, F.lit(7)) * workday_micros + elapsed_in_day,
            F.lit(_WORKDAYS_PER_WEEK * workday_micros),
        )
        return (
            floor_div(day_index, 7) * (_WORKDAYS_PER_WEEK * workday_micros)
            + elapsed_in_week
        )

    def resumes_from(self, business_micros: Column) -> Column:
        """Convert business time to a timestamp, resolving a workday boundary to the next opening time."""
        workday_micros = micros(self.closes - self.opens)
        elapsed_workdays = floor_div(business_micros, workday_micros)
        day_index = floor_div(elapsed_workdays, _WORKDAYS_PER_WEEK) * 7 + F.pmod(
            elapsed_workdays, F.lit(_WORKDAYS_PER_WEEK)
        )
        local_micros = (
            day_index * micros(DAY)
            + F.pmod(business_micros, F.lit(workday_micros))
            + micros(self.opens)
            - _MONDAY_TO_EPOCH_MICROS
        )
        return F.to_utc_timestamp(F.timestamp_micros(local_micros), self.zone)

    def reaches(self, business_micros: Column) -> Column:
        """Convert business time to its earliest timestamp, resolving a workday boundary to the closing time."""
        return F.timestamp_micros(
            F.unix_micros(self.resumes_from(business_micros - 1)) + 1
        )
