"""Lookups over a table's distinct dates, with at most one entry per calendar day regardless of table size."""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum span of the dense per-day lookup array. If an outlier date exceeds it, fall back to a linear search.
MAX_LOOKUP_DAYS = 20_000


@dataclass(frozen=True)
class Calendar:
    """Sorted distinct dates that can be used in column expressions without a join."""

    dates: list[datetime.date]

    @classmethod
    def of(cls, df: DataFrame) -> Calendar:
        """Build a calendar from the distinct non-null values of the ``date`` column."""
        return cls(
            sorted(
                date
                for (date,) in df.select("date").distinct().collect()
                if date is not None
            )
        )

    def __len__(self) -> int:
        return len(self.dates)

    def widened(self, days_before: int, days_after: int) -> list[datetime.date]:
        """Return the dates padded by the given number of days before and after each, limited to years 1 to 9999."""
        days = {
            date.toordinal() + offset
            for date in self.dates
            for offset in range(-days_before, days_after + 1)
        }
        return [
            datetime.date.fromordinal(day)
            for day in sorted(days)
            if 1 <= day <= datetime.date.max.toordinal()
        ]

    def position(self, date: Column) -> Column:
        """Return the date's zero-based index in the calendar, or null if it is absent."""
        offsets = self._offsets()
        offset = F.datediff(date, self._first())
        span = max(offsets, default=-1) + 1
        if span > MAX_LOOKUP_DAYS:
            return (
                F.nullif(
                    F.array_position(_int_array_literal(offsets), offset), F.lit(0)
                )
                - 1
            ).cast("int")
        index_by_offset = {day: index for index, day in enumerate(offsets)}
        return F.get(
            _int_array_literal([index_by_offset.get(day) for day in range(span)]),
            offset,
        )

    def date_at(self, position: Column) -> Column:
        """Return the date at a zero-based index, or null if the index is out of bounds."""
        return F.date_add(
            self._first(), F.get(_int_array_literal(self._offsets()), position)
        )

    def contains(self, date: Column) -> Column:
        """Return whether the date is in the calendar; false for null."""
        return self.position(date).isNotNull()

    def _first(self) -> Column:
        return F.lit(self.dates[0].isoformat() if self.dates else None).cast("date")

    def _offsets(self) -> list[int]:
        return [(date - self.dates[0]).days for date in self.dates]


def _int_array_literal(values: list[int | None]) -> Column:
    """Build an array of any length as a single constant; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<int>")
