"""Election definitions: candidates, vote count columns and the counting calendar."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

AMBER = "Amber"
COBALT = "Cobalt"

# Maps each candidate's name to their cumulative vote count column.
CANDIDATES = {AMBER: "amber", COBALT: "cobalt"}

# Running totals. They may be summed across precincts, but never across time.
VOTE_COUNT_COLUMNS = ("totalvotes", "amber", "cobalt")

# Report labels for a tie in a single precinct and in a group of precincts.
PRECINCT_TIE = "Tied"
GROUP_TIE = "TIE"


@dataclass(frozen=True)
class Calendar:
    """The boundaries of the counting period, as timezone-naive datetimes.

    Readings are valid from ``opens`` to ``closes``, inclusive. ``pivot`` is the cutoff between
    the early and late count.
    """

    opens: datetime = datetime(2020, 11, 3)
    closes: datetime = datetime(2020, 11, 11, 23, 59, 59)
    pivot: datetime = datetime(2020, 11, 5)

    def __post_init__(self) -> None:
        if self.closes < self.opens:
            raise ValueError(
                f"the count closes at {self.closes}, before it opens at {self.opens}"
            )

    @property
    def dates(self) -> list[date]:
        """All dates in the counting period, in ascending order."""
        start, end = self.opens.date(), self.closes.date()
        return [
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        ]


CALENDAR = Calendar()
