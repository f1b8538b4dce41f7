"""Market configuration: time zone, trading hours and timeframes."""

from dataclasses import dataclass
from datetime import time


@dataclass(frozen=True)
class Market:
    """An exchange that trades Monday to Friday from ``opens`` (inclusive) to ``closes`` (exclusive).

    ``zone`` is a fixed offset such as ``+05:30`` or a region such as ``America/New_York``.
    ``live_price_scale`` is the number of live-feed price units in one candle price unit.
    """

    zone: str = "+05:30"
    opens: time = time(9, 15)
    closes: time = time(15, 30)
    live_price_scale: float = 100.0

    def __post_init__(self) -> None:
        if self.opens >= self.closes:
            raise ValueError(
                f"a session must open before it closes, got {self.opens} to {self.closes}"
            )

    @property
    def open_minute(self) -> int:
        """Minutes from local midnight to the open."""
        return self.opens.hour * 60 + self.opens.minute

    @property
    def session_minutes(self) -> int:
        """Minutes from the open to the close."""
        return self.closes.hour * 60 + self.closes.minute - self.open_minute


@dataclass(frozen=True)
class Timeframe:
    """A bar duration, identified by ``label`` in the feed and ``interval_name`` in the candle API."""

    label: str
    interval_name: str
    minutes: int

    def __post_init__(self) -> None:
        if self.minutes < 1:
            raise ValueError(f"a timeframe lasts at least a minute, got {self.minutes}")


MARKET = Market()

# Standard timeframes, with the identifiers used in file names and candle requests.
ONE_MINUTE = Timeframe("1min", "ONE_MINUTE", 1)
THREE_MINUTE = Timeframe("3min", "THREE_MINUTE", 3)
FIFTEEN_MINUTE = Timeframe("15min", "FIFTEEN_MINUTE", 15)
TIMEFRAMES = (ONE_MINUTE, THREE_MINUTE, FIFTEEN_MINUTE)

# Capacity of the live buffer, in ticks per symbol.
BUFFER_TICKS = 2000
