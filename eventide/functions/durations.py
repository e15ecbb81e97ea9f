"""Duration parameters.

Operators take sizes, slides, gaps and delays as ``timedelta`` objects,
plain seconds, or text such as ``"10 minutes"``.  Internally every
duration is a whole number of microseconds, the unit of Spark timestamps,
so window arithmetic is exact integer arithmetic.
"""

from __future__ import annotations

import re
from datetime import timedelta

_UNITS = {
    "microsecond": 1, "us": 1,
    "millisecond": 1_000, "ms": 1_000,
    "second": 1_000_000, "sec": 1_000_000, "s": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "m": 60_000_000,
    "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000,
    "week": 604_800_000_000,
}

_PART = re.compile(r"\s*(-?\d+)\s*([a-zA-Z]+?)s?\s*(?=-?\d|$)")


def micros(duration) -> int:
    """Microseconds in ``duration`` (timedelta, seconds, or text)."""
    if isinstance(duration, timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    text = str(duration).strip().lower()
    total, pos = 0, 0
    for m in _PART.finditer(text):
        if m.start() != pos:
            break
        unit = m.group(2)
        if unit not in _UNITS:
            raise ValueError(f"unknown duration unit in {duration!r}")
        total += int(m.group(1)) * _UNITS[unit]
        pos = m.end()
    if pos != len(text) or not text:
        raise ValueError(f"cannot parse duration {duration!r}")
    return total


def millis(duration) -> int:
    us = micros(duration)
    if us % 1000:
        raise ValueError(f"{duration!r} is not a whole number of milliseconds")
    return us // 1000
