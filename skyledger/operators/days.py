"""Track the city-days affected by a load so they can be recomputed incrementally."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    literal,
    aliased_columns,
)
from skyledger.functions.times import (
    group_dates_by_month,
    micros_past_hour,
    in_date_range,
)
from skyledger.operators.combine import never_broadcast, union_all
from skyledger.operators.versions import HAS_HOUR_KEY
from skyledger.session import cached, materialize
from skyledger.sources.tables import MONTH, prune_month_partitions

CITY_DAY = ["city", "record_date"]
MAX_BROADCAST_DAYS = 500_000

IS_ON_THE_HOUR = f"({micros_past_hour('recorded_at')} = 0)"

_RECORD_DATE = "date(recorded_at) AS record_date"

# A span encodes this many dates of a city as one bitmap. Its row is 25% wider than a single city-day row.
_SPAN_DAYS = 64
_SPAN_WIDTH = 1.25


class Cities(NamedTuple):
    """Statistics for a set of cities: an upper bound on the count (``number``) and min/max names (``first``, ``last``)."""

    number: int
    first: str
    last: str

    @classmethod
    def together(cls, stats: Iterable["Cities"]) -> "Cities":
        counts, min_names, max_names = zip(*stats)
        return cls(sum(counts), min(min_names), max(max_names))


@dataclass(frozen=True)
class TouchedDays:
    """Distinct city-day keys (``rows``) with per-date city statistics (``cities``).

    Country is excluded from the key because a revision can change it.
    """

    rows: DataFrame
    cities: Mapping[date, Cities]

    @classmethod
    def counted(cls, rows: DataFrame) -> "TouchedDays":
        """Build from ``rows``, which should be cheap to re-read. Only one row per date is collected to the driver."""
        stats_df = rows.groupBy("record_date").agg(
            F.count("*"), F.min("city"), F.max("city")
        )
        return cls(rows, {day: Cities(*stats) for day, *stats in stats_df.collect()})

    @property
    def dates(self) -> list[date]:
        return sorted(self.cities)

    @property
    def scope(self) -> DataFrame:
        """The city-day keys with a join hint: broadcast if small enough, otherwise sort-merge."""
        return F.broadcast(self.rows) if self._are_few else never_broadcast(self.rows)

    @cached_property
    def city_scope(self) -> DataFrame:
        """The distinct cities with a join hint: broadcast if small enough, otherwise sort-merge."""
        cities_df = self.rows.select("city").distinct()
        return (
            F.broadcast(cities_df)
            if self._are_few or cities_df.count() <= MAX_BROADCAST_DAYS
            else never_broadcast(cities_df)
        )

    @property
    def fit_a_broadcast(self) -> bool:
        """Whether these city-days can be broadcast, so that joining to them does not shuffle the readings."""
        return self._are_few or self._spans is not None

    def widened(self, before: int, after: int) -> "TouchedDays":
        """Expand each city-day to include the ``before`` preceding and ``after`` following dates."""
        stats_by_date = defaultdict(list)
        for day, city_stats in self.cities.items():
            first = max(day.toordinal() - before, 1)
            last = min(day.toordinal() + after, date.max.toordinal())
            for ordinal in range(first, last + 1):
                stats_by_date[date.fromordinal(ordinal)].append(city_stats)
        offset_dates = comma_separated(
            f"date_add(record_date, {offset})" for offset in range(-before, after + 1)
        )
        expanded_df = self.rows.selectExpr(
            "city", f"explode(array({offset_dates})) AS record_date"
        ).distinct()
        expanded_df = expanded_df.filter(
            f"record_date BETWEEN {literal(date.min)} AND {literal(date.max)}"
        )
        return TouchedDays(
            expanded_df,
            {day: Cities.together(stats) for day, stats in stats_by_date.items()},
        )

    def readings_of(self, readings: DataFrame) -> DataFrame:
        """Filter ``readings`` to these city-days.

        A load affects nearly all cities on recent dates, but only a few in the older months it corrects. Each month
        partition is therefore scanned with its own city range filter, so Parquet predicate pushdown skips other cities.
        """
        if MONTH in readings.columns and self.cities:
            scans = [
                prune_month_partitions(readings, dates).filter(self._bounds(dates))
                for dates in group_dates_by_month(self.dates)
            ]
        else:
            scans = [readings.filter(self._bounds(self.dates))]
        return self._matched(union_all(scans), "left_semi")

    def other_readings(self, readings: DataFrame, only: SqlExpr = "true") -> DataFrame:
        """Exclude the readings that fall on these city-days and satisfy the optional ``only`` predicate."""
        return self._matched(readings, "left_anti", only)

    def rows_of(self, mart_df: DataFrame, day: SqlExpr) -> DataFrame:
        """Filter a mart to the rows whose ``city`` and ``day`` match these city-days."""
        return self._matched(
            mart_df.withColumns(as_column_map(recorded_at=day)), "left_semi"
        ).drop("recorded_at")

    @property
    def _are_few(self) -> bool:
        return sum(stats.number for stats in self.cities.values()) <= MAX_BROADCAST_DAYS

    @property
    def _lookup(self) -> tuple[DataFrame, SqlExpr]:
        """The lookup DataFrame for these city-days and the join condition that matches a reading's date."""
        if not self._are_few and self._spans is not None:
            return self._spans
        return (
            self.scope.select(
                *aliased_columns(day_city="city", day_date="record_date")
            ),
            "day_date = date(recorded_at)",
        )

    @cached_property
    def _spans(self) -> tuple[DataFrame, SqlExpr] | None:
        """The bitmap-encoded lookup and its join condition, or None if it is still too large to broadcast.

        City-days that exceed the broadcast limit as rows usually fit as bitmaps, which avoids shuffling the readings.
        One span is centred on the date with the most cities, so a load's date window takes one row per city.
        """
        anchor_date = literal(max(self.dates, key=lambda day: self.cities[day].number))

        def get_span_and_bit(day: SqlExpr) -> tuple[SqlExpr, SqlExpr]:
            offset = f"(datediff({day}, {anchor_date}) + {_SPAN_DAYS // 2})"
            return f"floor({offset} / {_SPAN_DAYS})", f"pmod({offset}, {_SPAN_DAYS})"

        span, bit = get_span_and_bit("record_date")
        grouped_by_span = self.rows.groupBy(
            *aliased_columns(day_city="city", span=span)
        )
        spans_df = grouped_by_span.agg(
            *aliased_columns(day_bits=f"bit_or(shiftleft(1L, {bit}))")
        )
        if spans_df.count() * _SPAN_WIDTH > MAX_BROADCAST_DAYS:
            return None
        span, bit = get_span_and_bit("date(recorded_at)")
        return F.broadcast(spans_df), f"span = {span} AND getbit(day_bits, {bit}) = 1"

    def _matched(
        self, readings: DataFrame, how: str, only: SqlExpr = "true"
    ) -> DataFrame:
        lookup_df, date_condition = self._lookup
        return readings.join(
            lookup_df, F.expr(f"city = day_city AND {date_condition} AND ({only})"), how
        )

    def _bounds(self, dates: list[date]) -> Column:
        if not dates:
            return F.lit(False)
        stats = Cities.together(self.cities[day] for day in dates)
        return F.col("city").between(stats.first, stats.last) & F.expr(
            in_date_range("recorded_at", dates[0], dates[-1])
        )


def distinct_city_days(readings: DataFrame) -> DataFrame:
    """Return the distinct ``city`` and ``record_date`` pairs, ignoring readings that lack either."""
    return (
        readings.filter(HAS_HOUR_KEY)
        .selectExpr("city", "date(recorded_at) AS record_date")
        .distinct()
    )


@contextmanager
def touched_days(load: DataFrame) -> Iterator[TouchedDays]:
    """Yield the city-days affected by a load, cached for the duration of the context."""
    with cached(distinct_city_days(load), shuffled=True) as city_days_df:
        yield TouchedDays.counted(city_days_df)


@contextmanager
def complete_days(readings: DataFrame) -> Iterator[TouchedDays]:
    """Yield the city-days that have all 24 on-the-hour readings, cached for the duration of the context."""
    with cached(_complete_city_days(readings), shuffled=True) as city_days_df:
        yield TouchedDays.counted(city_days_df)


def prune_superseded_versions(raw: DataFrame, since: datetime) -> DataFrame:
    """Prune superseded versions from ``raw`` to shrink the deduplication shuffle, always keeping the latest versions.

    For city-days with all 24 on-the-hour readings reloaded at or after ``since``, earlier versions of those readings are
    dropped. If there are too many such days to broadcast, the join would itself shuffle, so ``raw`` is returned unchanged.
    """
    reloaded_df = _complete_city_days(raw.filter(f"ingested_at >= {literal(since)}"))
    reloaded_days = TouchedDays.counted(materialize(reloaded_df, "reloaded-days"))
    if not reloaded_days.fit_a_broadcast:
        return raw
    return reloaded_days.other_readings(
        raw, only=f"{IS_ON_THE_HOUR} AND ingested_at < {literal(since)}"
    )


def _complete_city_days(readings: DataFrame) -> DataFrame:
    grouped_by_day = readings.filter(f"{HAS_HOUR_KEY} AND {IS_ON_THE_HOUR}").groupBy(
        "city", F.expr(_RECORD_DATE)
    )
    hour_bitmaps_df = grouped_by_day.agg(
        *aliased_columns(hour_bits="bit_or(shiftleft(1, hour(recorded_at)))")
    )
    return hour_bitmaps_df.filter(f"hour_bits = {2**24 - 1}").drop("hour_bits")
