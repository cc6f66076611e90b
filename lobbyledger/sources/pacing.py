"""Adaptive rate limiting for requests to the filing API.

A crawl runs in batches (turns). Within a batch, each connection backs off independently when it is
rate limited. Between batches, all responses are aggregated into one shared `ThrottleState`.
"""

import re
import time
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import or_zero, ratio
from lobbyledger.sources.pages import HTTP_RATE_LIMITED


@dataclass(frozen=True)
class RateLimitConfig:
    """Rate limit, retry and concurrency settings for the filing API.

    Attributes:
        page_pause_s: Minimum seconds between requests, across all connections.
        rate_limit_wait_s: Seconds to wait after a 429 without a valid ``Retry-After`` header.
        timeout_s: Request timeout in seconds.
        max_retries: Retries of a rate-limited request before deferring its chain to a later crawl.
        connections: Number of concurrent fetch tasks.
        chains_per_turn: Pagination chains fetched per batch before their responses are logged.
            This bounds the work lost if the crawl is interrupted.
        max_pause_s: Maximum seconds between requests after backoff.
        margin: Factor by which the request rate drops below the accepted rate after rate limiting,
            and by which it rises after a batch with no 429s.
        max_slowdown: Maximum factor by which one batch can increase the pause.
        max_wait_s: If the API asks for a longer wait, remaining work is deferred to a later crawl.
    """

    page_pause_s: float = 1.2
    rate_limit_wait_s: float = 15.0
    timeout_s: float = 15.0
    max_retries: int = 20
    connections: int = 4
    chains_per_turn: int = 500
    max_pause_s: float = 60.0
    margin: float = 1.25
    max_slowdown: float = 4.0
    max_wait_s: float = 900.0


class ThrottleState(NamedTuple):
    """The pause between requests and the earliest time for the next one, in epoch seconds."""

    pause_s: float
    not_before: float = 0.0


def parse_retry_after(header: str | None) -> float | None:
    """Parse a ``Retry-After`` header, given as a number or an HTTP date, into seconds to wait."""
    if re.fullmatch(r"\s*[0-9]{1,9}(\.[0-9]+)?\s*", header or ""):
        return float(header)
    try:
        retry_at = parsedate_to_datetime(header or "")
    except (ValueError, OverflowError):
        return None
    retry_at = retry_at.replace(tzinfo=retry_at.tzinfo or UTC)
    return max((retry_at - datetime.now(UTC)).total_seconds(), 0.0)


class Throttle:
    """Rate limiter for one connection during one batch."""

    def __init__(self, config: RateLimitConfig, state: ThrottleState):
        self.pacing = config
        self.pace = state
        self._least_wait_s = 0.0

    def is_barred(self) -> bool:
        return self.pace.not_before - time.time() > self.pacing.max_wait_s

    def wait(self) -> None:
        connection_pause_s = self.pace.pause_s * self.pacing.connections
        time.sleep(
            max(
                connection_pause_s,
                self._least_wait_s,
                self.pace.not_before - time.time(),
            )
        )

    def note(self, status: int | None, retry_after_s: float | None) -> None:
        use_default_wait = status == HTTP_RATE_LIMITED and retry_after_s is None
        self._least_wait_s = self.pacing.rate_limit_wait_s if use_default_wait else 0.0
        if retry_after_s is not None:
            self.pace = self.pace._replace(not_before=time.time() + retry_after_s)


def _rate_limit_counts() -> list[Column]:
    is_rate_limited = F.col("http_status") == HTTP_RATE_LIMITED
    return [
        F.count("*").alias("n_requests"),
        F.count_if(is_rate_limited).alias("n_refused"),
    ]


def _next_pause(config: RateLimitConfig) -> Column:
    requests_per_accepted = ratio(
        "n_requests", F.col("n_requests") - F.col("n_refused")
    )
    slowdown = F.least(
        requests_per_accepted * config.margin, F.lit(config.max_slowdown)
    )
    factor = F.when(F.col("n_refused") > 0, slowdown).otherwise(1 / config.margin)
    min_pause_s = config.page_pause_s
    max_pause_s = max(config.max_pause_s, config.page_pause_s)
    return F.least(
        F.greatest(F.col("pause_s") * factor, F.lit(min_pause_s)), F.lit(max_pause_s)
    )


def next_throttle_state(turn: DataFrame, config: RateLimitConfig) -> ThrottleState:
    """Compute the next state from a batch's logged attempts, or the maximum rate if it is empty."""
    state_aggs = [F.max(name).alias(name) for name in ThrottleState._fields]
    stats = turn.agg(*_rate_limit_counts(), *state_aggs)
    return ThrottleState(
        *stats.select(_next_pause(config), or_zero("not_before")).first()
    )


def compute_hourly_pacing(
    responses: DataFrame, config: RateLimitConfig = RateLimitConfig()
) -> DataFrame:
    """Compute hourly request and 429 counts, mean ``pause_s``, and the recommended next pause."""
    elapsed_s = (F.max("fetched_at") - F.min("fetched_at")).cast("decimal(18,6)")
    hourly_stats = responses.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour")
    ).agg(*_rate_limit_counts(), ratio(elapsed_s, F.count("*") - 1).alias("pause_s"))
    return hourly_stats.withColumn("next_pause_s", _next_pause(config))
