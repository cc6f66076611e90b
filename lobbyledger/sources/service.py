"""Page sources backed by the paginated filing API or by recorded responses.

A page source takes a table of requests (``client_name``, ``filing_year``, ``page_no``) and returns
one ``api_responses`` row per attempt, for the requested page and all subsequent pages.
"""

import http.client
import itertools
import json
import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import NamedTuple, Protocol
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger import schemas
from lobbyledger.operators.crawl import (
    PAGE_KEY,
    first_page_url,
    annotate_responses,
    build_resume_plan,
    walk_chains,
)
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import running_sums
from lobbyledger.session import enable_pickle_by_value
from lobbyledger.sinks.batches import AppendTable
from lobbyledger.sources.pacing import (
    RateLimitConfig,
    Throttle,
    next_throttle_state,
    parse_retry_after,
)
from lobbyledger.sources.pages import HTTP_OK, HTTP_RATE_LIMITED
from lobbyledger.staging import iter_batches, materialize_table, new_staging_path

logger = logging.getLogger(__name__)

# The US Senate's public filing search endpoint.
SENATE_FILINGS_URL = "https://lda.senate.gov/api/v1/filings/"

# Spark gives each task 2^33 row ids, so this leaves room for 1,024 connections.
_IDS_PER_BATCH = 2**43

# Each logged attempt also records its connection's `ThrottleState` after the response.
_THROTTLE_STATE_SCHEMA = "pause_s double, not_before double"


class HttpResponse(NamedTuple):
    """An HTTP response and its optional retry delay. ``status`` is None if no response arrived."""

    status: int | None
    body: str | None
    retry_after_s: float | None = None


# Takes a URL and a timeout.
Transport = Callable[[str, float], HttpResponse]


class PageSource(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return the responses to ``requests``. Re-evaluating the result must not refetch them."""


@dataclass(frozen=True)
class RecordedPageSource:
    """Serves pages from a table of recorded responses, without network access."""

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        # Chain traversal filters to the requested chains after the bodies are reduced to flags.
        # Filtering here would shuffle every body.
        return self.responses


@dataclass(frozen=True)
class ReplayPageSource:
    """Replays each page's recorded responses in their original order.

    If a request includes its page's number of previous ``attempts``, those responses are skipped.
    """

    responses: DataFrame

    @cached_property
    def _verdicts(self) -> DataFrame:
        annotated = materialize_table(annotate_responses(self.responses).drop("body"))
        return materialize_table(
            running_sums(annotated, PAGE_KEY, ["response_id"], {"turn": F.lit(1)})
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        remaining = self._verdicts
        if "attempts" in requests.columns:
            with_attempts = skew_join(
                remaining, requests.select(*PAGE_KEY, "attempts"), PAGE_KEY, "left"
            )
            remaining = with_attempts.where(
                F.col("turn") > F.coalesce("attempts", F.lit(0))
            ).drop("attempts")
        visited_pages = walk_chains(requests, remaining).select(
            *PAGE_KEY, F.col("response_id").alias("answer")
        )
        should_replay = F.col("response_id") <= F.coalesce("answer", "response_id")
        replayed_ids = (
            skew_join(remaining, visited_pages, PAGE_KEY)
            .where(should_replay)
            .select("response_id")
        )
        return self.responses.join(
            materialize_table(replayed_ids), "response_id", "left_semi"
        )


def http_get(url: str, timeout_s: float) -> HttpResponse:
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return HttpResponse(
                response.status, response.read().decode("utf-8", errors="replace")
            )
    except urllib.error.HTTPError as error:
        return HttpResponse(
            error.code, None, parse_retry_after(error.headers.get("Retry-After"))
        )
    except (OSError, http.client.HTTPException):
        return HttpResponse(None, None)


def _next_url(url: str, body: str | None) -> str | None:
    """Return the URL of the next page, if any. Cross-origin links are not followed."""
    try:
        link = json.loads(body)["next"]
        target = urljoin(url, link) if link else None
    except (ValueError, TypeError, KeyError):
        return None
    return target if target and urlsplit(target)[:2] == urlsplit(url)[:2] else None


def _fetch_with_retries(
    url: str, transport: Transport, throttle: Throttle
) -> Iterator[dict]:
    """Fetch one page and yield each attempt, retrying on HTTP 429 up to the retry limit."""
    for _ in range(throttle.pacing.max_retries + 1):
        throttle.wait()
        status, body, retry_after_s = HttpResponse(
            *transport(url, throttle.pacing.timeout_s)
        )
        throttle.note(status, retry_after_s)
        now = datetime.now(UTC).replace(tzinfo=None)
        yield {
            "fetched_at": now,
            "http_status": status,
            "body": body,
            **throttle.pace._asdict(),
        }
        if status != HTTP_RATE_LIMITED or throttle.is_barred():
            return


def _fetch_chains(
    batches: Iterator[pd.DataFrame], transport: Transport, throttle: Throttle
) -> Iterator[pd.DataFrame]:
    for request in itertools.chain.from_iterable(
        batch.itertuples() for batch in batches
    ):
        url, visited = request.url, set()
        while url and url not in visited and not throttle.is_barred():
            attempts = pd.DataFrame(
                _fetch_with_retries(url, transport, throttle), dtype=object
            )
            yield attempts.assign(
                client_name=request.client_name,
                filing_year=request.filing_year,
                page_no=request.page_no + len(visited),
            )
            visited.add(url)
            last_attempt = attempts.iloc[-1]
            url = (
                _next_url(url, last_attempt.body)
                if last_attempt.http_status == HTTP_OK
                else None
            )


@dataclass(frozen=True)
class LivePageSource:
    """Fetches from the API, logging responses after each batch of ``pacing.chains_per_turn`` chains.

    Reusing an earlier crawl's ``log_dir`` resumes each incomplete pagination chain at its first
    missing page. The result contains both new and earlier responses, excluding earlier failures
    that have now been retried.

    Each batch derives its throttle state from the last logged batch, so a ``Retry-After`` received
    by one connection also applies to the other connections and to later crawls.
    """

    base_url: str = SENATE_FILINGS_URL
    pacing: RateLimitConfig = RateLimitConfig()
    transport: Transport = http_get
    log_dir: str | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        enable_pickle_by_value()
        spark = requests.sparkSession
        log_dir = self.log_dir or new_staging_path(spark, "responses")
        log = AppendTable(
            spark,
            log_dir,
            StructType.fromDDL(
                f"{schemas.VALIDATED_RESPONSES_SCHEMA}, {_THROTTLE_STATE_SCHEMA}"
            ),
        )
        first_new_id = log.next_batch() * _IDS_PER_BATCH
        pending_pages = build_resume_plan(requests, log.read()).select(PAGE_KEY)

        page_param = F.when(F.col("page_no") > 1, F.format_string("page=%d", "page_no"))
        search_url = first_page_url(self.base_url, "client_name", "filing_year")
        pending_requests = pending_pages.withColumn(
            "url", F.concat_ws("&", search_url, page_param)
        )
        batches = iter_batches(pending_requests, self.pacing.chains_per_turn)
        # Skip empty batches, which would log no throttle state.
        for chains in (batch for batch in batches if not batch.isEmpty()):
            batch_id = log.next_batch()
            last_batch = log.read_batches(log.batches()[-1:])
            throttle = Throttle(
                self.pacing, next_throttle_state(last_batch, self.pacing)
            )
            if throttle.is_barred():
                retry_at = datetime.fromtimestamp(throttle.pace.not_before, UTC)
                logger.warning(
                    "The service takes no requests until %s; crawl again then", retry_at
                )
                break
            fetch_partition = partial(
                _fetch_chains, transport=self.transport, throttle=throttle
            )
            attempts = chains.repartition(self.pacing.connections).mapInPandas(
                fetch_partition,
                f"{schemas.API_ATTEMPTS_SCHEMA}, {_THROTTLE_STATE_SCHEMA}",
            )
            response_id = F.monotonically_increasing_id() + batch_id * _IDS_PER_BATCH
            log.write(
                annotate_responses(attempts.withColumn("response_id", response_id)),
                batch_id,
            )
        is_retained = F.col("readable") | (F.col("http_status") == HTTP_RATE_LIMITED)
        return log.read().where(is_retained | (F.col("response_id") >= first_new_id))
