"""A content-addressed web archive that stores deduplicated payloads and exact record headers."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.folders import list_names
from lobbyledger.llm.frames import shuffle_cleanup
from lobbyledger.llm.warc import UNKNOWN_DATE, build_record_headers, page_payload
from lobbyledger.operators.joins import skew_join
from lobbyledger.sinks.releases import ReleaseStore


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


@dataclass(frozen=True)
class ContentArchive:
    """Two Parquet tables under ``path``, joined on the payload's SHA-256 ``digest``.

    ``payloads`` is written first, so a header never references a missing payload. Writing to an
    existing archive appends all headers but only new payloads. Reusing a ``crawl`` name atomically
    replaces that crawl's headers, which makes reruns idempotent. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str

    @property
    def heads(self) -> DataFrame:
        current_release = ReleaseStore(self.spark, f"{self.path}/heads").current()
        reader = self.spark.read.schema("head binary, digest binary")
        return reader.parquet(*map(current_release.path, current_release.outputs))

    @property
    def payloads(self) -> DataFrame:
        reader = self.spark.read.schema("digest binary, payload binary")
        return reader.parquet(f"{self.path}/payloads")

    def store_pages(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 1000,
        date: str = UNKNOWN_DATE,
        crawl: str | None = None,
    ) -> None:
        """Store one record per page using `warc.build_record_headers`. The input may be empty."""
        payloads_df = pages_df.select(page_payload().alias("payload"))
        self._store(
            build_record_headers(pages_df, min_revisit_bytes, date), payloads_df, crawl
        )

    def store_records(self, records_df: DataFrame, crawl: str | None = None) -> None:
        """Store (``head``, ``payload``) records unchanged, treating null payloads as empty."""
        filled_df = records_df.select(
            "head", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        headers_df = filled_df.select("head", _payload_digest().alias("digest"))
        self._store(headers_df, filled_df.select("payload"), crawl)

    def _store(
        self, headers_df: DataFrame, payloads_df: DataFrame, crawl: str | None
    ) -> None:
        # Deduplicate on the payload bytes; each task drops its local duplicates before the shuffle.
        new_payloads_df = payloads_df.distinct().select(
            _payload_digest().alias("digest"), "payload"
        )
        if list_names(self.spark, f"{self.path}/payloads"):
            new_payloads_df = new_payloads_df.join(self.payloads, "digest", "left_anti")
        header_store = ReleaseStore(self.spark, f"{self.path}/heads")
        with shuffle_cleanup(self.spark), header_store.publishing() as release_dir:
            new_payloads_df.write.parquet(
                f"{self.path}/payloads", mode="append", compression="zstd"
            )
            headers_df.write.parquet(
                f"{release_dir}/{crawl or uuid.uuid4().hex}", compression="zstd"
            )

    def records(self) -> DataFrame:
        """Return the exact ``head`` and ``payload`` bytes of every record, in no particular order.

        Each payload is verified against its digest. A missing or corrupt payload raises an error.
        """
        has_digest = F.col("digest").isNotNull()
        joined_df = skew_join(
            self.heads.where(has_digest), self.payloads, "digest", "left"
        )
        error_message = F.concat(F.lit("Missing or damaged payload "), F.hex("digest"))
        digest_matches = _payload_digest() == F.col("digest")
        verified_payload = F.when(digest_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        header_only_df = self.heads.where(~has_digest).select("head", F.lit(b""))
        return joined_df.select("head", verified_payload.alias("payload")).union(
            header_only_df
        )
