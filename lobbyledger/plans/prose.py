"""Generate each company's brief from its prompt, in resumable batches."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.session import enable_pickle_by_value
from lobbyledger.sinks.batches import UpsertTable
from lobbyledger.staging import iter_batches, materialize

BATCH_SIZE = 50_000

_BRIEF_SCHEMA = (
    "company string, writer string, prompt_digest string, brief string, error string"
)
_REQUEST_KEY = ["company", "writer", "prompt_digest"]


@dataclass(frozen=True)
class BriefWriter:
    """A language model or other backend that generates text from a prompt.

    Attributes:
        name: Stored with every brief. Briefs stored under a different writer name are regenerated.
        connect: Called once per task to open a client or load a model. It returns a function that
            maps a prompt to a brief and is responsible for retries and rate limiting.
    """

    name: str
    connect: Callable[[], Callable[[str], str]]

    def answer(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Generate a brief per prompt, recording failures in ``error`` instead of raising."""
        generate = self.connect()

        def try_generate(prompt: str) -> tuple[str | None, str | None]:
            try:
                brief = generate(prompt).strip()
            except Exception as exc:
                return None, f"{type(exc).__name__}: {exc}"
            return (brief, None) if brief else (None, "empty answer")

        for batch in batches:
            results = pd.DataFrame(
                map(try_generate, batch["prompt"]), columns=["brief", "error"]
            )
            yield batch[_REQUEST_KEY].join(results)


def draft_from_facts(prompt: str) -> str:
    """Format the facts listed in a prompt as sentences, without calling a model."""
    facts = re.findall(r"^- ([^:\n]+): (.+)$", prompt, flags=re.MULTILINE)
    return " ".join(f"{label}: {value.strip().rstrip('.')}." for label, value in facts)


# For dry runs and environments without model access.
FACT_DRAFT_WRITER = BriefWriter("fact-draft", lambda: draft_from_facts)


def generate_briefs(
    prompts: DataFrame,
    writer: BriefWriter,
    folder: str,
    batch_size: int = BATCH_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Store a brief per ``company`` and ``prompt``, and return them in the ``brief_texts`` format.

    Each batch is persisted as it completes. ``tasks`` sets the number of concurrent prompts and
    defaults to one per cluster core. A later call with the same ``folder`` generates only the
    briefs that are missing, failed or stale.
    """
    enable_pickle_by_value()
    spark = prompts.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    table = UpsertTable(spark, folder, StructType.fromDDL(_BRIEF_SCHEMA), ["company"])
    key_cols = {"writer": F.lit(writer.name), "prompt_digest": F.sha2("prompt", 256)}
    requests = materialize(prompts.select("company", "prompt").withColumns(key_cols))
    pending = requests.join(
        table.read().where(F.col("brief").isNotNull()), _REQUEST_KEY, "left_anti"
    )
    for batch in iter_batches(pending, batch_size):
        briefs = batch.repartition(tasks, "company").mapInPandas(
            writer.answer, _BRIEF_SCHEMA
        )
        table.upsert(briefs, table.changes.next_batch())
    current_briefs = table.read().join(requests, _REQUEST_KEY, "left_semi")
    return current_briefs.select("company", "brief", "writer", "error")
