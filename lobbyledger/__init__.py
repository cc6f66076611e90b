"""Spark jobs that turn lobbying disclosures into spend trends, signals, profiles and briefs."""

from lobbyledger.config import DEFAULT_STUDY, INDIA_CORRIDOR, Study, Topic

__all__ = ["DEFAULT_STUDY", "INDIA_CORRIDOR", "Study", "Topic"]
