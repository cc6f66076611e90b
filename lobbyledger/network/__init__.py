"""Graph analyses of companies, firms and client names.

Every step is an equi-join and an aggregation with a bounded buffer, so the neighbours of a
high-degree node are never collected in one place. Iterative algorithms truncate their lineage by
checkpointing to the shared checkpoint directory.
"""
