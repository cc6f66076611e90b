"""Helpers for inspecting Spark physical plans."""

import re


def get_query_plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


def get_scanned_columns(df):
    """Return the column names read by the plan's file scans, including nested fields."""
    read_schemas = re.findall(r"ReadSchema: (.*)", get_query_plan(df))
    return {name for schema in read_schemas for name in re.findall(r"(\w+):", schema)}


def get_operator_input_columns(operator, plans):
    """Return the input column names for each occurrence of ``operator`` in ``plans``."""
    inputs = re.findall(
        rf"\(\d+\) {operator}\b.*\nInput ?\[\d+\]: (.*)", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def measure(df, metric):
    """Execute ``df`` and sum the given Spark SQL metric over the executed plan."""

    def sum_metric(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        node_metric = node.metrics().get(metric)
        children = node.children()
        children_total = sum(
            sum_metric(children.apply(n)) for n in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())
