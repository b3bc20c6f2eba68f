"""SQL that names tables as ``<layer>.<table>``, without databases in the session's catalog.

Spark's own parser says where a query names tables and columns, so quotes,
backticks, comments and aliases need no rules here. Each table name is replaced
by that of a temporary view, which is dropped once Spark has analysed the query.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def _items(found) -> list:
    return [found.apply(i) for i in range(found.size())]


def _nodes(plan, parent: str = "") -> Iterator[tuple]:
    """All nodes of a parsed query, those of its subqueries too, with the kind of node around each."""
    yield plan, parent
    for node in _items(plan.children().toList()):
        yield from _nodes(node, plan.getClass().getSimpleName())
    for node in _items(plan.innerChildren().toList()) + _items(plan.subqueries().toList()):
        yield from _nodes(node)


def _expressions(found) -> Iterator:
    for expression in _items(found.toList()):
        yield expression
        yield from _expressions(expression.children())


def _span(node) -> tuple[int, int]:
    return node.origin().startIndex().get(), node.origin().stopIndex().get() + 1


#: Around a table, these mean that it has a new name or comes from "TABLE name", which takes none.
_UNNAMED = {"", "SubqueryAlias", "Union", "Intersect", "Except", "Distinct", "Sort", "GlobalLimit", "LocalLimit", "Offset"}


def run_layer_sql(spark: SparkSession, text: str, layers: list[str],
                  table: Callable[[str, str], DataFrame]) -> DataFrame:
    """The result of a query; ``table`` gives the rows behind a layer and a table name (lower case)."""
    edits: dict[tuple[int, int], str] = {}
    views: dict[tuple[str, str], str] = {}
    nodes = list(_nodes(spark._jsparkSession.sessionState().sqlParser().parsePlan(text)))
    for node, parent in nodes:
        kind = node.getClass().getSimpleName()
        table_node = _items(node.children().toList())[0] if kind == "Sample" else node
        if table_node.getClass().getSimpleName() != "UnresolvedRelation":
            continue
        parts = [part.lower() for part in _items(table_node.multipartIdentifier())]
        if len(parts) == 2 and parts[0] in layers:
            edits[_span(table_node)] = views.setdefault(tuple(parts), f"layer_table_{uuid.uuid4().hex}")
            if parent not in _UNNAMED | {"Sample"}:  # columns may be given with the table's name
                edits[_span(node)[1], _span(node)[1]] = f" AS `{parts[1]}`"
    for node, _ in nodes:
        for name in _expressions(node.expressions()):
            kind, (start, end) = name.getClass().getSimpleName(), (0, 0)
            if kind == "UnresolvedAttribute":
                parts = _items(name.nameParts())
            elif kind == "UnresolvedStar" and name.target().isDefined():
                parts = _items(name.target().get())
            else:
                continue
            if tuple(part.lower() for part in parts[:2]) in views and len(parts) > (kind == "UnresolvedAttribute") + 1:
                start, end = _span(name)
                edits[start, end] = re.sub(r"^(`[^`]*`|[^.`]*)\.", "", text[start:end])
    for (start, end), new in sorted(edits.items(), reverse=True):
        text = text[:start] + new + text[end:]
    try:
        for (layer, name), view in views.items():
            table(layer, name).createOrReplaceTempView(view)
        return spark.sql(text)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
