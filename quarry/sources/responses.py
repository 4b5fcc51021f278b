"""Stored JSON answers of a paged web service, read strictly.

Spark's own JSON reader takes broken and wrongly typed answers for good ones in some cases, so the
bodies are parsed in Arrow batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PAGE_FIELDS = "total_results int, results array<struct<id:bigint,title:string>>"
_TOTAL = pa.int32()
_RESULTS = pa.list_(pa.struct([("id", pa.int64()), ("title", pa.string())]))


def _whole(value, bits: int) -> int | None:
    return value if type(value) is int and -(1 << bits - 1) <= value < 1 << bits - 1 else None


def _text(value) -> str | None:
    """A string as it is, but half a surrogate pair, which is no character, as its escape."""
    if not isinstance(value, str):
        return None
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", value)


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_page(body: str | None) -> tuple[int | None, list[dict] | None]:
    """``total_results`` and the listed items of an answer; both None if it is not a page.

    A page is one complete JSON object whose ``results`` is a list. Items keep their order; an id or title
    that is missing or of another type is None.
    """
    try:
        page = json.loads(body or "", parse_constant=_refuse, parse_int=lambda digits: int(digits) if len(digits) < 25 else None)
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(page, dict) or not isinstance(page.get("results"), list):
        return None, None
    items = [item if isinstance(item, dict) else {} for item in page["results"]]
    return _whole(page.get("total_results"), 32), [{"id": _whole(i.get("id"), 64), "title": _text(i.get("title"))} for i in items]


def parse_pages(responses: DataFrame, body: str = "body") -> DataFrame:
    """Replace the column ``body`` by ``total_results`` and ``results`` (see ``parse_page``)."""
    kept = [c for c in responses.columns if c != body]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [parse_page(text) for text in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([p[0] for p in pages], _TOTAL), pa.array([p[1] for p in pages], _RESULTS)],
                [*kept, "total_results", "results"])

    schema = StructType(responses.select(*kept).schema.fields + StructType.fromDDL(PAGE_FIELDS).fields)
    return responses.select(*kept, body).mapInArrow(parse, schema)
