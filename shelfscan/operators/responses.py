"""Build JSON responses. The caller controls the page size, so each response is split into ordered parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from shelfscan.functions import json_write
from shelfscan.functions.paging import page_number, page_size

HITS_PER_PART = 1000


def build_response_parts(
    sections: DataFrame, hits: DataFrame, call_col: str, request_col: str
) -> DataFrame:
    """Build each call's ``response`` in parts that form one JSON object when concatenated by zero-based ``part_no``.

    ``sections`` has one or two requests per call, with their ``section`` (data or data_att), ``total``, ``skip``,
    ``size`` and ``paging``, which is null if no pagination metadata is requested. ``hits`` has each request's
    ``hit_no`` and ``source``. A response with up to about ``HITS_PER_PART`` hits fits in a single part.
    """
    is_main = col("section") == "data"
    paging = col("paging")
    call_window = Window.partitionBy(call_col)
    hit_count = greatest(lit(0), least(col("size"), col("total") - col("skip")))
    page_json = when(
        paging.isNotNull(),
        json_write.page_entry(page_number(paging), page_size(paging), col("total")),
    )
    main_prefix = concat(lit("{"), concat_ws(",", page_json, lit('"data":[')))
    section_offsets = sections.select(
        col(call_col).alias("call"),
        col(request_col).alias("request"),
        "skip",
        when(is_main, main_prefix).otherwise('],"data_att":[').alias("opening"),
        (
            F.sum(hit_count + 1).over(call_window.orderBy("section")) - hit_count - 1
        ).alias("start"),
        when(is_main, F.sum(hit_count + 1).over(call_window)).alias("end"),
    )
    delimiters = section_offsets.selectExpr(
        "call", "stack(2, start, opening, end, ']}') AS (place, text)"
    ).dropna()
    documents = (
        hits.select(col(request_col).alias("request"), "hit_no", "source")
        .join(section_offsets, "request")
        .selectExpr(
            "call",
            "start + hit_no - skip",
            "concat(if(hit_no - skip > 1, ',', ''), source)",
        )
    )
    part_no = expr(f"place div {HITS_PER_PART} AS part_no")
    text = array_join(sort_array(collect_list(struct("place", "text"))).text, "")
    return (
        delimiters.union(documents)
        .groupBy(col("call").alias(call_col), part_no)
        .agg(text.alias("response"))
    )
