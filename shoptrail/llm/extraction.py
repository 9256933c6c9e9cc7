"""Main text extraction from web pages using wrapper induction.

Each page is parsed once. The distinct layouts of a host are aligned with its most frequent layout, which maps every
node to a slot in the host's template. Text statistics are then aggregated per slot across all pages, a wrapper that
marks the content nodes is induced for each layout, and Spark applies it. Hosts are only ever aggregated, so the job
tolerates any amount of host skew.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm.batches import make_arrow_udf, map_texts
from shoptrail.llm.dom import Layout, parse_page
from shoptrail.llm.tree_matching import slot_names
from shoptrail.llm.wrappers import (
    MIN_RECURRING_SHARE,
    RecurringText,
    SlotStats,
    induce_wrapper,
)
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import first_per_key
from shoptrail.sources.storage import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# Matches the full text of a comment section heading, such as "12 comments" or "Leave a reply".
_COMMENT_HEADING_PATTERN = (
    r"(?i)^[\W\d]*+(?:(?:add|all|an?|latest|leave|no|one|our|post|readers?\W?|recent|top|users?|write|your) ){0,3}"
    r"(?:comments?|reply|replies|commentaires?|comentarios?|kommentare?|join the (?:conversation|discussion)"
    r"|have your say|what (?:our |other )?(?:readers|users|visitors) (?:say|think|are saying))[\W\d]*+$"
)

_BLOCK_TYPE = pa.struct(
    {"node": pa.int32(), "text": pa.string(), "link_chars": pa.int32()}
)
_PAGE_TYPE = pa.struct({"layout": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)})
_WRAPPER_TYPE = pa.struct(
    {"content": pa.list_(pa.bool_()), "refrains": pa.list_(pa.list_(pa.int64()))}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``, one line per block.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. A page
    that is null, empty or has no article yields an empty string, and malformed markup is parsed on a best-effort basis.
    Pages without a host (e.g. a null url) are grouped by layout instead. Duplicate rows and rows with a null id each
    produce an output row. Ties for a host's most frequent layout are broken by the layout string. Empty input yields
    empty output, and other columns are ignored.
    """
    parsed = materialize(_parse_pages(pages))
    layouts = materialize(_align_layouts(parsed))
    wrappers = materialize(
        _induce_wrappers(layouts, _aggregate_slot_stats(parsed, layouts))
    )
    is_content = col("content")
    boilerplate = col("refrains")
    content_blocks = F.filter(
        "blocks",
        lambda block: is_content[block.node]
        & ~array_contains(boilerplate[block.node], xxhash64(block.text)),
    )
    return lookup(parsed, wrappers, "key").select(
        "page_id", "url", concat_ws("\n", content_blocks["text"]).alias("text")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``blocks`` and derive a join ``key`` from its ``host`` and ``layout``."""

    def parse_batch(documents: pa.Array) -> pa.Array:
        parsed = map(parse_page, documents.to_pylist())
        return pa.array(
            [
                (json.dumps(layout), list(map(tuple, blocks)))
                for layout, blocks in parsed
            ],
            _PAGE_TYPE,
        )

    schema = "struct<layout: string, blocks: array<struct<node: int, text: string, link_chars: int>>>"
    parsed = pages.select(
        "page_id", "url", map_texts("html", parse_batch, schema).alias("page")
    ).select("*", "page.*")
    host = coalesce(
        nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")), md5("layout")
    )
    return parsed.drop("page").withColumns(
        {"host": host, "key": unhex(md5(concat_ws(" ", host, "layout")))}
    )


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Return each host's distinct layouts with their page count (``pages``) and per-node slot ids (``slots``)."""

    def align_batch(layouts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array(
            map(slot_names, _read_layouts(layouts), _read_layouts(templates)),
            pa.list_(pa.string()),
        )

    layouts = materialize(
        parsed.groupBy("key", "host", "layout").agg(count("*").alias("pages"))
    )
    templates = first_per_key(layouts, ["host"], [desc("pages"), "layout"]).selectExpr(
        "host", "layout AS template"
    )
    names = make_arrow_udf(align_batch, "array<string>")("layout", "template")
    aligned = lookup(layouts, templates, "host", "inner").withColumn("slots", names)
    slot_ids = transform("slots", lambda name: xxhash64("host", name)).alias("slots")
    return aligned.select("key", "layout", "pages", slot_ids)


def _aggregate_slot_stats(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Aggregate the `SlotStats` fields per ``slot``. Texts are reduced to hashes and lengths before any shuffle."""
    block_metrics = transform(
        "blocks",
        lambda block: struct(
            block.node.alias("node"),
            xxhash64(block.text).alias("hash"),
            length(block.text).alias("length"),
            block.link_chars.alias("link_chars"),
            block.text.rlike(_COMMENT_HEADING_PATTERN).alias("announces"),
        ),
    )
    page_metrics = parsed.select("key", array_distinct(block_metrics).alias("blocks"))
    blocks_with_slots = transform(
        "blocks", lambda block: block.withField("slot", col("slots")[block.node])
    )
    blocks = lookup(
        page_metrics, layouts.select("key", "slots"), "key", "inner"
    ).select(inline(blocks_with_slots))
    text_stats = blocks.groupBy("slot", "hash", "length", "announces").agg(
        count("*").alias("uses"), F.sum("link_chars").alias("links")
    )
    page_counts = (
        layouts.select(explode("slots").alias("slot"), "pages")
        .groupBy("slot")
        .agg(F.sum("pages").alias("pages"))
    )
    is_recurring = (col("uses") > 1) & (
        col("uses") >= MIN_RECURRING_SHARE * col("pages")
    )
    by_slot = lookup(text_stats, materialize(page_counts), "slot", "inner").groupBy(
        "slot", "pages"
    )
    return by_slot.agg(
        F.sum(col("uses") * col("length")).alias("chars"),
        F.sum("length").alias("distinct_chars"),
        F.sum("links").alias("link_chars"),
        F.sum(col("uses") * col("announces").cast("int")).alias("comment_pages"),
        collect_list(
            when(is_recurring, struct("hash", "length", col("uses").alias("pages")))
        ).alias("recurring"),
    )


def _induce_wrappers(layouts: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Induce a wrapper per ``key``: each node's ``content`` flag and boilerplate hashes to exclude (``refrains``)."""

    def induce_batch(layout_json: pa.Array, node_stats: pa.Array) -> pa.Array:
        by_node = (
            {
                entry["node"]: _build_slot_stats(**entry["totals"])
                for entry in entries.as_py()
            }
            for entries in node_stats
        )
        return pa.array(
            map(induce_wrapper, _read_layouts(layout_json), by_node), _WRAPPER_TYPE
        )

    nodes = layouts.select("key", posexplode("slots").alias("node", "slot"))
    stats_structs = slot_stats.select(
        "slot", struct(*slot_stats.drop("slot").columns).alias("totals")
    )
    nodes_with_stats = lookup(nodes, stats_structs, "slot", "inner")
    layout_stats = nodes_with_stats.groupBy("key").agg(
        collect_list(struct("node", "totals")).alias("nodes")
    )
    wrapper = make_arrow_udf(
        induce_batch, "struct<content: array<boolean>, refrains: array<array<long>>>"
    )("layout", "nodes")
    return (
        layouts.join(layout_stats, "key")
        .select("key", wrapper.alias("wrapper"))
        .select("key", "wrapper.*")
    )


def _build_slot_stats(recurring: list[dict], **totals: int) -> SlotStats:
    return SlotStats(**totals, recurring=[RecurringText(**text) for text in recurring])


def _read_layouts(column: pa.Array) -> Iterator[Layout]:
    return (Layout.from_lists(json.loads(value.as_py())) for value in column)
