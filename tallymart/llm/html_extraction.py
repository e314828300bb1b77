"""Main-text extraction from web pages using per-host wrapper induction.

Each page is aligned with its host's exemplar page to assign its nodes to slots. Counts across all
pages then separate constant slots (template) from varying slots (content). Only hashes are
shuffled for the counts, and a host's pages are never collected into a single task.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.corpus import digest, or_empty
from tallymart.llm.html_tree import HEADING_TAGS, PROSE_TAGS, parse
from tallymart.llm.html_wrappers import (
    TreeAligner,
    Wrapper,
    container_of,
    build_exemplar,
    fingerprint,
    main_text,
    content_fingerprint,
)
from tallymart.llm.staging import stage, staged
from tallymart.operators.joins import skew_join

OBSERVATION_SCHEMA = (
    "host string, story bigint, slot bigint, container bigint, block bigint, chars bigint, "
    "prose boolean"
)
# Text is classified as template when it appears in at least this fraction of a slot's stories.
TEMPLATE_SHARE = 0.9
# Wrappers with up to this many facts are inlined in each page row. Larger ones are joined by key.
MAX_INLINE_FACTS = 1024
# Fact kinds. A fact's key identifies a weighted container, a template slot or a constant block.
CONTAINER, SLOT, BLOCK = range(3)
HOST_CACHE_SIZE = 256


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace `html` with the extracted `text` and `n_chars`. `pages` needs `url` and `html`.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and comments. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined by "\\n" in document order. Null html yields an empty string.
    Pages without a usable url, or from a host with few stories, fall back to single-page
    heuristics. Pass `wrappers` to reuse the output of `induce_wrappers` from an earlier crawl.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages)
    passthrough_cols = [
        name
        for name in pages.columns
        if name.lower() not in ("html", "text", "n_chars")
    ]
    hosts = wrappers.where(isnull("fact")).drop("fact")
    joined = skew_join(
        pages.select(struct("*").alias("row"), _url_host()), hosts, "host", "left"
    )
    joined = joined.withColumn("wrapper", col("host"))
    large_host_facts = wrappers.where(isnotnull("fact")).select(
        "host", "fact.key", "fact"
    )
    if not large_host_facts.isEmpty():
        joined = _look_up_facts(joined, large_host_facts)
    extract_udf = arrow_udf(_extract_texts, "string")
    return joined.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        extract_udf(or_empty("row.html"), "wrapper", "exemplar", "facts").alias("text"),
    ).withColumn("n_chars", length("text").cast("long"))


@staged
def induce_wrappers(
    pages: DataFrame, min_stories: int = 3, min_prose_stories: int = 8
) -> DataFrame:
    """Return one row per `host` with its `exemplar` and the `facts` learned from its pages.

    A host with too many facts to inline is flagged `large` and gets one extra row per `fact`.

    Counts are over stories, i.e. pages deduplicated by their long blocks, so that duplicate pages
    do not make an article look constant. A slot is classified as template when nearly all its
    texts recur in at least `min_stories` stories. Headings and plain paragraphs are classified per
    text rather than per slot, and require `min_prose_stories`.
    """
    pages = pages.select(_url_host(), "html").where(
        (col("host") != "") & (col("html") != "")
    )
    exemplars = stage(
        pages.groupBy("host")
        .agg(min_by("html", xxhash64("html")).alias("html"))
        .select("host", arrow_udf(_build_exemplars, "binary")("html").alias("exemplar"))
    )
    observations = stage(
        skew_join(pages, exemplars, "host").mapInArrow(
            _extract_block_observations, OBSERVATION_SCHEMA
        )
    )
    story_count = count_distinct("story")
    slot_counts = stage(
        observations.groupBy("host", "slot").agg(story_count.alias("slot_stories"))
    )
    blocks = observations.groupBy(
        "host", "slot", "container", "prose", "block", "chars"
    )
    blocks = skew_join(
        blocks.agg(story_count.alias("stories")), slot_counts, ["host", "slot"]
    )

    min_count = when(col("prose"), min_prose_stories).otherwise(min_stories)
    is_constant = col("stories") >= greatest(
        min_count, TEMPLATE_SHARE * col("slot_stories")
    )
    recurring_count = F.sum(
        when(col("stories") >= min_stories, col("stories")).otherwise(0)
    )
    is_boilerplate = recurring_count >= TEMPLATE_SHARE * F.sum("stories")
    is_varying = col("stories") < col("slot_stories")
    eligible_blocks = blocks.where(col("slot_stories") > 1)
    slots = eligible_blocks.groupBy(
        "host", "slot", "container", "prose", "slot_stories"
    ).agg(
        F.sum(when(is_varying, col("chars")).otherwise(0)).alias("varying"),
        (is_boilerplate & ~col("prose")).alias("template"),
    )
    slots = stage(slots)
    weights = slots.groupBy("host", "container").agg(
        (F.sum("varying") / F.max("slot_stories")).alias("weight")
    )
    facts = stage(
        weights.select("host", _fact_struct(CONTAINER, "container", col("weight")))
        .union(slots.where("template").select("host", _fact_struct(SLOT, "slot")))
        .union(
            eligible_blocks.where(is_constant).select(
                "host", _fact_struct(BLOCK, "block")
            )
        )
    )
    size_flags = stage(
        facts.groupBy("host").agg((count("*") > MAX_INLINE_FACTS).alias("large"))
    )
    facts = skew_join(facts, size_flags, "host")
    inline_facts = (
        facts.where("not large")
        .groupBy("host")
        .agg(collect_list("fact").alias("facts"))
    )
    hosts = exemplars.join(size_flags, "host", "left").join(
        inline_facts, "host", "left"
    )
    return hosts.unionByName(facts.where("large"), allowMissingColumns=True)


def _fact_struct(kind: int, key_col: str, weight: Column | float = 0.0) -> Column:
    fields = (
        lit(kind).alias("kind"),
        col(key_col).alias("key"),
        lit(weight).alias("weight"),
    )
    return struct(*fields).alias("fact")


def _look_up_facts(df: DataFrame, large_host_facts: DataFrame) -> DataFrame:
    """Attach a per-page `wrapper` key and the matching `facts` to each page of a large host."""
    is_large = col("large").eqNullSafe(True)
    markup = or_empty("row.html")
    pages = df.where(is_large).withColumn(
        "page", digest(concat_ws(" ", "host", markup))
    )
    keys = pages.select("host", "page", "exemplar", markup.alias("html"))
    keys = keys.mapInArrow(
        _extract_lookup_keys, "host string, page string, keys array<bigint>"
    )
    keys = keys.select("host", "page", explode("keys").alias("key"))
    page_facts = skew_join(keys, large_host_facts, ["host", "key"])
    page_facts = page_facts.groupBy("page").agg(collect_set("fact").alias("facts"))
    enriched_pages = skew_join(
        pages.drop("wrapper", "facts"), page_facts, "page", "left"
    )
    return df.where(~is_large).unionByName(
        enriched_pages.withColumnRenamed("page", "wrapper")
    )


def _url_host() -> Column:
    """Extract the lowercase host from `url`, or an empty string if there is none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(or_empty("url"), pattern, 1)).alias("host")


def _build_exemplars(markups: pa.Array) -> pa.Array:
    return pa.array(
        [build_exemplar(parse(markup.as_py())) for markup in markups], pa.binary()
    )


def _extract_block_observations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text block of each page, including its aligned slot."""
    get_aligner = lru_cache(HOST_CACHE_SIZE)(TreeAligner)
    names = [column.split()[0] for column in OBSERVATION_SCHEMA.split(",")]
    for batch in arrays.slice_batches(batches, "html"):
        rows = []
        for page in batch.to_pylist():
            blocks = get_aligner(page["exemplar"]).align(parse(page["html"])).blocks
            content_hash = content_fingerprint(blocks)
            for block in blocks:
                node = block.node
                non_link_chars = len(block.text) - block.linked
                is_prose = node.tag in HEADING_TAGS or node.label in PROSE_TAGS
                key_fields = (
                    page["host"],
                    content_hash,
                    node.slot,
                    container_of(block).slot,
                )
                rows.append((*key_fields, fingerprint(block), non_link_chars, is_prose))
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), names)


def _extract_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit, for each page, every wrapper key that `main_text` may look up."""
    get_aligner = lru_cache(HOST_CACHE_SIZE)(TreeAligner)

    def get_page_keys(page: dict) -> list[int]:
        keys = set()
        for block in get_aligner(page["exemplar"]).align(parse(page["html"])).blocks:
            keys.update((container_of(block).slot, block.node.slot, fingerprint(block)))
        return list(keys)

    for batch in arrays.slice_batches(batches, "html"):
        keys = pa.array(map(get_page_keys, batch.to_pylist()), pa.list_(pa.int64()))
        yield batch.select(["host", "page"]).append_column("keys", keys)


def _build_wrapper(facts: list[dict]) -> Wrapper:
    return Wrapper(
        {fact["key"]: fact["weight"] for fact in facts if fact["kind"] == CONTAINER},
        {fact["key"] for fact in facts if fact["kind"] == SLOT},
        {fact["key"] for fact in facts if fact["kind"] == BLOCK},
    )


def _extract_texts(
    markups: pa.Array, names: pa.Array, exemplars: pa.Array, facts: pa.Array
) -> pa.Array:
    indices_by_wrapper: dict[str, list[int]] = {}
    for i, name in enumerate(names.to_pylist()):
        indices_by_wrapper.setdefault(name, []).append(i)
    texts = [""] * len(markups)
    for indices in indices_by_wrapper.values():
        aligner = TreeAligner(exemplars[indices[0]].as_py())
        wrapper = _build_wrapper(facts[indices[0]].as_py() or [])
        for i in indices:
            texts[i] = main_text(aligner.align(parse(markups[i].as_py())), wrapper)
    return pa.array(texts, pa.string())
