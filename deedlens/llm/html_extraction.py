"""Extract the main text of web pages using each host's page template.

Static template text is boilerplate, regardless of its markup. All other text fills a template slot.
The article is the group of slots that contains most of the non-link text. The template's repeating
records are down-weighted, and those with a static label, such as comments and teasers, are dropped.
Slots that the markup identifies as boilerplate are also dropped, even for hosts without a template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from deedlens.llm.batches import slice_batches
from deedlens.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
    hash_token,
)
from deedlens.llm.html_templates import SupportThreshold, infer_templates, extract_host
from deedlens.llm.text import null_to_empty
from deedlens.operators.joins import lookup_join

# The article search descends into a child with at least this share of its parent's content score.
MAIN_CONTENT_SHARE = 0.6
# A repeating class with at least this many tokens is a record, and its text gets this weight.
RECORD_TOKENS, RECORD_WEIGHT = 3, 0.1
# Outside an ``article`` element, blocks above this link density are treated as navigation.
MAX_LINK_DENSITY = 0.7


def extract_main_text(
    pages_df: DataFrame,
    templates_df: DataFrame | None = None,
    support: SupportThreshold = SupportThreshold(),
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. If ``templates_df`` is omitted, templates are inferred from ``pages_df``.

    Null or empty ``html`` gives empty text, and a page without a host is processed without a
    template. Null IDs, duplicate IDs and duplicate rows are all kept. Ties between equally long
    articles go to the first. Pages are never truncated, other columns are ignored, and empty input
    gives an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            hosts = batch["host"].to_pylist()
            row_by_host = {host: row for row, host in enumerate(hosts)}
            classes_by_host = {
                host: batch["classes"][row].as_py() or []
                for host, row in row_by_host.items()
            }
            texts = map(
                _extract_page_text,
                batch["html"].to_pylist(),
                map(classes_by_host.get, hosts),
            )
            keys = batch.select(["page_id", "url"])
            yield keys.append_column("text", pa.array(texts, pa.string()))

    templates_df = (
        infer_templates(pages_df, support) if templates_df is None else templates_df
    )
    with_host_df = pages_df.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        null_to_empty("html").alias("html"),
    )
    schema = with_host_df.select("page_id", "url", col("html").alias("text")).schema
    extracted_df = lookup_join(with_host_df, templates_df, ["host"]).mapInArrow(
        extract_batches, schema
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _extract_page_text(html: str, classes: Sequence[Mapping]) -> str:
    """Extract one page's main text using its host's template classes.

    If all content matches the template, the host has only that one article, so it is kept.
    """
    elements, blocks = parse_page(html)
    static_tokens = {token for token_class in classes for token in token_class["texts"]}
    record_has_label = {
        token_class["anchor"]: bool(token_class["texts"])
        for token_class in classes
        if token_class["repeats"]
        and len(token_class["elements"]) + len(token_class["texts"]) >= RECORD_TOKENS
    }
    boilerplate_roots = {i for i, e in enumerate(elements) if e.is_furniture}
    in_boilerplate = _subtree_mask(
        elements, boilerplate_roots - _find_content_wrappers(elements)
    )
    content_blocks = [block for block in blocks if not in_boilerplate[block.element]]
    slots = [
        b
        for b in content_blocks
        if hash_token(b.text, elements[b.element].role) not in static_tokens
    ]
    in_article = _subtree_mask(
        elements, {i for i, e in enumerate(elements) if e.tag == "article"}
    )
    slots = slots or [block for block in content_blocks if in_article[block.element]]

    region = _find_main_region(elements, slots, set(record_has_label))
    in_region = _subtree_mask(elements, {region})
    labelled_records = {
        i for i, e in enumerate(elements) if i > region and record_has_label.get(e.role)
    }
    in_labelled_record = _subtree_mask(elements, labelled_records)
    return "\n".join(
        block.text
        for block in slots
        if in_region[block.element]
        and not in_labelled_record[block.element]
        and (
            in_article[block.element]
            or block.link_chars <= MAX_LINK_DENSITY * len(block.text)
        )
    )


def _find_content_wrappers(elements: Sequence[Element]) -> set[int]:
    """Find ``main`` elements, the sole titled article and their ancestors, excluding ``aside``.

    These are never treated as boilerplate, regardless of their class or id.
    """
    wrappers = {i for i, e in enumerate(elements) if e.tag == "main"}
    titled_articles = [
        e.parent
        for e in elements
        if e.tag == "h1" and elements[e.parent].tag == "article"
    ]
    wrappers.update(titled_articles if len(titled_articles) == 1 else ())
    for index in range(max(wrappers, default=0), 0, -1):
        if index in wrappers:
            wrappers.add(elements[index].parent)
    return {index for index in wrappers if elements[index].tag != "aside"}


def _find_main_region(
    elements: Sequence[Element], slots: Sequence[Block], record_roles: set[int]
) -> int:
    """Return the index of the element that contains the main content.

    Elements are scored by weighted non-link text length. The search descends through dominant
    children and stops at an article or an element that directly contains a heading.
    """
    in_record = _subtree_mask(
        elements, {i for i, e in enumerate(elements) if e.role in record_roles}
    )
    scores = [0.0] * len(elements)
    for block in slots:
        weight = RECORD_WEIGHT if in_record[block.element] else 1
        scores[block.element] += weight * max(len(block.text) - block.link_chars, 0)

    best_child, heading_parents = {}, set()
    for index in range(len(elements) - 1, 0, -1):
        parent, _, tag, _ = elements[index]
        scores[parent] += scores[index]
        if tag in HEADING_TAGS and scores[index]:
            heading_parents.add(parent)
        if (
            tag in CONTAINER_TAGS
            and scores[index] >= scores[best_child.get(parent, index)]
        ):
            best_child[parent] = index

    def rank_candidates(tag: str) -> list[int]:
        """Return the elements with this tag by descending score, excluding likely teasers."""
        matches = [i for i, e in enumerate(elements) if e.tag == tag and scores[i]]
        h1_parents = {e.parent for e in elements if e.tag == "h1"}
        candidates = [
            i
            for i in matches
            if i in h1_parents or scores[i] >= RECORD_WEIGHT * scores[0]
        ]
        return sorted(candidates, key=lambda index: -scores[index])

    region = (rank_candidates("article") or rank_candidates("main") or [0])[0]
    while elements[region].tag != "article" and region not in heading_parents:
        child = best_child.get(region)
        if child is None or scores[child] < MAIN_CONTENT_SHARE * scores[region]:
            break
        region = child
    return region


def _subtree_mask(elements: Sequence[Element], roots: set[int]) -> list[bool]:
    """Return, for each element, whether it is one of ``roots`` or a descendant of one."""
    mask = [0 in roots]
    for index in range(1, len(elements)):
        mask.append(index in roots or mask[elements[index].parent])
    return mask
