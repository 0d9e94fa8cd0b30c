"""Extract the main text of web pages by removing each site's template (Gibson, Punera and Tomkins, 2005).

1. Parse every page and hash each block-level subtree.
2. Count the pages containing each hash, per section. Duplicates of an article count as one page.
   A page's sections are its host, each parent directory in its URL, and its (host, declared language) pair.
3. Parse the pages again and remove subtrees that are frequent in any of their sections. Then remove any remaining
   elements that the markup identifies as boilerplate.

Only hashes are shuffled for the counts. The templates stay in a distributed table of any size, and each page is
joined only to the template hashes it contains.
"""

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_set,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from winledger.llm.markup import BLOCK_TAGS, Element, ParsedPage, text_hash
from winledger.llm.page_parts import find_article_elements, is_article, is_boilerplate
from winledger.llm.tasks import (
    extend_schema,
    iter_text_chunks,
    map_texts,
    to_utf8_bytes,
)
from winledger.llm.url_filter import url_host, url_path
from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table

# Sentinel hash emitted by every page. No subtree can have it, so its count is the section's page count.
_SECTION_TOTAL_KEY = -1
_HTML_LANG_PATTERN = re.compile(
    rb"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
_BODY_TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum page count and share of a section's pages for a subtree to be classified as template.

    The share requirement is waived at ``ample_pages``. A directory or language needs at least ``min_section_pages``
    to count as a section, so that a single paginated article is not mistaken for a site.

    Articles quote each other, so the stricter ``*_in_text`` thresholds apply to potential body text: subtrees inside
    an article element or containing a headline, and any plain paragraph, heading, list item or table cell.
    """

    min_pages: int = 3
    min_share: float = 0.02
    min_pages_in_text: int = 5
    min_share_in_text: float = 0.9
    ample_pages: int = 100
    min_section_pages: int = 20

    def __post_init__(self):
        if self.min_pages < 2 or self.min_share <= 0:
            raise ValueError("A template needs at least two pages and a positive share")


def _iter_text_blocks(runs: Iterable[str | None]) -> Iterator[str]:
    return (
        "".join(block)
        for is_break, block in groupby(runs, lambda run: run is None)
        if not is_break
    )


def _extract_page_signature(source: bytes) -> tuple[int, bytes | None, list[int]]:
    """Return the page's article hash, declared language and subtree hashes. The article hash covers the headlines
    and the longest text block, so duplicates of an article share it."""
    page = ParsedPage(source.decode(errors="replace"))
    headline_hashes = [
        str(element.digest) for element in page.elements if element.tag == "h1"
    ]
    article_hash = text_hash(
        "\n".join(
            [*headline_hashes, max(_iter_text_blocks(page.runs), key=len, default="")]
        )
    )
    subtree_hashes = {
        element.digest
        for element in page.elements
        if element.characters and element.tag in BLOCK_TAGS
    }
    lang_match = _HTML_LANG_PATTERN.search(source)
    return (
        article_hash,
        lang_match and lang_match[1].lower(),
        [_SECTION_TOTAL_KEY, *subtree_hashes] if subtree_hashes else [],
    )


def _page_key() -> Column:
    return xxhash64("url", "html").alias("page")


def _section_keys(url_col: str, language_col: str) -> Column:
    """Return the hash keys of a page's sections, starting with the host-level key."""
    host = url_host(url_col)
    path_segments = split(url_path(url_col), "/+")
    depths = sequence(lit(1), greatest(size(path_segments) - 1, lit(1)))
    directory_keys = transform(
        depths, lambda depth: xxhash64(host, F.slice(path_segments, 1, depth))
    )
    return array_compact(
        array_append(
            directory_keys, when(isnotnull(language_col), xxhash64(host, language_col))
        )
    )


def _explode_subtree_occurrences(pages: DataFrame) -> DataFrame:
    """Explode each ``page`` into one row per ``subtree`` for every ``section`` it belongs to."""
    signature_schema = DataType.fromDDL(
        "struct<article: long, language: binary, subtrees: array<long>>"
    )
    signature = map_texts(
        "html",
        lambda sources: list(map(_extract_page_signature, sources)),
        signature_schema,
    )
    parsed_pages = pages.filter(url_host("url") != "").select(
        _page_key(), "url", signature.alias("outline")
    )
    sections = _section_keys("url", "outline.language").alias("sections")
    signatures = materialize_scratch_table(
        parsed_pages.select("page", sections, "outline.article", "outline.subtrees"),
        "outlines",
    )
    page_sections = signatures.select(
        "page", "article", "subtrees", posexplode("sections").alias("depth", "section")
    )
    return page_sections.selectExpr(
        "page",
        "article",
        "section",
        "depth = 0 as is_host",
        "explode(subtrees) as subtree",
    )


def site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each ``page``'s ``recurring`` subtrees, if any, and the subset meeting the ``in_text`` thresholds."""
    occurrences = _explode_subtree_occurrences(pages)
    counts = occurrences.groupBy("section", "is_host", "subtree").agg(
        count_distinct("article").alias("pages")
    )
    counts = materialize_scratch_table(
        counts.filter(col("pages") >= thresholds.min_pages), "subtree-counts"
    )

    page_count = col("pages")
    section_size = col("section_pages")
    is_total = col("subtree") == _SECTION_TOTAL_KEY
    sections = counts.filter(
        is_total & (col("is_host") | (page_count >= thresholds.min_section_pages))
    )
    section_sizes = sections.selectExpr("section", "pages as section_pages")
    subtree_stats = lookup_join(
        counts.filter(~is_total), section_sizes, ["section"], "inner"
    )
    is_recurring = (page_count >= thresholds.min_share * section_size) | (
        page_count >= thresholds.ample_pages
    )
    is_text_template = (page_count >= thresholds.min_pages_in_text) & (
        page_count >= thresholds.min_share_in_text * section_size
    )
    templates = materialize_scratch_table(
        subtree_stats.filter(is_recurring).select(
            "section", "subtree", is_text_template.alias("in_text")
        ),
        "templates",
    )

    page_templates = lookup_join(
        occurrences.filter(~is_total).drop("article", "is_host"),
        templates,
        ["section", "subtree"],
        "inner",
    )
    return page_templates.groupBy("page").agg(
        collect_set("subtree").alias("recurring"),
        collect_set(when(col("in_text"), col("subtree"))).alias("in_text"),
    )


def _prune_boilerplate(
    page: ParsedPage, recurring_hashes: Set[int], in_text_hashes: Set[int]
) -> tuple[dict[Element, int], int]:
    """Remove template and boilerplate in place. Return remaining characters per element and template characters removed."""
    remaining_chars = {page.root: page.root.characters}
    article_elements = set()
    template_chars = 0
    for element in page.elements[1:]:
        if element.parent not in remaining_chars or not element.characters:
            continue
        if is_article(element) or element.parent in article_elements:
            article_elements.add(element)
        is_plain_text = element.tag in _BODY_TEXT_TAGS and not element.attributes
        is_body_text = (
            is_plain_text
            or element in article_elements
            or element.has_headline
            or element.has_main
        )
        is_template = element.digest in (
            in_text_hashes if is_body_text else recurring_hashes
        )
        if is_template or is_boilerplate(element, page, element in article_elements):
            page.runs[element.start : element.end] = [""] * (
                element.end - element.start
            )
            remaining_chars[element.parent] -= element.characters
            template_chars += element.characters * is_template
        else:
            remaining_chars[element] = element.characters
    for element in list(remaining_chars)[:0:-1]:
        remaining_chars[element.parent] -= element.characters - remaining_chars[element]
    return remaining_chars, template_chars


def _extract_page_text(
    source: bytes, recurring_hashes: Set[int], in_text_hashes: Set[int]
) -> tuple[str, int]:
    page = ParsedPage(source.decode(errors="replace"))
    remaining_chars, template_chars = _prune_boilerplate(
        page, recurring_hashes, in_text_hashes
    )
    runs, last_end = [], 0
    for element in sorted(
        find_article_elements(page, remaining_chars), key=lambda element: element.start
    ):
        runs += [*page.runs[max(element.start, last_end) : element.end], None]
        last_end = max(last_end, element.end)
    return (
        "\n".join(
            filter(None, (" ".join(block.split()) for block in _iter_text_blocks(runs)))
        ),
        template_chars,
    )


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``template_chars`` (template characters removed).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. Null or empty ``html`` yields an empty text. A page whose ``url`` is null or has no host is
    cleaned using markup heuristics only. Every row is returned, but duplicates count once in template detection.
    Other columns are ignored, and empty input produces an empty result.
    """
    templates = materialize_scratch_table(
        site_templates(pages, thresholds), "site-templates"
    )
    keyed_pages = pages.select(
        "page_id", "url", _page_key(), to_utf8_bytes("html").alias("text")
    )
    schema = extend_schema(
        keyed_pages, ["page_id", "url"], "text string, template_chars long"
    )

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sources in iter_text_chunks(batches):
            page_inputs = zip(
                sources, batch["recurring"].to_pylist(), batch["in_text"].to_pylist()
            )
            results = [
                _extract_page_text(source, set(recurring or ()), set(in_text or ()))
                for source, recurring, in_text in page_inputs
            ]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *map(list, zip(*results))],
                schema.names,
            )

    return lookup_join(keyed_pages, templates, ["page"]).mapInArrow(
        extract_batches, schema
    )
