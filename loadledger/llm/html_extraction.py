"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

The model predicts whether each node's subtree contains main text. Hierarchical decoding then selects the most likely
set of nodes in which no kept node has a dropped ancestor. Training requires pages whose main text is known. If no
labelled data is available, two sources need no manual annotation: crawled pages with unambiguous article markup, and
synthetic examples of layouts without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import (
    to_binary_array,
    bounded_slices,
    byte_lengths,
    flatten_binary_array,
    ranges,
    split_batches,
)
from loadledger.llm.boosting import BoostedTrees, fit_trees
from loadledger.llm.dom import Nodes, parse_pages
from loadledger.llm.dom_features import (
    count_flagged_ancestors,
    below,
    decode,
    is_in_groups,
    has_boilerplate_marker,
    node_features,
    page_indices,
)
from loadledger.llm.frames import column_function, map_batches, text_or_empty
from loadledger.llm.layouts import example_page

MAX_TRAINING_PAGES = 2400
NODES_PER_PAGE = 64
SELF_LABELLED_PAGES = 400
COMPOSED_PAGES = 2000
TREES = 80
TREE_DEPTH = 6

_BATCH_BYTES = 1 << 20


def _iter_text_blocks(
    nodes: Nodes, keep_mask: np.ndarray
) -> Iterator[tuple[list[int], str]]:
    """Yield the indices and whitespace-normalised text of the selected text nodes in each block."""
    text_nodes = np.flatnonzero(keep_mask & is_in_groups(nodes, "text")).tolist()
    for _, block in groupby(text_nodes, key=nodes.block.tolist().__getitem__):
        block = list(block)
        yield block, " ".join("".join(nodes.texts[node] for node in block).split())


def _assemble_page_texts(nodes: Nodes, keep_mask: np.ndarray) -> list[str]:
    page_ids = page_indices(nodes)
    lines_by_page = [[] for _ in range(page_ids[-1] + 1)]
    for block, line in _iter_text_blocks(nodes, keep_mask):
        lines_by_page[page_ids[block[0]]].append(line)
    return ["\n".join(lines) for lines in lines_by_page]


def _sample_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` distinct pages with the smallest hashes, independently of input partitioning."""
    hashed = pages.withColumn("hash", F.xxhash64("html"))
    hash_cutoff = (
        hashed.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(limit)
        .agg(F.max("hash"))
        .first()[0]
    )
    return hashed.filter(F.col("hash") <= hash_cutoff).select("html").distinct()


def self_labelled_pages(
    pages: DataFrame, max_pages: int = SELF_LABELLED_PAGES
) -> DataFrame:
    """Return ``(html, text)`` for sampled ``pages`` with exactly one article element and no boilerplate inside it."""

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _BATCH_BYTES):
            nodes = parse_pages(batch["html"].to_pylist())
            is_article = is_in_groups(nodes, "article")
            is_root = nodes.parent < 0
            in_article = count_flagged_ancestors(nodes, is_article) > 0
            may_be_boilerplate = in_article & (
                (count_flagged_ancestors(nodes, has_boilerplate_marker(nodes)) > 0)
                | is_in_groups(nodes, "box")
            )
            is_unambiguous = (below(nodes, is_article) == 1) & (
                below(nodes, may_be_boilerplate) == 0
            )
            yield batch.append_column(
                "text", pa.array(_assemble_page_texts(nodes, in_article))
            ).filter(is_unambiguous[is_root])

    sample = _sample_pages(pages.select(text_or_empty("html").alias("html")), max_pages)
    return map_batches(sample, label_pages, "html string, text string")


def default_training_pages(
    pages: DataFrame, num_synthetic_pages: int = COMPOSED_PAGES
) -> DataFrame:
    """Return ``(html, text)`` for a self-labelled sample of ``pages`` plus synthetic examples of other layouts."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*map(list, zip(*map(example_page, batch["id"].to_pylist())))],
                ["html", "text"],
            )

    synthetic_pages = map_batches(
        pages.sparkSession.range(num_synthetic_pages),
        generate_pages,
        "html string, text string",
    )
    return synthetic_pages.union(self_labelled_pages(pages))


def _build_training_examples(
    batch: pa.RecordBatch, nodes_per_page: int
) -> pa.RecordBatch:
    """Return features for evenly spaced nodes per page, each followed by a label: whether its subtree has main text."""
    nodes = parse_pages(batch["html"].to_pylist())
    page_ids = page_indices(nodes)
    main_lines = [set(text.split("\n")) for text in batch["text"].to_pylist()]
    is_main = np.zeros(len(page_ids), bool)
    for keep_mask in (
        np.ones(len(page_ids), bool),
        count_flagged_ancestors(nodes, is_in_groups(nodes, "inline", "control")) == 0,
    ):
        for block, line in _iter_text_blocks(nodes, keep_mask):
            is_main[block] |= line in main_lines[page_ids[block[0]]]
    examples = np.column_stack([node_features(nodes), below(nodes, is_main) > 0])

    node_counts = np.bincount(page_ids)
    sample_sizes = np.minimum(node_counts, nodes_per_page)
    sample_offsets = (
        ranges(0, sample_sizes)
        * np.repeat(node_counts, sample_sizes)
        // np.repeat(sample_sizes, sample_sizes)
    )
    sampled = examples[
        np.repeat(np.flatnonzero(nodes.parent < 0), sample_sizes) + sample_offsets
    ]
    return pa.record_batch(
        {
            "count": sample_sizes,
            "nodes": to_binary_array(sampled.ravel(), sample_sizes * examples.shape[1]),
        }
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    nodes_per_page: int = NODES_PER_PAGE,
) -> BoostedTrees:
    """Train the extractor on ``(html, text)`` rows, where ``text`` holds the main text, one block per line.

    Features are computed on the executors. Up to ``nodes_per_page`` nodes from each of up to ``max_pages`` pages,
    sampled by hash, are collected to the driver to fit the trees (40 MB by default). Nulls are treated as empty
    strings. Empty input produces a model that extracts no text.
    """
    labelled_pages = labelled_pages.select(
        *(text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    examples = map_batches(
        labelled_pages,
        lambda batches: (
            _build_training_examples(batch, nodes_per_page)
            for batch in split_batches(batches, "html", _BATCH_BYTES)
        ),
        "count long, nodes binary",
    )
    examples = examples.orderBy(F.xxhash64("nodes")).limit(max_pages).toArrow()
    values = flatten_binary_array(examples["nodes"].combine_chunks(), "f4")[0]
    num_nodes = examples["count"].to_numpy().sum()
    training_data = values.reshape(num_nodes, -1 if num_nodes else 1)
    return fit_trees(
        np.ascontiguousarray(training_data[:, :-1]),
        training_data[:, -1],
        TREES,
        TREE_DEPTH,
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with ``text``: the main text blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Null pages, empty pages and pages
    without main text produce an empty string. Each page is processed independently and in full, regardless of length
    or nesting depth, without a shuffle. Other columns are preserved, but an existing ``text`` column is overwritten.
    Empty input produces an empty result. If ``model`` is omitted, one is trained on :func:`default_training_pages`.
    """
    model = model or fit_extractor(default_training_pages(pages))

    def extract_texts(html_pages: pa.Array) -> pa.Array:
        texts = []
        for batch_slice in bounded_slices(byte_lengths(html_pages) + 1, _BATCH_BYTES):
            nodes = parse_pages(html_pages[batch_slice].to_pylist())
            texts += _assemble_page_texts(
                nodes, decode(nodes, model.log_odds(node_features(nodes)))
            )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", column_function(extract_texts, "string")(text_or_empty("html"))
    ).drop("html")
