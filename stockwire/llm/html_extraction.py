"""Separate a page's main text from its boilerplate using a minimum graph cut.

A logistic classifier scores each block with its log odds of being content, which set the capacities
of the block's source and sink edges. Smoothness edges connect each block to the next block, and to
the next ones with the same parent and grandparent. As a result, a short line inside an article is
kept, while a long one surrounded by menus is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    contains,
    explode_outer,
    least,
    lit,
    log,
    pmod,
    right,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from stockwire.llm.documents import sanitize_text
from stockwire.llm.html_blocks import INSIDE, UNMARKED, parse_blocks
from stockwire.llm.min_cut import find_source_side

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "link_chars": pa.int32(),
        "is_heading": pa.bool_(),
        "region": pa.int32(),
        "parent": pa.int32(),
        "grandparent": pa.int32(),
    }
)
_PAGE_TYPE = pa.struct(
    {"blocks": pa.list_(_BLOCK_TYPE), "marks_article": "bool", "short_length": "double"}
)
_CAPACITY_SCALE = 100
_NEWTON_STEPS = 10
_SHORT_SENTENCE_CHARS = 40


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic model over block features: bias, log length, link density, sentence end and heading.

    The default weights are the prior that training starts from.
    """

    weights: tuple[float, ...] = (0.0, 0.8, -4.0, 1.0, 1.0)

    def log_odds(self, block: Column) -> Column:
        """Return the log odds that a block is content rather than boilerplate."""
        return sum(
            weight * feature
            for weight, feature in zip(self.weights, _block_features(block))
        )

    def trained(
        self, pages_df: DataFrame, sample_pages: int = 1000, max_blocks: int = 100_000
    ) -> "BlockClassifier":
        """Return a classifier fitted on blocks labeled by their markup, to score unmarked blocks.

        Training uses a hash-based sample of at most `max_blocks` blocks from about `sample_pages`
        pages. The weights are regularized toward the prior to avoid overfitting to a single site.
        """
        num_buckets = pages_df.count() // sample_pages + 1
        block = col("block")
        training_cols = [
            (block["region"] == INSIDE).cast("double"),
            *_block_features(block),
        ]
        sample = (
            _with_blocks(pages_df.where(pmod(xxhash64("page_id"), num_buckets) == 0))
            .withColumn("block", explode_outer("blocks"))
            .where(block["region"] != UNMARKED)
            .select(xxhash64(block).alias("lot"), *training_cols)
            .orderBy("lot")
            .limit(max_blocks)
            .drop("lot")
            .toArrow()
        )
        labels, *features = (column.to_numpy() for column in sample.columns)
        features = np.array(features)
        prior = np.array(self.weights)
        weights, penalty = prior, 10 + len(labels) / 4
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(weights @ features / 2)) / 2
            gradient = features @ (probs - labels) + penalty * (weights - prior)
            hessian = features * probs * (1 - probs) @ features.T
            weights = weights - np.linalg.solve(
                hessian + penalty * np.eye(len(prior)), gradient
            )
        return BlockClassifier(tuple(weights.tolist()))


@dataclass(frozen=True)
class GraphCutCosts:
    """Terms of the graph cut objective, all in log odds.

    Attributes:
        article: Bonus for a block marked as article, and penalty for an unmarked block on a page
            that marks its article. The classifier's score for a list of links outweighs it.
        frame: Penalty for a block marked as boilerplate. The classifier score and the smoothness
            terms together can outweigh it.
        looks: Upper bound on the classifier score, since boilerplate can also be long prose.
        adjacent, same_parent, same_grandparent: Cost of giving two such blocks different labels.
    """

    article: float = 3.0
    frame: float = 6.0
    looks: float = 3.0
    adjacent: float = 0.3
    same_parent: float = 1.0
    same_grandparent: float = 0.4


def extract_main_text(
    pages_df: DataFrame,
    classifier: BlockClassifier | None = None,
    costs: GraphCutCosts = GraphCutCosts(),
) -> DataFrame:
    """Extract the main text of each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Blocks are joined with newlines. If no classifier is given, one is trained on the input pages.
    Malformed HTML is parsed on a best-effort basis; null pages and pages without content produce
    empty text. IDs and URLs pass through unchanged, including nulls and duplicates. Empty input
    produces empty output.
    """
    classifier = classifier or BlockClassifier().trained(pages_df)

    def to_graph_node(block: Column) -> Column:
        classifier_score = least(classifier.log_odds(block), lit(costs.looks))
        markup_score = (
            when(block["region"] == INSIDE, costs.article)
            .when(block["region"] != UNMARKED, -costs.frame)
            .when(col("marks_article"), -costs.article)
            .otherwise(0)
        )
        gain = (classifier_score + markup_score) * _CAPACITY_SCALE
        return array(gain.cast("int"), block["parent"], block["grandparent"])

    @arrow_udf("array<boolean>")
    def label_blocks(graphs: pa.Array) -> pa.Array:
        labels = []
        for graph in graphs:
            gains, *ancestors = (
                graph.values.flatten().to_numpy().reshape(-1, 3).T.tolist()
            )
            labels.append(find_source_side(gains, _smoothness_edges(*ancestors, costs)))
        return pa.array(labels, pa.list_(pa.bool_()))

    content = zip_with("is_content", "blocks.text", when)
    return (
        _with_blocks(pages_df)
        .withColumn("marks_article", array_contains("blocks.region", INSIDE))
        .withColumn("is_content", label_blocks(transform("blocks", to_graph_node)))
        .select("page_id", "url", array_join(content, "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _with_blocks(pages_df: DataFrame) -> DataFrame:
    """Parse each page into `blocks`, a `marks_article` flag and a `short_length` threshold."""

    @arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (_parse_page(html.as_py()) for html in htmls), _PAGE_TYPE, size=len(htmls)
        )

    parsed_df = pages_df.select(
        "page_id", "url", parse_pages(sanitize_text("html")).alias("page")
    )
    return parsed_df.select("page_id", "url", "page.*")


def _parse_page(html: str) -> tuple:
    blocks = parse_blocks(html)
    max_length = max((len(block.text) for block in blocks), default=0)
    marks_article = any(block.region == INSIDE for block in blocks)
    return blocks, marks_article, min(max_length / 2, _SHORT_SENTENCE_CHARS)


def _block_features(block: Column) -> list[Column]:
    length = F.length(block["text"])
    ends_sentence = contains(lit('.!?:。！？”"'), right(block["text"], lit(1)))
    flags = (flag.cast("double") for flag in (ends_sentence, block["is_heading"]))
    return [
        lit(1.0),
        log(length / col("short_length")),
        block["link_chars"] / length,
        *flags,
    ]


def _smoothness_edges(
    parents: list[int], grandparents: list[int], costs: GraphCutCosts
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between consecutive blocks within the page, each parent and each grandparent."""
    for group_ids, cost in (
        ([0] * len(parents), costs.adjacent),
        (parents, costs.same_parent),
        (grandparents, costs.same_grandparent),
    ):
        last_in_group = {}
        capacity = round(cost * _CAPACITY_SCALE)
        for block_idx, group_id in enumerate(group_ids):
            if group_id in last_in_group:
                yield last_in_group[group_id], block_idx, capacity
            last_in_group[group_id] = block_idx
