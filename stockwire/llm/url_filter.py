"""Rule-based URL filtering, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    nvl,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from stockwire.llm.documents import bounded_sample, sanitize_text
from stockwire.llm.urls import ALLOW, BLOCK, UrlRule, apply_rules, parse_url_parts
from stockwire.operators.staging import stage

# Common words in the hostnames of gambling, drug, adult and advertising sites.
SEED_WORDS = tuple(
    "bets betting casino poker slots pills viagra escort porn xxx ads adserver tracker".split()
)

_ROWS_PER_TASK = 10_000
# Pseudocount used to smooth each suffix's block rate towards a prior of 0.5.
_PRIOR_URLS = 4


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and the suffix statistics used for some of its features."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        max_urls: int = 100_000,
        trees: int = 12,
        max_depth: int = 4,
    ) -> "UrlClassifier":
        """Train on a deterministic sample of at most `max_urls` distinct (`url`, `blocked`) rows.

        To avoid target leakage, half of the sample provides the suffix statistics and the other
        half trains the trees. Null labels are ignored. With no labels, nothing is blocked.
        """
        labelled = labelled.select(
            sanitize_text("url").alias("url"), col("blocked").cast("double")
        )
        sample = stage(bounded_sample(labelled.dropna(), max_urls))
        in_train_split = F.hash("url") % 2 == 0
        suffix_stats = stage(
            sample.where(~in_train_split)
            .select(explode(array(*_suffix_hashes())).alias("suffix"), "blocked")
            .groupBy("suffix")
            .agg(count("*").alias("urls"), F.sum("blocked").alias("blocked_urls"))
        )
        examples = stage(
            _with_features(sample.where(in_train_split), suffix_stats).drop("url")
        )
        if not (num_examples := examples.count()):
            return cls(None, suffix_stats)
        estimator = GBTClassifier(
            labelCol="blocked", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
        )
        return cls(
            estimator.fit(examples.repartition(num_examples // _ROWS_PER_TASK + 1)),
            suffix_stats,
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a `block_score` in [0, 1] for each `url`. Null URLs are treated as empty."""
        if self.trees is None:
            return urls.withColumn("block_score", lit(0.0))
        wrapped = urls.select(
            struct("*").alias("row"), sanitize_text("url").alias("url")
        )
        scored = self.trees.transform(_with_features(wrapped, self.suffixes))
        row = col("row").withField("block_score", vector_to_array("probability")[1])
        return scored.select(row.alias("row")).select("row.*")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block each `url` by its longest matching rule, falling back to its `block_score`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for each row, including
    duplicates and rows with a null id. A null or malformed URL has an empty host and path and is
    classified by its score. Empty input gives empty output.
    """
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", prediction).alias("verdict")
    scored = classifier.score(
        _parse_and_apply_rules(pages.select("page_id", "url"), rules)
    )
    return scored.select("page_id", "host", "path", "rule", verdict, "block_score")


def generate_weak_labels(
    urls: DataFrame, rules: Sequence[UrlRule], seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Generate (`url`, `blocked`) training rows for use when manual labels are unavailable.

    A matching rule determines the label. Otherwise, a URL is blocked if any word in its host is a
    seed word.
    """
    has_seed_word = arrays_overlap(split("host", "[^a-z]+"), lit(list(seed_words)))
    blocked = coalesce(col("verdict") == BLOCK, has_seed_word).alias("blocked")
    return _parse_and_apply_rules(urls.select("url"), rules).select("url", blocked)


def _parse_and_apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    return apply_rules(urls.withColumns(parse_url_parts(col("url"))), rules)


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions for the `url` column, which must be non-null."""
    url = col("url")
    host, path, query = parse_url_parts(url).values()
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, r"\."),
        "path_depth": _count_matches(path, "/[^/]"),
        "hyphens": _count_matches(host, "-"),
        "digit_ratio": _count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "entropy": _entropy(url),
        "parameters": _count_matches(query, "[^&]+"),
        "query_length": length(query),
    }


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, char)), length(text))
        return acc - nvl(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)


def _suffix_hashes() -> list[Column]:
    """Hash the host's last one, two and three labels, the file extension, and the site section."""
    host, path, _ = parse_url_parts(col("url")).values()
    host_suffixes = [
        substring_index(host, ".", -num_labels) for num_labels in (1, 2, 3)
    ]
    extension = regexp_extract(path, r"\.([^./]*)$", 1)
    section = concat(host_suffixes[0], substring_index(path, "/", 2))
    return [
        xxhash64(lit(kind), key)
        for kind, key in enumerate([*host_suffixes, extension, section])
    ]


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add the `features` vector. The sample size bounds `suffix_stats`, so it can be broadcast."""
    columns = urls.columns
    features = list(lexical_features().values())
    for kind, suffix in enumerate(_suffix_hashes()):
        lookup = broadcast(
            suffix_stats.toDF(*(f"{name}_{kind}" for name in suffix_stats.columns))
        )
        urls = urls.join(lookup, suffix == col(f"suffix_{kind}"), "left")
        num_urls, num_blocked = (nvl(col(name), lit(0)) for name in lookup.columns[1:])
        features += [
            log1p(num_urls),
            (num_blocked + _PRIOR_URLS / 2) / (num_urls + _PRIOR_URLS),
        ]
    return urls.select(*columns, array_to_vector(array(*features)).alias("features"))
