"""Classify URLs as allowed or blocked using curated rules, with a boosted-tree fallback.

Only DataFrame operations are used. Classification scans the url column once and requires no
shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.llm.boosting import (
    BoostingSettings,
    BoostedTreesModel,
    train_boosted_trees,
)
from driftboard.llm.frames import bounded_sample
from driftboard.llm.words import lower_ascii
from driftboard.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 100_000

# Favour precision: false positives are lost, while false negatives still reach the text filters.
BLOCK_THRESHOLD = 0.8

# Pseudo-count used to smooth each suffix's block rate towards 0.5.
_SUFFIX_PRIOR = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host, its subdomains and the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict}")

    @property
    def name(self) -> str:
        """The rule name used in reports."""
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & path.startswith(rule.path), rule_struct
        )
    return matched_rule


def _entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )
    return F.when(text != "", F.round(entropy, 6)).otherwise(0.0)


def lexical_features() -> dict[str, Column]:
    """Return numeric feature expressions over non-null ``url``, ``host`` and ``path`` columns."""
    url = F.col("url")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": F.regexp_count("host", F.lit(r"[^.]+")),
        "path_depth": F.regexp_count("path", F.lit(r"[^/]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
    }


def _suffix_hashes() -> dict[str, Column]:
    """Hash the top-level domain and file extension to produce fixed-size keys."""
    return {
        "domain_block_rate": F.xxhash64(
            F.regexp_extract("host", r"\.([^.:]*)(:\d*)?$", 1)
        ),
        "extension_block_rate": F.xxhash64(F.regexp_extract("path", r"\.([^./]*)$", 1)),
    }


def _with_url_parts(urls: DataFrame) -> DataFrame:
    parts = {
        "url": F.coalesce("url", F.lit("")),
        "host": extract_host("url"),
        "path": extract_path("url"),
    }
    return urls.withColumns(parts)


def _with_features(
    parsed_urls: DataFrame, suffix_rates: dict[str, DataFrame]
) -> DataFrame:
    for name, suffix in _suffix_hashes().items():
        # Safe to broadcast: a rate table has no more rows than the bounded training sample.
        rates = F.broadcast(suffix_rates[name])
        urls_with_rates = parsed_urls.withColumn("suffix", suffix).join(
            rates, "suffix", "left"
        )
        parsed_urls = urls_with_rates.drop("suffix").fillna({name: 0.5})
    return parsed_urls.withColumns(lexical_features())


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree model and the lookup tables for its two suffix block-rate features."""

    forest: BoostedTreesModel
    suffix_rates: dict[str, DataFrame]


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Label each page's ``url``: true if blocked, false if allowed, null if no rule matches."""
    rule = match_longest_rule(F.col("host"), F.col("path"), rules)
    return _with_url_parts(pages.select("url")).select(
        "url", (rule["verdict"] == BLOCK).alias("label")
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> UrlModel:
    """Train a classifier on ``url`` and a boolean ``label``, where true means block.

    Rows with nulls are dropped, then up to ``max_examples`` distinct rows are sampled by hash.
    A model trained on no examples blocks nothing.
    """
    distinct_examples = materialise(
        labelled_urls.select("url", "label").dropna().distinct(), "labelled-urls"
    )
    sample = materialise(
        _with_url_parts(
            bounded_sample(distinct_examples, max_examples, "url", "label")
        ),
        "urls",
    )
    smoothed_rate = (F.count_if("label") + _SUFFIX_PRIOR / 2) / (
        F.count("*") + _SUFFIX_PRIOR
    )
    suffix_rates = {
        name: sample.groupBy(suffix.alias("suffix")).agg(smoothed_rate.alias(name))
        for name, suffix in _suffix_hashes().items()
    }
    feature_cols = [*lexical_features(), *suffix_rates]
    examples = _with_features(sample, suffix_rates).select("label", *feature_cols)
    model = train_boosted_trees(
        materialise(examples, "url-features"), feature_cols, settings
    )
    return UrlModel(model, suffix_rates)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns.

    The verdict comes from :func:`match_longest_rule`. If no rule matches, the URL is blocked when
    the model's probability exceeds ``block_threshold``. A URL that is null or has no ``://`` gets
    an empty host and path. Classification depends only on the URL, so null IDs and duplicate rows
    need no special handling.
    """
    nested_pages = pages.select(F.struct("*").alias("page"), "url")
    scored_df = _with_features(
        _with_url_parts(nested_pages), model.suffix_rates
    ).select(
        "page",
        "host",
        "path",
        match_longest_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        model.forest.probability().alias("block_probability"),
    )
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce("rule.verdict", model_verdict),
        "block_probability": F.col("block_probability"),
    }
    passthrough_cols = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return scored_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )
