"""URL filtering with allow/block rules, falling back to boosted trees on lexical features when no rule matches.

Feature extraction, training and classification use only built-in DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.boosting import BoostedTrees, Boosting
from lakemart.llm.columns import unpack_row, sanitized_text
from lakemart.llm.training import bounded_sample
from lakemart.operators.joins import join_lookup
from lakemart.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000
# Minimum number of labelled URLs required to keep statistics for an affix.
MIN_AFFIX_URLS = 5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# URL components that are target-encoded by block rate: the top-level domain, the last two host labels, the file
# extension and the first path segment.
_AFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.](\\\\w{1,8})$', 1))",
    "section": "substring_index(path, '/', 2)",
}


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Boosted trees and the affix statistics ``(kind, affix, blocked, frequency)`` of the labelled URLs."""

    trees: BoostedTrees
    affixes: DataFrame
    # Overall block rate, used as the default for unknown affixes.
    usually_blocked: float


def match_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host is parsed after the first ``://`` and ASCII-lowercased. A null URL, or one without ``://``, has an empty
    host and path. Ties between equally long rules go to the first.
    """
    host, path = (
        F.regexp_extract(sanitized_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = urls.withColumns(
        {"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path}
    )
    rule_name = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: Boosting = Boosting(),
) -> UrlModel:
    """Fit on the ``(url, verdict)`` rows labelled allow or block. If there are none, the model allows every URL.

    Affix statistics use all these rows; the trees are fitted on a sample of at most ``max_examples``.
    """
    label = (F.col("verdict") == BLOCK).cast("int").alias("label")
    examples = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        sanitized_text("url").alias("url"), label
    )
    map_entries = ", ".join(
        f"'{kind}', {affix_expr}" for kind, affix_expr in _AFFIXES.items()
    )
    exploded = match_rules(examples, []).selectExpr(
        f"explode(map({map_entries})) AS (kind, affix)", "label"
    )
    stats = exploded.groupBy("kind", "affix").agg(
        F.round(F.avg("label"), 2).alias("blocked"), F.count("*").alias("n")
    )
    frequent = (
        stats.where(F.col("n") >= MIN_AFFIX_URLS)
        .withColumn("frequency", F.floor(F.log2("n")))
        .drop("n")
    )
    affixes = materialize(frequent, "affixes")
    base_block_rate = round(examples.agg(F.avg("label")).first()[0] or 0.0, 2)
    sample, features = _with_features(
        match_rules(bounded_sample(examples, max_examples), []),
        affixes,
        base_block_rate,
    )
    return UrlModel(boosting.fit(sample, features), affixes, base_block_rate)


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Apply :func:`match_rules` and add ``block_probability``. Unmatched URLs are blocked if it exceeds 0.5.

    Each row's result depends only on its full URL. A null URL is treated as empty.
    """
    matched = match_rules(
        urls.select(F.struct("*").alias("row"), sanitized_text("url").alias("url")),
        rules,
    )
    features_df, _ = _with_features(matched, model.affixes, model.usually_blocked)
    scored = features_df.withColumn("block_probability", model.trees.probability())
    verdict = F.coalesce(
        "verdict", F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return unpack_row(
        scored,
        F.struct("host", "path", "rule", verdict.alias("verdict"), "block_probability"),
    )


def lexical_features() -> dict[str, Column]:
    """Return feature expressions over ``url``, ``host`` and ``path``, rounded to keep their cardinality low."""
    url = F.col("url")
    length = F.greatest(F.length("url"), F.lit(1))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def add_entropy_term(entropy: Column, char: Column) -> Column:
        probability = (length - F.length(F.replace(url, char))) / length
        return entropy - probability * F.log2(probability)

    count_features = {
        "length": F.length(url),
        "host_length": F.length("host"),
        "query_length": F.length(query),
        "depth": count_matches("path", "[^/]+"),
        "n_host_labels": count_matches("host", "[^.]+"),
        "n_hyphens": count_matches("host", "-"),
        "n_parameters": count_matches(query, "[^&]+"),
    }
    return {
        **{name: F.round(F.log1p(count), 1) for name, count in count_features.items()},
        "digit_ratio": F.round(count_matches(url, "[0-9]") / length, 2),
        "entropy": F.round(
            F.aggregate(
                F.array_distinct(F.split(url, "")), F.lit(0.0), add_entropy_term
            ),
            1,
        ),
    }


def _with_features(
    parsed: DataFrame, affixes: DataFrame, base_block_rate: float
) -> tuple[DataFrame, list[str]]:
    features = lexical_features()
    for kind, affix_expr in _AFFIXES.items():
        lookup = (
            affixes.where(F.col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_blocked", f"{kind}_frequency")
        )
        parsed = join_lookup(
            parsed.withColumn(kind, F.expr(affix_expr)), lookup, [kind]
        )
        features[f"{kind}_blocked"] = F.coalesce(
            f"{kind}_blocked", F.lit(base_block_rate)
        )
        features[f"{kind}_frequency"] = F.coalesce(f"{kind}_frequency", F.lit(0))
    return parsed.withColumns(features), list(features)
