"""Document quality scoring that combines a text classifier with site priors, using hierarchical empirical Bayes.

Each host's rate of good documents is drawn from a beta distribution centered on the corpus rate, and each path's
rate from one centered on its host's rate. The variances are estimated from the corpus. Sites with few documents
are therefore shrunk toward the parent level, while estimates for large sites are dominated by their own data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from wardcast.llm.documents import (
    DOCUMENT_KEY,
    pack_documents,
    digest,
    restore_documents,
    select_texts,
)
from wardcast.llm.execution import (
    Workspace,
    materialize_for_application,
    look_up,
    map_texts,
    share,
)
from wardcast.llm.text_classifier import DEFECT_LABELS, TextClassifier

# Captures the host and the first path segment. The scheme is optional.
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)/?([^/?#]*)"

_SITE_KEY = ["host_key", "path_key"]
_MIN_PROBABILITY = 1e-6
_MAX_STRENGTH = 1e9


@dataclass(frozen=True)
class Priors:
    """The corpus-wide rate of good documents, and the weight each level gives its parent's rate, as a pseudo-count."""

    rate: float
    host_strength: float
    path_strength: float


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    site: tuple[Column, Column] | None = None,
    min_posterior: float = 0.5,
) -> DataFrame:
    """Combine each row's classifier score with the scores of the other rows from the same host and path.

    ``site`` holds the host and path columns and defaults to ``parse_source_site()``. Returns ``doc_id``, ``host``,
    ``path``, the classifier's ``p_low_quality`` and ``p_toxic``, ``evidence`` (the probability of neither defect),
    ``host_rate`` and ``path_rate`` (leave-one-out posterior rates of good documents), ``posterior`` (the probability
    that the row is good), and ``kept`` (whether ``posterior`` is at least ``min_posterior``).

    Null text is scored as empty, and a null host or path is treated as "". IDs do not affect the result; duplicate
    rows each count toward their site and get identical results.
    """
    posteriors_df = _compute_posteriors(
        select_texts(docs, *_site_columns(site)),
        ["doc_id", "host", "path"],
        classifier,
        min_posterior,
    )
    defect_cols = (f"p_{defect}" for defect in DEFECT_LABELS)
    return posteriors_df.select(
        "doc_id",
        "host",
        "path",
        *defect_cols,
        "evidence",
        "host_rate",
        "path_rate",
        "posterior",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    site: tuple[Column, Column] | None = None,
    min_posterior: float = 0.5,
) -> DataFrame:
    """Return the input rows that ``classify_quality`` marks as ``kept``, unchanged."""
    packed_df = pack_documents(docs, *_site_columns(site))
    join_keys = [*DOCUMENT_KEY, *_SITE_KEY]
    rejected_df = (
        _compute_posteriors(packed_df, DOCUMENT_KEY, classifier, min_posterior)
        .filter(~col("kept"))
        .select(*join_keys)
    )
    return restore_documents(
        packed_df.join(
            materialize_for_application(rejected_df.distinct()), join_keys, "left_anti"
        ),
        docs,
    )


def parse_source_site() -> tuple[Column, Column]:
    """Parse the host and first path segment from ``source``, a URL or bare name. The path falls back to ``lang``."""
    host, path_segment = (
        regexp_extract(col("source").cast("string"), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return lower(host), coalesce(
        nullif(path_segment, lit("")), col("lang").cast("string")
    )


def estimate_priors(hosts_df: DataFrame) -> Priors:
    """Estimate priors from per-host sums by the method of moments, using a nested ANOVA of the evidence."""
    n = col("host_n").cast("double")
    evidence_sum = col("host_good")
    sum_cols = (
        n,
        evidence_sum,
        "squares",
        "path_squares",
        evidence_sum * evidence_sum / n,
        "n_paths",
        lit(1),
    )
    sum_cols += "path_n2", col("path_n2") / n, n * n
    totals = hosts_df.agg(*map(F.sum, sum_cols)).first()
    (
        n,
        evidence_sum,
        squares,
        path_squares,
        host_squares,
        n_paths,
        n_hosts,
        path_n2,
        path_n2_by_host,
        host_n2,
    ) = totals
    if not n:
        return Priors(0.5, _MAX_STRENGTH, _MAX_STRENGTH)

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess, 0) / weight if weight > 1e-6 else 0.0

    rate = evidence_sum / n
    within_var = (
        estimate_variance(squares - path_squares, n - n_paths)
        if n > n_paths
        else rate * (1 - rate)
    )
    path_var = estimate_variance(
        path_squares - host_squares - within_var * (n_paths - n_hosts),
        n - path_n2_by_host,
    )
    expected_squares = within_var * (n_hosts - 1) + path_var * (
        path_n2_by_host - path_n2 / n
    )
    host_var = estimate_variance(
        host_squares - evidence_sum * rate - expected_squares, n - host_n2 / n
    )

    def estimate_strength(variance: float, max_variance: float) -> float:
        """Solve ``variance = max_variance / (k + 1)`` for the beta distribution's strength (concentration) ``k``."""
        return (
            min(max(max_variance / variance - 1, 1.0), _MAX_STRENGTH)
            if variance
            else _MAX_STRENGTH
        )

    return Priors(
        rate,
        estimate_strength(host_var, rate * (1 - rate)),
        estimate_strength(path_var, rate * (1 - rate) - host_var),
    )


def _compute_posteriors(
    texts_df: DataFrame,
    keep: list[str],
    classifier: TextClassifier,
    min_posterior: float,
) -> DataFrame:
    spark = texts_df.sparkSession
    keep = [*keep, *_SITE_KEY]
    shared_classifier = share(spark, classifier)

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        defect_probs = shared_classifier.value.fault_probabilities(batch["text"])
        return [
            *defect_probs,
            np.prod(1 - defect_probs, axis=0).clip(
                _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
            ),
        ]

    score_schema = ", ".join(
        [*(f"p_{defect} double" for defect in DEFECT_LABELS), "evidence double"]
    )
    scored_df = materialize_for_application(
        map_texts(texts_df.select(*keep, "text"), score_batch, score_schema, keep)
    )
    with Workspace(spark, "sites") as workspace:
        paths_df, hosts_df = _aggregate_site_evidence(scored_df, workspace)
        priors = estimate_priors(hosts_df)
        hosts_df = hosts_df.select("host_key", "host_n", "host_good", "n_paths")
        sites_df = materialize_for_application(
            look_up(paths_df, hosts_df, ["host_key"], "n_paths")
        )

    def compute_posterior_rate(
        level: str, strength: float, parent_rate: Column | float
    ) -> Column:
        leave_one_out_sum = greatest(col(f"{level}_good") - col("evidence"), lit(0.0))
        return (leave_one_out_sum + strength * parent_rate) / (
            col(f"{level}_n") - 1 + strength
        )

    # Apply Bayes' rule, replacing the classifier's prior with the site's rate.
    good_weight = col("path_rate") * col("evidence") / classifier.prior
    bad_weight = (1 - col("path_rate")) * (1 - col("evidence")) / (1 - classifier.prior)
    return (
        look_up(scored_df, sites_df, _SITE_KEY, "path_n")
        .withColumn(
            "host_rate",
            compute_posterior_rate("host", priors.host_strength, priors.rate),
        )
        .withColumn(
            "path_rate",
            compute_posterior_rate("path", priors.path_strength, col("host_rate")),
        )
        .withColumn("posterior", good_weight / (good_weight + bad_weight))
        .withColumn("kept", col("posterior") >= min_posterior)
    )


def _aggregate_site_evidence(
    scored_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Aggregate the evidence by path and by host, including the host statistics that ``estimate_priors`` needs."""
    evidence = col("evidence")
    n = col("path_n").cast("double")
    evidence_sum = col("path_good")
    paths_df = scored_df.groupBy(*_SITE_KEY).agg(
        count("*").alias("path_n"),
        F.sum(evidence).alias("path_good"),
        F.sum(evidence * evidence).alias("squares"),
    )
    paths_df = workspace.materialize(paths_df)
    hosts_df = paths_df.groupBy("host_key").agg(
        F.sum("path_n").alias("host_n"),
        F.sum(evidence_sum).alias("host_good"),
        count("*").alias("n_paths"),
        F.sum("squares").alias("squares"),
        F.sum(evidence_sum * evidence_sum / n).alias("path_squares"),
        F.sum(n * n).alias("path_n2"),
    )
    return paths_df, workspace.materialize(hosts_df)


def _site_columns(site: tuple[Column, Column] | None) -> list[Column]:
    host, path = (
        coalesce(level.cast("string"), lit("")) for level in site or parse_source_site()
    )
    return [
        host.alias("host"),
        path.alias("path"),
        digest(host).alias("host_key"),
        digest(path).alias("path_key"),
    ]
