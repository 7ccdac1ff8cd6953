"""Sample a corpus to match target token shares by source, language and topic simultaneously.

The first scan sums tokens per cell of the source-by-language-by-topic contingency table. Iterative proportional fitting
(raking) then scales the cells' sampling probabilities to each marginal in turn until convergence. A second scan samples
each document with its cell's probability. The cells remain a DataFrame throughout, and texts are shuffled only if the
cell table is too large to broadcast. When topics must be learned, the first scan also materializes each text's words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.columns import (
    bind_once,
    expand_struct,
    find_all,
    make_struct,
    text_or_empty,
    deterministic_uniform,
)
from crawlsift.llm.frames import (
    fits_single_task,
    stored,
    unwrap_rows,
    add_group_aggregate,
    wrap_rows,
)
from crawlsift.llm.topics import (
    OTHER_TOPIC,
    TopicSettings,
    best_topic,
    learn_topics,
    topics_from_word_lists,
    with_learned_topic,
)
from crawlsift.operators.skew import join_small_table
from crawlsift.scratch import delete_materialized

# Number of raking sweeps between convergence checks.
SWEEPS_PER_CONVERGENCE_CHECK = 5
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Default keywords for topic classification.
TOPIC_WORDS = {
    "business": "company customer investment market price profit revenue sales".split(),
    "health": "clinical disease doctor health hospital medical patient treatment".split(),
    "law": "contract copyright court law legal license licensed rights".split(),
    "science": "energy equation experiment hypothesis molecule research species theorem".split(),
    "software": "api code database function password server software token".split(),
    "sport": "championship coach football league match player season tournament".split(),
}


@dataclass(frozen=True)
class TemperatureTarget:
    """Weight each category by its token count raised to ``exponent``: 1 preserves the shares, 0 makes them uniform.

    With ``yields`` set, temperature scaling applies only within the strata defined by the other targets. The target
    then never conflicts with them, even if the columns are as strongly correlated as topic and source.
    """

    exponent: float
    yields: bool = False


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling ``token_share`` of all tokens, distributed according to ``targets``.

    ``targets`` maps each column to a :class:`TemperatureTarget` or to explicit weights by category. Categories without
    a weight are excluded, and the weights of absent categories are redistributed among the rest.

    If the input has no "topic" column, topics are assigned from ``topic_words``. Without keywords, they are learned
    from the corpus using the ``topics`` settings, or default to "general" if there is no topic target.

    Raking converges when no probability changes in a sweep by more than ``tolerance`` times the larger of its previous
    value and the token share.
    """

    targets: Mapping[str, TemperatureTarget | Mapping[str, float]] = field(
        default_factory=lambda: {
            "source": TemperatureTarget(0.5),
            "lang": TemperatureTarget(0.7),
            "topic": TemperatureTarget(0.9),
        }
    )
    token_share: float = 0.4
    topic_words: Mapping[str, Sequence[str]] | None = field(
        default_factory=lambda: TOPIC_WORDS
    )
    tolerance: float = 1e-3
    max_sweeps: int = 500
    seed: int = 0
    topics: TopicSettings = TopicSettings()

    def __post_init__(self) -> None:
        if not (self.targets and 0 < self.token_share <= 1):
            raise ValueError("Give some targets and a token share above 0 and up to 1")

    @property
    def keys(self) -> list[str]:
        """Names of the internal columns that hold a row's category for each target."""
        return [f"value_{index}" for index in range(len(self.targets))]


# The default mixture with learned topics. Topic learning takes over ten times the CPU time of mixing.
LEARNED_TOPICS_MIXTURE = MixtureConfig(
    {**MixtureConfig().targets, "topic": TemperatureTarget(0.9, yields=True)},
    topic_words=None,
)


def annotate_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``topic``, ``n_tokens``, the sampling ``probability`` and a ``selected`` flag to every row.

    Documents are never upsampled: probabilities are capped at 1, so a category with too few tokens for its target is
    selected in full. A null source or language is treated as "". Null and empty texts have no tokens and use their
    cell's probability; long texts are not truncated. The random draw depends only on the seed, id and text, so
    duplicate rows are selected or rejected together. Empty input produces empty output. Output columns overwrite input
    columns of the same name, but an existing topic is preserved.

    Raises ``ValueError`` if no weighted category occurs, or if raking does not converge within ``max_sweeps``.
    """
    return unwrap_rows(
        _flag_sampled_rows(docs, config), "topic", "n_tokens", "probability", "selected"
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows selected by :func:`annotate_mixture`, with their original columns unchanged."""
    return unwrap_rows(_flag_sampled_rows(docs, config).filter("selected"))


def _flag_sampled_rows(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    draw = deterministic_uniform(
        F.lit(config.seed), F.col("doc_id").cast("long"), text_or_empty()
    ).alias("draw")
    columns = [name.lower() for name in docs.columns]
    lang = _to_category_key(F.col("lang") if "lang" in columns else F.lit(None)).alias(
        "lang"
    )
    key_by_target = dict(zip(config.targets, config.keys))
    category_cols = [
        _to_category_key(F.col(f"`{name}`")).alias(key)
        for name, key in key_by_target.items()
        if name != "topic"
    ]
    tokenized_df = stats_df = wrap_rows(
        docs, draw, lang, *category_cols, expand_struct(_tokenize(text_or_empty()))
    )
    model = None
    if "topic" in columns:
        topic = F.col("row.topic").cast("string")
    elif config.topic_words:
        topic = best_topic(F.col("words"), topics_from_word_lists(config.topic_words))
    elif "topic" in key_by_target:
        stats_df = stored(
            tokenized_df.drop("row", "draw").withColumn(
                "words", F.array_distinct("words")
            )
        )
        model = learn_topics(stats_df.select("lang", "words"), config.topics)
    else:
        topic = F.lit(OTHER_TOPIC)

    def with_topic(df: DataFrame) -> DataFrame:
        df = (
            df.select("*", expand_struct(make_struct(topic=topic)))
            if model is None
            else with_learned_topic(df, model)
        )
        return (
            df.withColumn(key_by_target["topic"], _to_category_key(F.col("topic")))
            if "topic" in key_by_target
            else df
        )

    cells = stored(
        with_topic(stats_df)
        .groupBy(*config.keys)
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    delete_materialized(stats_df)
    probabilities = _rake_probabilities(cells, config).select(
        *config.keys, "probability"
    )
    weighted_df = join_small_table(
        with_topic(tokenized_df).drop("words"), probabilities, config.keys
    )
    return weighted_df.withColumn(
        "selected", F.col("draw") < F.coalesce("probability", F.lit(0.0))
    )


def _to_category_key(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _tokenize(text: Column) -> Column:
    return bind_once(
        find_all(F.lower(text), TOKEN_PATTERN),
        lambda words: make_struct(words=words, n_tokens=F.size(words).cast("long")),
    )


def _rake_probabilities(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a sampling ``probability`` to materialized cells so that their expected ``tokens`` match all marginals."""
    single_task = fits_single_task(cells)
    tokens = F.col("tokens")
    probability = F.col("probability")

    def with_group_sum(df: DataFrame, key: str, name: str, value: Column) -> DataFrame:
        return add_group_aggregate(df, key, name, F.sum(value), single_task)

    # Prorate each category's weight across its cells by token count, so a single sum over cells gives the total weight.
    for key, target in zip(config.keys, config.targets.values()):
        weight = _target_weight(F.col(key), F.col("marginal"), target)
        marginal = F.col("marginal")
        weight_cols = {
            f"{key}_weight": weight,
            f"{key}_part": F.try_divide(weight * tokens, marginal),
        }
        cells = (
            with_group_sum(cells, key, "marginal", tokens)
            .withColumns(weight_cols)
            .drop("marginal")
        )
    token_budget = F.sum(tokens) * config.token_share
    scale_exprs = (
        F.zeroifnull(F.try_divide(token_budget, F.sum(f"{key}_part")))
        for key in config.keys
    )
    has_tokens, *tokens_per_weight = cells.agg(token_budget > 0, *scale_exprs).first()
    if has_tokens and (
        infeasible_targets := [
            name for name, scale in zip(config.targets, tokens_per_weight) if not scale
        ]
    ):
        raise ValueError(
            f"No document with tokens has a value of {infeasible_targets} that the targets give any weight"
        )

    target_marginals = {
        f"{key}_goal": F.col(f"{key}_weight") * scale
        for key, scale in zip(config.keys, tokens_per_weight)
    }
    cells = cells.withColumns(
        target_marginals | {"probability": F.lit(float(config.token_share))}
    )
    targets = zip(config.keys, config.targets.values())
    soft_keys = [
        key
        for key, target in targets
        if isinstance(target, TemperatureTarget) and target.yields
    ]
    fitted_keys = [key for key in config.keys if key not in soft_keys]
    cells = _scale_until_converged(cells, fitted_keys, config, single_task)
    for key in soft_keys:
        cells = _scale_until_converged(
            _relax_targets(cells, key, fitted_keys, config, single_task),
            [*fitted_keys, key],
            config,
            single_task,
        )
        fitted_keys.append(key)
    return cells


def _relax_targets(
    cells: DataFrame,
    key: str,
    fitted_keys: Sequence[str],
    config: MixtureConfig,
    single_task: bool,
) -> DataFrame:
    """Relax a key's target marginals to those reachable by reallocating tokens within each stratum of ``fitted_keys``.

    Also applies the first scaling step to the probabilities; correlated keys would otherwise converge very slowly.
    """

    def with_group_sum(
        df: DataFrame, group_key: str, name: str, value: Column
    ) -> DataFrame:
        return add_group_aggregate(df, group_key, name, F.sum(value), single_task)

    target_col = f"{key}_goal"
    tokens = F.col("tokens")
    probability = F.col("probability")
    cells = with_group_sum(
        cells.withColumn("stratum", F.array(F.lit(""), *fitted_keys)),
        "stratum",
        "quota",
        tokens * probability,
    )
    cells = with_group_sum(cells, key, "untempered", tokens * config.token_share)
    cells = cells.withColumn(
        "probability",
        probability * F.zeroifnull(F.try_divide(target_col, "untempered")),
    )
    cells = with_group_sum(
        cells.drop(target_col), "stratum", "asked", tokens * probability
    )
    cells = with_group_sum(
        cells,
        key,
        target_col,
        tokens * probability * F.zeroifnull(F.try_divide("quota", "asked")),
    )
    return cells.drop("stratum", "quota", "untempered", "asked")


def _scale_until_converged(
    cells: DataFrame, keys: Sequence[str], config: MixtureConfig, single_task: bool
) -> DataFrame:
    """Scale the probabilities to each key's target marginals in turn until they converge."""
    probability = F.col("probability")
    for sweep in range(1, config.max_sweeps + 1):
        cells = cells.withColumn("before", probability)
        for key in keys:
            factor = F.zeroifnull(F.try_divide(f"{key}_goal", "expected"))
            cells = add_group_aggregate(
                cells,
                key,
                "expected",
                F.sum(F.col("tokens") * probability),
                single_task,
            )
            cells = cells.withColumn(
                "probability", F.least(probability * factor, F.lit(1.0))
            ).drop("expected")
        if sweep % SWEEPS_PER_CONVERGENCE_CHECK == 0 or sweep == config.max_sweeps:
            cells = stored(cells)
            max_delta = config.tolerance * F.greatest(
                "before", F.lit(config.token_share)
            )
            if cells.filter(F.abs(probability - F.col("before")) > max_delta).isEmpty():
                return cells
    raise ValueError(
        f"Raking has not settled after {config.max_sweeps} sweeps; the targets may contradict each other"
    )


def _target_weight(
    category: Column, tokens: Column, target: TemperatureTarget | Mapping[str, float]
) -> Column:
    if isinstance(target, TemperatureTarget):
        weight = F.pow(tokens, float(target.exponent))
    elif target and min(target.values()) >= 0:
        weights = F.map_from_arrays(
            F.lit(list(map(str, target))), F.lit(list(map(float, target.values())))
        )
        weight = F.coalesce(F.try_element_at(weights, category), F.lit(0.0))
    else:
        raise ValueError("A target needs some weights, none of them negative")
    return F.when(tokens > 0, weight).otherwise(0.0)
