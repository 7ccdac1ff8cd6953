"""Learn corpus topics as short keyword lists using only DataFrame operations.

Texts are initially assigned to random topics. Each iteration assigns every word to the topic where its relative
frequency is highest, selects the most informative keywords per topic, and reassigns every text to the topic with the
most matching keywords. Every iteration uses all texts, and only counts are shuffled. Topics are learned per language;
otherwise the texts would simply cluster by language.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.columns import bind_once, expand_struct, make_struct
from crawlsift.llm.frames import stored
from crawlsift.operators.skew import join_small_table
from crawlsift.scratch import delete_materialized

OTHER_TOPIC = "general"
# Number of top keywords used to name a learned topic.
NAME_WORDS = 3


@dataclass(frozen=True)
class TopicSettings:
    """Settings for learning up to ``count`` topics per language, of ``words`` keywords each, in ``turns`` iterations.

    A keyword must occur in at least ``min_texts`` texts of its language, and in at most ``max_share`` of them.
    """

    count: int = 8
    words: int = 32
    turns: int = 4
    min_texts: int = 5
    max_share: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.count, self.words, self.turns) < 1 or not 0 < self.max_share <= 1:
            raise ValueError(
                "Topics, words and turns must be positive, and the share above 0 and up to 1"
            )


def learn_topics(
    texts: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return one row per ``lang`` with its learned ``topics``, as structs of ``topic`` and ``words``.

    The input must be materialized, with non-null ``lang`` and ``words`` columns. ``words`` holds a text's distinct
    words, regardless of text length. Duplicate rows are counted separately. Ties are broken by word or topic name in
    ascending order. Languages with no eligible words are omitted, and empty input produces no rows.
    """
    text_counts = stored(texts.groupBy("lang").agg(F.count("*").alias("texts")))
    assigned = texts.withColumn(
        "topic",
        F.pmod(F.xxhash64(F.lit(settings.seed), "words"), F.lit(settings.count)),
    )
    for _ in range(settings.turns):
        topic_words = assigned.select(
            "lang", F.xxhash64("topic").alias("topic"), F.explode("words").alias("word")
        )
        word_counts = stored(topic_words.groupBy("lang", "topic", "word").count())
        model = stored(_select_topic_words(word_counts, text_counts, settings))
        delete_materialized(word_counts)
        assigned = with_learned_topic(texts, model)
    return model


def with_learned_topic(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``topic`` column by applying :func:`best_topic` to each row's ``words`` and the topics for its ``lang``."""
    topic_col = expand_struct(
        make_struct(topic=best_topic(F.col("words"), F.col("topics")))
    )
    return join_small_table(texts, model, ["lang"]).select(*texts.columns, topic_col)


def topics_from_word_lists(topic_words: Mapping[str, Sequence[str]]) -> Column:
    """Convert manually defined keyword lists to a column with the same schema as learned topics."""
    return F.array(
        *(
            make_struct(topic=F.lit(topic), words=F.lit(list(words)))
            for topic, words in topic_words.items()
        )
    )


def best_topic(words: Column, topics: Column) -> Column:
    """Return the topic with the most keywords in ``words``, the first by name on a tie, or "general" if none match."""

    def select_topic(matched_words: Column) -> Column:
        def rank_topic(candidate: Column) -> Column:
            return make_struct(
                rank=-F.size(F.array_intersect(candidate.words, matched_words)),
                topic=candidate.topic,
            )

        return F.when(
            F.size(matched_words) > 0,
            F.array_min(F.transform(topics, rank_topic)).topic,
        ).otherwise(OTHER_TOPIC)

    return bind_once(F.array_intersect(words, F.flatten(topics.words)), select_topic)


def _select_topic_words(
    word_counts: DataFrame, text_counts: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Select keywords by their contribution to the KL divergence between topic and language word distributions."""
    topic_totals = word_counts.groupBy("lang", "topic").agg(
        F.sum("count").alias("volume")
    )
    share = F.col("volume") / F.sum("volume").over(Window.partitionBy("lang"))
    topic_shares = stored(
        topic_totals.select("lang", "topic", share.alias("share")).join(
            text_counts, "lang"
        )
    )
    rate = F.col("count") / F.col("share")
    top_topic = F.max(
        make_struct(rate=rate, topic=F.col("topic"), seen=F.col("count"))
    ).alias("best")
    word_stats = join_small_table(word_counts, topic_shares, ["lang", "topic"]).groupBy(
        "lang", "texts", "word"
    )
    word_stats = word_stats.agg(F.sum("count").alias("holders"), top_topic)
    eligible_words = word_stats.filter(
        F.col("holders").between(
            settings.min_texts, settings.max_share * F.col("texts")
        )
    )
    score = F.col("best.seen") * F.log(F.col("best.rate") / F.col("holders"))

    # Spark applies the rank limit within each task before shuffling rows for this window.
    rank = F.row_number().over(
        Window.partitionBy("lang", "topic").orderBy(F.desc("worth"), "word")
    )
    ranked = eligible_words.select(
        "lang", "best.topic", "word", score.alias("worth")
    ).withColumn("rank", rank)
    keywords = ranked.filter(F.col("rank") <= settings.words).groupBy("lang", "topic")
    keywords = keywords.agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("words")
    )
    topic_struct = make_struct(
        topic=F.array_join(F.slice("words", 1, NAME_WORDS), " "), words=F.col("words")
    )
    return keywords.groupBy("lang").agg(
        F.sort_array(F.collect_list(topic_struct)).alias("topics")
    )
