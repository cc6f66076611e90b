"""Discover themes in filings with LDA topic modeling, beyond the manually curated topics."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import ratio, total
from lobbyledger.functions.text import lower_words, non_empty
from lobbyledger.functions.vectors import sparse_vector
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import running_sums
from lobbyledger.staging import materialize, repartition_for_parallelism

_LDA_ITERATIONS = 12
_WORDS_PER_THEME = 8


def _build_vocabulary(
    texts: DataFrame, max_doc_freq: float, n_buckets: int
) -> DataFrame:
    """Assign a hash ``bucket`` to words in 2 to ``max_doc_freq`` texts, excluding stop words."""
    word_counts = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    vocabulary = word_counts.where(
        F.col("count").between(2, max_doc_freq) & ~F.col("word").isin(stop_words)
    )
    hashed = vocabulary.withColumn("hash", F.pmod(F.xxhash64("word"), n_buckets))
    # Index only non-empty buckets. Empty ones would take prior probability mass from real words.
    bucket_indices = running_sums(
        hashed.select("hash").distinct(), [], ["hash"], {"place": F.lit(1)}
    )
    bucket = (F.col("place") - 1).cast("int").alias("bucket")
    return hashed.join(bucket_indices, "hash").select("word", "count", bucket)


def _with_features(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    n_buckets = vocabulary.agg(F.max("bucket")).first()[0] + 1
    text_words = skew_join(
        texts.select("text_no", F.explode("words").alias("word")), vocabulary, "word"
    )
    text_buckets = text_words.groupBy("text_no").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    buckets = F.coalesce("buckets", F.array())
    features = sparse_vector(
        n_buckets, buckets, F.array_repeat(F.lit(1.0), F.size(buckets))
    )
    # Random initialization is per partition, so partitioning and row order must be deterministic.
    partitioned = repartition_for_parallelism(
        texts.join(text_buckets, "text_no", "left"), "words"
    )
    sorted_texts = partitioned.sortWithinPartitions("words", "year")
    return sorted_texts.select("year", "n_filings", "usd", features.alias("features"))


def _top_words(model: LDAModel, vocabulary: DataFrame) -> DataFrame:
    """Label each theme with the most frequent word from each of its highest-weighted buckets."""
    top_buckets = model.describeTopics(_WORDS_PER_THEME).select(
        F.col("topic").alias("theme"),
        F.posexplode("termIndices").alias("place", "bucket"),
    )
    most_frequent = F.max_by("word", F.struct("count", "word")).alias("word")
    theme_words = (
        vocabulary.join(top_buckets, "bucket")
        .groupBy("theme", "place")
        .agg(most_frequent)
    )
    words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return theme_words.groupBy("theme").agg(
        F.array_join(words, ", ").alias("top_words")
    )


def discover_themes(
    filings: DataFrame,
    n_themes: int = 20,
    n_buckets: int = 1 << 15,
    max_word_share: float = 0.08,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA model to the issue texts and return spend per theme and year.

    Every iteration uses all texts and all their in-vocabulary words. Words are hashed into at most
    ``n_buckets`` features, which bounds the model size for any vocabulary. Words in more than
    ``max_word_share`` of the texts are dropped as boilerplate.

    A filing's spend is allocated by its topic distribution, so spend is additive across themes. The
    filing itself is counted under its dominant theme. Texts with no in-vocabulary words are grouped
    under a null theme.
    """
    words = lower_words("specific_issues", min_letters=3)
    # Filers repeat their text every quarter, so deduplicate per year before training and scoring.
    texts = materialize(
        filings.where(F.col("filing_year").isNotNull() & non_empty("specific_issues"))
        .groupBy(F.col("filing_year").alias("year"), words.alias("words"))
        .agg(F.count("*").alias("n_filings"), total("lobbying_spend").alias("usd"))
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    vocabulary = materialize(
        _build_vocabulary(texts, max(max_word_share * texts.count(), 2), n_buckets)
    )
    if vocabulary.isEmpty():
        scored = texts.withColumn("mix", F.lit(None).cast("array<double>"))
        theme_labels = vocabulary.select(
            F.col("bucket").alias("theme"), F.col("word").alias("top_words")
        )
    else:
        vectorized = materialize(_with_features(texts, vocabulary))
        model = LDA(
            k=n_themes,
            seed=seed,
            maxIter=_LDA_ITERATIONS,
            subsamplingRate=1.0,
            # Each update uses the full corpus, so the learning rate can stay close to 1.
            learningOffset=1.0,
            learningDecay=0.01,
            optimizeDocConcentration=False,
        ).fit(vectorized)
        distribution = vector_to_array("topicDistribution")
        scored = model.transform(vectorized).withColumn(
            "mix", F.when(F.array_max(distribution) > 0, distribution)
        )
        theme_labels = _top_words(model, vocabulary)

    main_theme = F.array_position("mix", F.array_max("mix")) - 1
    theme_totals = (
        scored.select("*", F.posexplode_outer("mix").alias("theme", "share"))
        .groupBy("theme", "year")
        .agg(
            total("n_filings", F.col("theme").eqNullSafe(main_theme)).alias(
                "n_filings"
            ),
            F.sum(F.col("usd") * F.coalesce("share", F.lit(1.0))).alias("spend_usd"),
        )
    )
    share = ratio("spend_usd", F.sum("spend_usd").over(Window.partitionBy("year")))
    return theme_totals.join(theme_labels, "theme", "left").select(
        "theme",
        "top_words",
        "year",
        "n_filings",
        "spend_usd",
        share.alias("spend_share"),
    )
