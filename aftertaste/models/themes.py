"""Topic modelling of reviews based on noun co-occurrence.

Each word has a distribution over themes, stored as ``shares``. Each iteration moves it towards the
themes of co-occurring words. The model is a DataFrame with one row per word, so neither the
vocabulary nor the reviews need truncating. Shares are fixed-point integers, so their sums do not
depend on the partitioning.

Reviews are partitioned into blocks once. Each iteration sends a block the shares of its distinct
words and gets back one row of partial sums per word, so the reviews are never reshuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from aftertaste.functions.text import all_words
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.lexicon import drop_words, lowercase_words, match_vocabulary
from aftertaste.operators.ordering import top_per_group
from aftertaste.operators.sizing import estimate_task_count
from aftertaste.workspace import Store, cached, materialize, temporary_tables

# A word is treated as a noun if it follows a determiner often enough: "the soup", "our waiter".
DETERMINERS = ("the", "our", "their")
_MIN_DETERMINER_SHARE = 0.2
_MIN_DETERMINER_COUNT = 3

# Theme ID for reviews that contain no nouns.
NO_THEME = 0

# Fixed-point representation of 1.0. Each word's shares are normalized to this total.
_FIXED_POINT_SCALE = 2**20

# Smoothing: each word gets this fraction of a uniform share so that it can still change theme,
# plus a pseudo-count of this many theme-neutral reviews.
_UNIFORM_SHARE = 0.02
_PRIOR_REVIEWS = 3

# Exponent that speeds up convergence: one iteration moves as far as this many plain updates.
_STEP_POWER = 5

# Larger blocks shuffle fewer shares overall, but each block is sorted by a single task.
_USES_PER_BLOCK = 5_000_000


def discover_themes(
    reviews: DataFrame,
    stop_words: DataFrame,
    themes: int = 12,
    words_per_theme: int = 8,
    tolerance: float = 0.02,
    seed: int = 1,
) -> DataFrame:
    """Return each theme's ``leading_words`` and the count and share of reviews it dominates.

    Only nouns are modelled, because using all words yields themes of stock phrases and sentiment
    rather than subjects. Each distinct review with text is counted once, under ``NO_THEME`` if it
    has no nouns. Fitting stops when the relative gain in theme agreement between the words of a
    review falls below ``tolerance``.
    """
    with temporary_tables(reviews.sparkSession) as store:
        deduplicated = deduplicate_reviews(
            reviews.filter(col("text").isNotNull()), "text"
        )
        row_id = monotonically_increasing_id()
        documents = store(
            deduplicated.select(
                row_id.alias("review"), all_words("text").alias("words")
            )
        )
        nouns = store(
            _extract_nouns(documents, stop_words).withColumn("word_id", row_id)
        )
        num_mentions = nouns.select(zeroifnull(F.sum("reviews"))).head()[0]
        num_blocks = estimate_task_count(
            reviews.sparkSession, num_mentions, _USES_PER_BLOCK
        )
        with cached(_partition_into_blocks(documents, nouns, num_blocks)) as mentions:
            model = store(_initialize_model(nouns, mentions, themes, seed))
            model = _fit_model(model, mentions, num_blocks, themes, tolerance, store)
            mixtures = _compute_theme_mixtures(
                mentions, model, num_blocks, themes
            ).select("block", "review", "mix")
            main_theme = (
                array_position("mix", array_max("mix")).cast("int").alias("theme_id")
            )
            assignments = mixtures.select("block", "review", main_theme).distinct()
            counts = store(
                assignments.groupBy("theme_id").agg(count("*").alias("review_count"))
            )
        unassigned = (
            count("*") - counts.select(zeroifnull(F.sum("review_count"))).scalar()
        )
        unassigned = documents.select(
            lit(NO_THEME).alias("theme_id"), unassigned.alias("review_count")
        )
        counts = counts.unionByName(unassigned.filter("review_count > 0"))
        counts = counts.withColumn(
            "review_share", col("review_count") / documents.count()
        )
        top_words = _get_top_words(model, themes, words_per_theme)
        return materialize(top_words.join(counts, "theme_id", "right"))


def _extract_nouns(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each likely noun with its document frequency in ``reviews``."""
    tokens = documents.select("words", posexplode("words").alias("position", "word"))
    follows_determiner = get("words", col("position") - 1).isin(*DETERMINERS)
    counts = tokens.groupBy("word").agg(
        count("*").alias("uses"), count_if(follows_determiner).alias("namings")
    )
    threshold = greatest(
        lit(_MIN_DETERMINER_COUNT), col("uses") * _MIN_DETERMINER_SHARE
    )
    doc_freq = documents.select(explode(array_distinct("words")).alias("word"))
    doc_freq = doc_freq.groupBy("word").agg(count("*").alias("reviews"))
    nouns = doc_freq.join(
        counts.filter(col("namings") >= threshold), "word", "left_semi"
    )
    return drop_words(nouns, lowercase_words(stop_words))


def _partition_into_blocks(
    documents: DataFrame, nouns: DataFrame, num_blocks: int
) -> DataFrame:
    """Return one row per review and noun, with one partition per block, sorted by review."""
    mentions = documents.select(
        "review", explode(array_distinct("words")).alias("word")
    )
    mentions = match_vocabulary(mentions, nouns.select("word", "word_id"))
    block = pmod(F.hash("review"), lit(num_blocks)).alias("block")
    partitioned = mentions.select(block, "review", "word_id").repartitionById(
        num_blocks, "block"
    )
    return partitioned.sortWithinPartitions("block", "review")


def _initialize_model(
    nouns: DataFrame, mentions: DataFrame, themes: int, seed: int
) -> DataFrame:
    """Initialize each noun with near-uniform shares and the list of ``blocks`` it occurs in."""
    word_blocks = mentions.select("block", "word_id").distinct()
    word_blocks = word_blocks.groupBy("word_id").agg(
        collect_list("block").alias("blocks")
    )
    initial_weights = [
        f"1e4 + pmod(xxhash64(word, {seed}, {i}), 1000)" for i in range(themes)
    ]
    nouns_with_blocks = nouns.join(word_blocks, "word_id").withColumn(
        "agreement", lit(0)
    )
    return _with_normalized_shares(nouns_with_blocks, initial_weights)


def _with_normalized_shares(words: DataFrame, weight_exprs: Sequence[str]) -> DataFrame:
    """Normalize the SQL expressions in ``weight_exprs`` into fixed-point ``shares`` per word."""
    weighted = words.withColumn("weights", expr(f"array({', '.join(weight_exprs)})"))
    total = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
    shares = transform(
        "weights", lambda weight: ceil(weight / col("total") * _FIXED_POINT_SCALE)
    )
    weighted = weighted.withColumn("total", total)
    return weighted.select(
        "word", "word_id", "blocks", "reviews", "agreement", shares.alias("shares")
    )


def _fit_model(
    model: DataFrame,
    mentions: DataFrame,
    num_blocks: int,
    themes: int,
    tolerance: float,
    store: Store,
) -> DataFrame:
    proportions = _compute_totals(model, themes)[0]
    agreements = []
    # Themes form slowly at first, so compare each iteration's gain with the cumulative gain.
    while proportions and (
        len(agreements) < 3 or agreements[-1] > (1 + tolerance) * agreements[-2]
    ):
        model = store(
            _step(
                model,
                _compute_theme_mixtures(mentions, model, num_blocks, themes),
                proportions,
            )
        )
        proportions, agreement = _compute_totals(model, themes)
        agreements.append(abs(agreement))
    return model


def _step(
    model: DataFrame, mixtures: DataFrame, proportions: Sequence[float]
) -> DataFrame:
    """Reweight each share by its lift: the theme's prevalence in co-occurring words vs. overall."""
    lift_exprs = []
    agreement_exprs = []
    weight_exprs = []
    smoothing = _UNIFORM_SHARE * _FIXED_POINT_SCALE / len(proportions)
    for i, proportion in enumerate(proportions):
        baseline = f"{proportion * _FIXED_POINT_SCALE}D"
        lift_sum = (
            f"sum(ceil((mix[{i}] - shares[{i}] + {baseline}) / size)) / {baseline}"
        )
        lift_exprs.append(
            f"({lift_sum} + {_PRIOR_REVIEWS}) / (count(*) + {_PRIOR_REVIEWS})"
        )
        agreement_exprs.append(f"shares[{i}] * (lifts[{i}] - 1)")
        weight_exprs.append(
            f"(shares[{i}] + {smoothing}D) * pow(lifts[{i}], {_STEP_POWER})"
        )
    word_lifts = mixtures.groupBy("word_id").agg(
        expr(f"array({', '.join(lift_exprs)})").alias("lifts")
    )
    words = word_lifts.join(model.hint("merge"), "word_id")
    agreement = expr(f"ceil(reviews * ({' + '.join(agreement_exprs)}))")
    return _with_normalized_shares(
        words.withColumn("agreement", agreement), weight_exprs
    )


def _compute_totals(model: DataFrame, themes: int) -> tuple[list[float], int]:
    """Return each theme's proportion of all mentions (empty if none) and the total agreement."""
    sum_exprs = [
        f"sum(cast(reviews AS decimal(19, 0)) * shares[{i}])" for i in range(themes)
    ]
    *theme_totals, agreement = model.selectExpr(
        *sum_exprs, "sum(cast(agreement AS decimal(19, 0)))"
    ).head()
    if agreement is None:
        return [], 0
    return [float(total / sum(theme_totals)) for total in theme_totals], int(agreement)


def _compute_theme_mixtures(
    mentions: DataFrame, model: DataFrame, num_blocks: int, themes: int
) -> DataFrame:
    """Join each mention to its word's ``shares`` and add their per-review sum as ``mix``."""
    block_shares = model.select(explode("blocks").alias("block"), "word_id", "shares")
    # A hash join preserves the block's sort order, so the window needs no shuffle or sort.
    block_shares = block_shares.repartitionById(num_blocks, "block").hint(
        "shuffle_hash"
    )
    review_window = Window.partitionBy("block", "review")
    mixture = array(
        *[F.sum(col("shares")[i]).over(review_window) for i in range(themes)]
    )
    joined = mentions.join(block_shares, ["block", "word_id"])
    return joined.withColumns({"mix": mixture, "size": count("*").over(review_window)})


def _get_top_words(model: DataFrame, themes: int, num_words: int) -> DataFrame:
    """Return each theme's top words, ranked by in-theme frequency weighted by log lift."""
    proportions = lit(_compute_totals(model, themes)[0]).cast("array<double>")
    shares = model.select(
        "word", "reviews", posexplode("shares").alias("theme", "share")
    )
    score = col("share") * log(
        col("share") / _FIXED_POINT_SCALE / proportions[col("theme")]
    )
    shares = shares.withColumns(
        {"theme_id": col("theme") + 1, "lead": score * col("reviews")}
    )
    top_words = top_per_group(
        shares, ["theme_id"], [desc("lead"), "word"], num_words, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme_id").agg(
        array_join(sorted_words, ", ").alias("leading_words")
    )
