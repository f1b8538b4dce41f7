"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting (raking) scales the sampling rate of every cell, one dimension at a
time, until the expected token counts meet all marginal targets. Iteration runs only on the
aggregated cell table, so text is not shuffled. Only built-in Spark SQL functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
)

from tickloom.functions.columns import with_computed
from tickloom.llm.corpus import join_lookup, select_texts, clean_text
from tickloom.operators.series import get_rows_per_chunk
from tickloom.workspace import materialize_as_parquet, broadcast_if_small, checkpoint

# In raking order. If the targets cannot all be met, the last dimension gets the closest fit.
DIMENSIONS = ("topic", "lang", "source")

NUM_HASHED_TOPICS = 8
_CONTENT_WORD_BYTES = 6

_ITERATIONS_PER_JOB = 5

# Keeps the scale factor finite for a level that has too few tokens to ever reach its target.
_MAX_SCALE_FACTOR = 1e9


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: the ``share`` of all tokens to sample and relative ``weights`` per dimension and level.

    A level missing from its dimension's weights gets zero weight. In a dimension without weights, a
    level's weight is its token count to the power ``flattening``: 1 preserves the shares, 0 makes them uniform.
    """

    share: float = 0.5
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    flattening: float = 0.5
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 50

    def __post_init__(self) -> None:
        if (
            not 0 <= self.share <= 1
            or self.max_sweeps < 1
            or self.weights.keys() - DIMENSIONS
        ):
            raise ValueError(
                f"a mixture needs a share from 0 to 1, a sweep, and weights for {DIMENSIONS} only"
            )
        if any(
            weight < 0 for levels in self.weights.values() for weight in levels.values()
        ):
            raise ValueError("no weight may be negative")


def mix(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    topic: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, the dimension levels, ``n_tokens``, the calibrated ``probability`` and ``kept`` for every row.

    ``topic`` and ``tokens`` name columns of ``docs``. By default, the topic is :func:`hashed_topic` and
    the token count is the word count plus one end token. Null levels become "" and null counts become 0.

    Sampling is without replacement, so a level with too few tokens is kept in full and stays below its
    target. Selection uses a hash of seed, id and text, so retries and duplicate rows get the same result.
    """
    optional_columns = {"_topic": topic, "_tokens": tokens}
    selected = select_texts(
        docs,
        "source",
        "lang",
        *(
            col(column).alias(name)
            for name, column in optional_columns.items()
            if column
        ),
    )
    candidates = _add_sampling_columns(
        selected, topic and "_topic", tokens and "_tokens"
    )
    candidates = checkpoint(candidates.select("row.doc_id", "cell", "n_tokens", "draw"))
    return _draw_sample(candidates, mixture).select(
        "doc_id",
        *(col("cell")[name].alias(name) for name in reversed(DIMENSIONS)),
        "n_tokens",
        "probability",
        "kept",
    )


def sample(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    topic: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Return the rows :func:`mix` keeps, with all columns. Scans ``docs`` twice instead of joining to per-row results."""
    return (
        _draw_sample(_add_sampling_columns(docs, topic, tokens), mixture)
        .where("kept")
        .select("row.*")
    )


def _add_sampling_columns(
    docs: DataFrame, topic: str | None, tokens: str | None
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``cell``, ``n_tokens`` and sampling hash ``draw``."""
    row = col("row")
    words = regexp_extract_all(clean_text(), lit(r"\S+"), 0)
    sampling_hash = xxhash64(col("doc_id").cast("bigint"), clean_text())
    df = docs.select(struct("*").alias("row"), sampling_hash.alias("draw"), "text")
    df = df if topic and tokens else with_computed(df, words=words)
    levels = {
        "topic": row[topic] if topic else hashed_topic(col("words")),
        "lang": row.lang,
        "source": row.source,
    }
    cell = struct(
        *(
            coalesce(levels[name].cast("string"), lit("")).alias(name)
            for name in DIMENSIONS
        )
    )
    n_tokens = coalesce(row[tokens], lit(0)) if tokens else array_size("words") + 1
    return df.select(
        "row", cell.alias("cell"), n_tokens.cast("bigint").alias("n_tokens"), "draw"
    )


def _draw_sample(candidates: DataFrame, mixture: Mixture) -> DataFrame:
    rates = rake(
        candidates.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    uniform = shiftrightunsigned(xxhash64(lit(mixture.seed), "draw"), 11) / 2**53
    return join_lookup(candidates, rates.drop("tokens"), "cell").withColumn(
        "kept", uniform < col("probability")
    )


def hashed_topic(words: Column) -> Column:
    """Derive a fallback topic from the MinHash of the longer words, so similar vocabularies tend to share a topic."""
    content_words = F.filter(
        words, lambda word: octet_length(word) >= _CONTENT_WORD_BYTES
    )
    min_hash = array_min(transform(content_words, lambda word: xxhash64(word)))
    return pmod(coalesce(min_hash, lit(0)), lit(NUM_HASHED_TOPICS))


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` (a struct of the dimensions), given its ``tokens``."""
    cells = checkpoint(cells.select("cell", "cell.*", "tokens"))
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    fits_one_task = n_cells <= get_rows_per_chunk(cells.sparkSession)

    def with_level_sum(df: DataFrame, dimension: str, value: Column) -> DataFrame:
        """Add ``level_sum``. Small inputs use one partition to avoid shuffles; large ones aggregate and join to avoid skew."""
        if fits_one_task:
            return df.coalesce(1).withColumn(
                "level_sum", F.sum(value).over(Window.partitionBy(dimension))
            )
        df = materialize_as_parquet(df.drop("level_sum"), "cells")
        return df.join(
            broadcast_if_small(
                df.groupBy(dimension).agg(F.sum(value).alias("level_sum"))
            ),
            dimension,
        )

    state = cells.withColumn("factor", lit(float(mixture.share)))
    for name in DIMENSIONS:
        level_weights = cells.groupBy(name).agg(
            _level_weight(name, F.sum("tokens"), mixture).alias("weight")
        )
        tokens_per_weight = (
            mixture.share
            * (total_tokens or 0)
            / (level_weights.agg(F.sum("weight")).first()[0] or 1)
        )
        target = _level_weight(name, col("level_sum"), mixture) * tokens_per_weight
        state = with_level_sum(state, name, col("tokens")).withColumn(
            f"{name}_target", target
        )

    probability = least("factor", lit(1.0))
    for completed_iterations in range(0, mixture.max_sweeps, _ITERATIONS_PER_JOB):
        for _ in range(
            min(_ITERATIONS_PER_JOB, mixture.max_sweeps - completed_iterations)
        ):
            state = state.withColumn("previous", probability)
            for name in DIMENSIONS:
                correction = coalesce(
                    try_divide(f"{name}_target", "level_sum"), lit(0.0)
                )
                factor = least(col("factor") * correction, lit(_MAX_SCALE_FACTOR))
                state = with_level_sum(
                    state, name, col("tokens") * probability
                ).withColumn("factor", factor)
        state = checkpoint(state)
        if state.where(
            F.abs(probability - col("previous")) > mixture.tolerance * probability
        ).isEmpty():
            break
    return state.select("cell", "tokens", probability.alias("probability"))


def _level_weight(dimension: str, tokens: Column, mixture: Mixture) -> Column:
    if dimension not in mixture.weights:
        return tokens**mixture.flattening
    level_weights = mixture.weights[dimension]
    names = lit(list(level_weights)).cast("array<string>")
    weights = lit([float(weight) for weight in level_weights.values()])
    return coalesce(
        try_element_at(map_from_arrays(names, weights), col(dimension)), lit(0.0)
    )
