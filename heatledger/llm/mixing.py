"""Sampling a corpus so that its tokens meet target shares by source, language and topic at once.

Tokens are summed into one cell for each combination of levels. Iterative proportional fitting then rakes the cells'
weights to one margin after the other until they settle (Deming and Stephan, 1940). A weight, capped at 1, is the
probability with which the documents of its cell are drawn. Only built-in functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    get,
    least,
    lit,
    lower,
    map_concat,
    map_from_arrays,
    regexp_count,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from heatledger.llm.columns import (
    WORD_PATTERN,
    bind_once,
    select_without_inlining,
    text_or_empty,
    deterministic_uniform,
    words,
)
from heatledger.sources.scratch import intermediate_tables, materialize

# Words that mark the broad topics of English web text, for corpora that come without topic labels.
TOPIC_KEYWORDS = {
    "commerce": ("cart", "checkout", "discount", "invoice", "price", "shipping"),
    "health": ("diagnosis", "disease", "doctor", "patient", "symptoms", "therapy"),
    "legal": ("copyright", "court", "liability", "license", "licensed", "rights"),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "research",
        "theorem",
    ),
    "software": ("compiler", "database", "function", "import", "server", "token"),
}

_SWEEPS_PER_JOB = 6
_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class Margin:
    """One way to divide the corpus, and the share of tokens that each of its levels should get.

    ``weights`` gives the shares, up to a common factor, by the text of the level; levels that it leaves out get
    nothing, and weights of absent levels go to the others. Without weights, a level's share is its natural one to
    the power ``exponent``: 1 keeps the mixture and 0 evens it out. Null is a level like any other.
    """

    level: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("weights cannot be negative")

    def level_text(self) -> Column:
        return (col(self.level) if isinstance(self.level, str) else self.level).cast(
            "string"
        )

    def weight(self, level: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        named = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        table = map_from_arrays(
            lit(list(named)).cast("array<string>"), lit(list(named.values()))
        )
        of_null = when(level.isNull(), float(self.weights.get(None, 0)))
        return coalesce(of_null, try_element_at(table, level), lit(0.0))


@dataclass(frozen=True)
class MixtureConfig:
    """The margins to meet, and the share of the corpus's tokens to draw.

    No document is drawn twice, so a level that is too small for its target gives all that it has. Where the margins
    cannot all be met, the first has the last word. Raking stops once no probability moves by more than ``tolerance``.
    """

    margins: Mapping[str, Margin]
    token_share: float = 0.5
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60

    def __post_init__(self) -> None:
        if not self.margins or not 0 < self.token_share <= 1:
            raise ValueError(
                "a mixture needs a margin and a token share above 0 and up to 1"
            )


def classify_topic(
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS, otherwise: str = "general"
) -> Column:
    """The topic with the most distinct keywords in ``text``. Ties go to the one listed first."""

    def best(found: Column) -> Column:
        hits = array(
            *(size(array_intersect(found, lit(list(own)))) for own in keywords.values())
        )
        topic = get(
            lit(list(keywords)), array_position(hits, array_max(hits)).cast("int") - 1
        )
        return when(size(found) > 0, topic).otherwise(otherwise)

    every_keyword = lit([keyword for own in keywords.values() for keyword in own])
    return bind_once(
        array_intersect(words(lower(text_or_empty()), r"\p{L}+"), every_keyword), best
    )


def sample_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """The rows that ``plan_mixture`` keeps, with all their columns."""
    return (
        _with_sampling_decisions(
            _with_sampling_columns(docs, mixture, row=struct("*")), mixture
        )
        .filter("kept")
        .select("row.*")
    )


def plan_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """For every row: ``doc_id``, its ``cell`` of levels, ``n_tokens``, its ``probability`` and whether it is ``kept``.

    Tokens are the words of the whole text, whatever its length. A null or empty text has none and is never drawn.
    The draw depends on the seed, the id (null too) and the text, so repeated rows each count and stay or go
    together. An empty table gives no rows.
    """
    drawn = _with_sampling_decisions(
        materialize(_with_sampling_columns(docs, mixture, doc_id=col("doc_id"))),
        mixture,
    )
    return drawn.select("doc_id", "cell", "n_tokens", "probability", "kept")


def rake(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Turn the ``tokens`` of each ``cell`` into its calibrated ``probability``."""
    with intermediate_tables(cells.sparkSession) as keep:
        cells = materialize(cells)
        n_cells, total = cells.agg(count("*"), F.sum("tokens")).first()
        raked = _with_targets(cells, mixture, (total or 0) * mixture.token_share)
        raked = materialize(raked.withColumn("weight", lit(mixture.token_share)))
        probability = least("weight", lit(1.0))
        for done in range(0, mixture.max_sweeps, _SWEEPS_PER_JOB):
            # Cells that fit one task need no shuffle between one margin and the next.
            raked = raked.coalesce(1) if n_cells <= _CELLS_PER_TASK else raked
            for _ in range(min(_SWEEPS_PER_JOB, mixture.max_sweeps - done)):
                raked = raked.withColumn("previous", probability)
                for name in reversed(list(mixture.margins)):
                    drawn = F.sum(probability * col("tokens")).over(
                        Window.partitionBy(col("cell")[name])
                    )
                    factor = coalesce(try_divide(col("targets")[name], drawn), lit(0.0))
                    raked = raked.withColumn("weight", col("weight") * factor)
            raked = materialize(raked)
            if raked.filter(
                F.abs(probability - col("previous")) > mixture.tolerance
            ).isEmpty():
                break
        return keep(raked.select("cell", F.round(probability, 9).alias("probability")))


def _with_sampling_columns(
    docs: DataFrame, mixture: MixtureConfig, **carried: Column
) -> DataFrame:
    cell = struct(
        *(margin.level_text().alias(name) for name, margin in mixture.margins.items())
    )
    n_tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return select_without_inlining(
        docs,
        cell=cell,
        n_tokens=n_tokens,
        lot=deterministic_uniform(mixture.seed, "doc_id", "text"),
        **carried,
    )


def _with_sampling_decisions(described: DataFrame, mixture: MixtureConfig) -> DataFrame:
    has_tokens = col("n_tokens") > 0
    cells = (
        described.filter(has_tokens)
        .groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    weighted = described.join(rake(cells, mixture), "cell", "left")
    probability = when(has_tokens, col("probability")).otherwise(0.0)
    return weighted.withColumns(
        {"probability": probability, "kept": col("lot") < probability}
    )


def _with_targets(cells: DataFrame, mixture: MixtureConfig, budget: float) -> DataFrame:
    """Give each cell the ``targets``, in tokens, of its level in every margin."""
    result = cells.withColumn("targets", create_map().cast("map<string, double>"))
    for name, margin in mixture.margins.items():
        level = col("cell")[name]
        levels = cells.groupBy(level.alias("level")).agg(
            F.sum("tokens").alias("available")
        )
        weight = margin.weight(col("level"), col("available"))
        tokens_per_weight = budget / (levels.agg(F.sum(weight)).first()[0] or 1.0)
        levels = levels.select(
            "level", least(weight * tokens_per_weight, "available").alias("target")
        )
        targets = map_concat("targets", create_map(lit(name), "target")).alias(
            "targets"
        )
        result = result.join(levels, level.eqNullSafe(col("level"))).select(
            "cell", "tokens", targets
        )
    return result
