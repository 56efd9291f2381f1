"""Finding personal data by bootstrapping from the entities that can be recognised by form.

Valid e-mail addresses, IP addresses, card numbers and telephone numbers are the seeds. The words around a mention
are its lexical patterns, and patterns and values form a graph that is scored in turns: a pattern is as good as the
share of its values that are believed to be of its kind, and a value is believed as far as trusted patterns vouch for it
(Agichtein and Gravano, "Snowball", 2000). So "call me on" learns to find numbers without a country code, while a word
that precedes anything teaches nothing. Only built-in functions are used, and the texts are searched once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    try_element_at,
    when,
)

from heatledger.llm.columns import bind_once, row_key, select_without_inlining, words
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import intermediate_tables, materialize

# The forms of the seeds. Look-behinds and possessive loops keep matching linear, and off the stack, on long runs.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What might be an identifier: an address with its signs spelled out, groups of digits, or a code with a digit or @.
CANDIDATE_REGEX = (
    r"(?<![\p{L}\w@.+-])(?:"
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|\+?\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\w@])"
    r"|(?=[A-Za-z_.+-]*+[0-9@])\+?[\w@]++(?:[.:+-]{1,2}[\w@]++)*+)"
)
# Candidates that identify nobody: dates, times of day, ranges of years, decimals, grouped thousands and versions.
NON_PII_REGEXES = (
    r"\d{4}[.-]\d\d?[.-]\d\d?(?:[ T][\d:.]++Z?)?",
    r"\d\d?[.-]\d\d?[.-]\d{4}",
    r"\d\d?:\d\d:\d\d",
    r"\(?[12]\d{3}-[12]\d{3}",
    r"\d++\.\d++",
    r"\d{1,3}(?:[ .]\d{3}){1,2}",
    r"v?\d\d?\.\d{1,3}\.\d{1,3}",
)
MIN_CANDIDATE_CHARS = 7
_MENTION_PREFILTER_REGEX = r"[0-9@\[(]"


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted once ``min_support`` of its distinct values, and ``min_confidence`` of all, are believed."""

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """For every row: ``doc_id`` and its ``spans``, by start and then in the order of ``SEED_FORMS``.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``by_form`` and ``confidence``. Matches of a
    seed form are leftmost and do not overlap within their kind; one that fails its check is not tried again. Other
    spans overlap none of those. ``known`` may add seeds of any ``kind`` by ``value``, such as staff numbers.

    A null or empty text has no spans. Repeated rows get the same spans and add no evidence, a null id is handed on,
    texts of any length are scanned whole, and an empty table gives no rows.
    """
    with intermediate_tables(docs.sparkSession) as keep:
        mentions = materialize(find_mentions(docs))
        by_form = mentions.filter(isnotnull("kind")).withColumns(
            {"by_form": lit(True), "confidence": lit(1.0)}
        )
        believed = score_values(mentions, known, settings)
        learned = mentions.filter(isnull("kind")).drop("kind").join(believed, "value")
        spans = by_form.unionByName(learned.withColumn("by_form", lit(False)))
        kind_no = array_position(lit(list(SEED_REGEXES)), col("kind"))
        ranked = struct(
            "start",
            kind_no,
            struct("kind", "start", "end", "by_form", "confidence").alias("span"),
        )
        found = keep(
            spans.groupBy("key").agg(
                sort_array(collect_list(ranked))["span"].alias("spans")
            )
        )
    rows = docs.select(row_key().alias("key")).join(found, "key", "left")
    return rows.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Seeds and candidates: ``key``, ``kind`` (null for a candidate), ``start``, ``end``, ``value``, ``patterns``."""
    matches = _extract_matches(docs)
    in_order = Window.partitionBy("key", "form").orderBy("match_no")
    end = F.sum(col("skipped") + length("value")).over(in_order)
    placed = matches.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )
    plausible = placed.filter(_is_valid_match()).withColumn(
        "kind", nullif("form", lit("candidate"))
    )

    # The seeds that start before a candidate ends overlap it if the furthest of them reaches beyond its start.
    place = when(isnull("kind"), col("end") - 1).otherwise(col("start"))
    reach = F.max(when(isnotnull("kind"), col("end"))).over(
        Window.partitionBy("key").orderBy(place)
    )
    is_free = isnotnull("kind") | (coalesce(reach, lit(0)) <= col("start"))
    free = plausible.withColumn("is_free", is_free).filter("is_free")
    return free.select(
        "key", "kind", "start", "end", lower("value").alias("value"), "patterns"
    )


def score_values(
    mentions: DataFrame, known: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Each believed ``value``, the seeds included, with its ``confidence`` and the ``kind`` of its best pattern."""
    seeds = mentions.select("value", "kind")
    if known is not None:
        seeds = seeds.union(known.select(lower("value"), "kind"))
    seeds = materialize(
        seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    )
    seeds = seeds.withColumn("confidence", lit(1.0))
    graph = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )

    vouched = (1 - exp(F.sum(log1p(-col("confidence"))))).alias("confidence")
    best_kind = F.max(struct("confidence", "kind"))["kind"].alias("kind")
    discovered = seeds.filter(lit(False))
    for _ in range(settings.iterations):
        trusted = find_trusted_patterns(graph, seeds.union(discovered), settings)
        votes = graph.join(trusted, "pattern").groupBy("value").agg(best_kind, vouched)
        discovered = materialize(votes.join(seeds, "value", "anti"))
    return seeds.union(discovered)


def find_trusted_patterns(
    graph: DataFrame, believed: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Each trusted ``pattern`` with its ``confidence`` and the ``kind`` of most of its values."""
    by_kind = (
        graph.join(believed, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            count("*").alias("values"),
            count("confidence").alias("support"),
            F.sum("confidence").alias("belief"),
        )
    )
    leading = F.max(struct("belief", "kind", "support"))
    patterns = by_kind.groupBy("pattern").agg(
        leading["kind"].alias("kind"),
        leading["support"].alias("support"),
        # One imagined miss keeps rare patterns modest. Rounding hides the order of the additions.
        F.round(leading["belief"] / (F.sum("values") + 1), 9).alias("confidence"),
    )
    is_trusted = (col("support") >= settings.min_support) & (
        col("confidence") >= settings.min_confidence
    )
    return as_skew_join_lookup(patterns.filter(is_trusted).drop("support"))


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Each match of each form, with the number of characters ``skipped`` since the one before."""
    text = col("text")
    texts = select_without_inlining(
        docs.filter(text.rlike(_MENTION_PREFILTER_REGEX)), key=row_key(), text=text
    )
    scans = [
        struct(
            lit(form).alias("form"),
            words(text, regex).alias("value"),
            split(text, regex).alias("gap"),
        )
        for form, regex in {**SEED_REGEXES, "candidate": CANDIDATE_REGEX}.items()
    ]
    scanned = texts.select("key", inline(array(*scans))).withColumn(
        "after", F.slice("gap", 2, size("gap"))
    )
    match = col("match")
    each = scanned.select(
        "key",
        "form",
        posexplode(arrays_zip("value", "gap", "after")).alias("match_no", "match"),
    )
    described = {
        "value": match["value"],
        "skipped": length(match["gap"]),
        "patterns": _context_patterns(match["gap"], match["after"]),
    }
    return (
        each.filter(match["value"].isNotNull())
        .withColumns(described)
        .drop("match")
        .distinct()
    )


def _context_patterns(before: Column, after: Column, reach: int = 48) -> Column:
    """The contexts of a mention, within ``reach`` characters: one or two words before, two after, and one each side."""
    left = words(lower(F.right(before, lit(reach))), r"\p{L}+")
    right = words(lower(F.left(after, lit(reach))), r"\p{L}+")
    last = try_element_at(left, lit(-1))
    last_but_one = try_element_at(left, lit(-2))
    first, second = get(right, 0), get(right, 1)
    return array_compact(
        array(
            concat(last, lit(" _")),
            concat(last_but_one, lit(" "), last, lit(" _")),
            concat(last, lit(" _ "), first),
            concat(lit("_ "), first, lit(" "), second),
        )
    )


def _is_valid_match() -> Column:
    form, value = col("form"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    is_byte = forall(
        split(value, r"\."),
        lambda part: part.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d?)$"),
    )
    is_everyday = value.rlike(f"^(?:{'|'.join(NON_PII_REGEXES)})$")
    return (
        when(form == "email", True)
        .when(form == "ip", is_byte)
        .when(
            form == "card",
            length(digits).between(14, 19) & bind_once(reverse(digits), _passes_luhn),
        )
        .when(form == "phone", length(digits).between(10, 15))
        .otherwise((length(value) >= MIN_CANDIDATE_CHARS) & ~is_everyday)
    )


def _passes_luhn(reversed_digits: Column) -> Column:
    def term(place: Column) -> Column:
        scaled = substring(reversed_digits, place, 1).cast("int") * (2 - place % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    places = sequence(lit(1), length(reversed_digits))
    return aggregate(places, lit(0), lambda total, place: total + term(place)) % 10 == 0
