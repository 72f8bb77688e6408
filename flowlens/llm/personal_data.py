"""Finding personal data by bootstrapping from identifiers that can be recognised by their form.

Valid e-mail addresses, IP addresses, card numbers and international phone numbers are the seeds. The words around
them are patterns, and patterns and identifiers form a graph whose two sides score each other in turn, as in
Agichtein and Gravano, "Snowball" (2000). Trusted patterns then reveal what no rule describes, such as a local
phone number after "call me on".

Only built-in expressions are used. Texts are never shuffled, the graph has one edge for each distinct pair however
often a page is copied, and frequent patterns and identifiers are salted in its joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.corpus import row_key
from flowlens.llm.mentions import SEED_RULES, SeedRule, find_mentions
from flowlens.operators.joins import inner_enrich
from flowlens.sources.workspace import stage

# Confidences are rounded, so that the order of a sum cannot carry one across a threshold.
_CONFIDENCE_DECIMALS = 6


def find_personal_data(
    documents: DataFrame,
    rules: Sequence[SeedRule] = SEED_RULES,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``, ordered by start and then as the rules are.

    A span has its ``kind``, its ``start`` and exclusive ``end`` in code points, a ``confidence``, and the
    ``pattern`` that revealed it. Every seed is a span, with confidence 1 and no pattern. Null and empty texts
    have no spans. The other arguments are those of ``learn_patterns``.
    """
    mentions = stage(find_mentions(documents, rules))
    patterns = learn_patterns(mentions, iterations, min_support, min_confidence)

    place = ("row_key", "start", "end")
    seeds = _get_seed_mentions(mentions).select(
        *place, "confidence", "kind", F.lit(None).cast("string").alias("pattern")
    )
    candidates = mentions.filter(F.isnull("seed_kind")).select(
        *place, F.explode("patterns").alias("pattern")
    )
    surest = F.max(F.struct("confidence", "kind", "pattern")).alias("surest")
    revealed = (
        inner_enrich(candidates, patterns, "pattern")
        .groupBy(*place)
        .agg(surest)
        .select(*place, "surest.*")
    )

    rank = F.array_position(F.lit([rule.kind for rule in rules]), F.col("kind"))
    span = F.struct("kind", "start", "end", "confidence", "pattern").alias("span")
    in_order = F.sort_array(F.collect_list(F.struct("start", rank, span)))["span"]
    found = seeds.unionByName(revealed).groupBy("row_key").agg(in_order.alias("spans"))
    every_row = documents.select(row_key()).join(found, "row_key", "left")
    return every_row.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def learn_patterns(
    mentions: DataFrame,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Each trusted ``pattern`` with its ``kind``, ``support`` and ``confidence``, after some ``iterations``.

    A pattern's support is the number of known identifiers of a kind that stand in it. Its confidence is the sum of
    their confidences, divided by one more than the number of all its identifiers. An identifier that is no seed
    becomes known with the chance that at least one of its trusted patterns is right, and vouches for further
    patterns in the next iteration. Of two equally likely kinds, the later in the alphabet wins.
    """
    edges = stage(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    sizes = stage(
        edges.groupBy("pattern").count().filter(F.col("count") >= min_support)
    )
    # Most patterns are too rare ever to be trusted.
    graph = stage(inner_enrich(edges, sizes, "pattern"))
    seeds = _get_seed_mentions(mentions).select(
        "instance", "confidence", "kind", F.lit(True).alias("is_seed")
    )

    def trusted_patterns(beliefs: DataFrame) -> DataFrame:
        firmest = beliefs.groupBy("instance").agg(
            F.max(F.struct("is_seed", "confidence", "kind")).alias("belief")
        )
        known = inner_enrich(graph, firmest.select("instance", "belief.*"), "instance")
        confidence = F.round(
            F.sum("confidence") / (F.max("count") + 1), _CONFIDENCE_DECIMALS
        ).alias("confidence")
        scored = known.groupBy("pattern", "kind").agg(
            F.count("*").alias("support"), confidence
        )
        return stage(
            scored.filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )

    patterns = trusted_patterns(seeds)
    for _ in range(iterations - 1):
        any_right = F.round(
            1 - F.product(1 - F.col("confidence")), _CONFIDENCE_DECIMALS
        ).alias("confidence")
        vouched = (
            inner_enrich(graph, patterns, "pattern")
            .groupBy("instance", "kind")
            .agg(any_right)
        )
        patterns = trusted_patterns(
            seeds.unionByName(vouched.withColumn("is_seed", F.lit(False)))
        )
    return patterns


def _get_seed_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.isnotnull("seed_kind")).withColumns(
        {"confidence": F.lit(1.0), "kind": F.col("seed_kind")}
    )
