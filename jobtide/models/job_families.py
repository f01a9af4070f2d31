"""Extract job families from free-text titles, as a finer-grained dimension than category codes.

A title combines an occupation with filler such as "urgently hiring", "night shift" or a location.
Filler occurs at similar rates in all categories, while occupation terms do not:

1. A bigram is filler if its category distribution is close to that of all titles.
2. Runs of consecutive words outside any filler bigram are the title's candidate occupations.
3. A run shared by many distinct titles is a family. Each title is assigned the highest-scoring
   family it contains, and each family is named after its most frequent spelling.

This needs no stop word lists and no preset number of families, but it does need titles from
several categories to compare.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cells import strip_float_suffix
from jobtide.functions.text import contains_phrase, fold, ngrams
from jobtide.operators.frames import repartition_for_fan_out, null_safe_join
from jobtide.operators.quantiles import exact_quantiles
from jobtide.plans.listings import current_listings
from jobtide.sources.storage import materialize

NO_FAMILY = "(other)"

# Kullback-Leibler divergence, in nats, below which a bigram is uninformative about category.
_FILLER_DIVERGENCE = 0.3

# Maximum number of leading words in the join key. Longer families are matched in full afterwards.
_MAX_PREFIX_WORDS = 6
_GAP_MARKER = "|"
_WORD_RUN_PATTERN = r"\w++(?: \w++)*+"


def assign_job_families(
    postings: DataFrame, *extra_cols: str, min_titles: int = 5
) -> DataFrame:
    """Return each current listing with its ``job_family`` and that family's listing count.

    ``extra_cols`` names additional listing columns to keep. ``min_titles`` is the minimum number
    of distinct titles required for a family or a filler bigram.
    """
    title = fold(F.col("subject"))
    columns = ["list_id", "subject", "category", *extra_cols]
    listings = materialize(
        current_listings(postings, "subject", "category", *extra_cols).withColumn(
            "title", title
        )
    )
    title_categories = listings.select(
        "title", strip_float_suffix(F.col("category")).alias("category")
    )
    filler_bigrams = _find_filler_pairs(
        title_categories.dropna().distinct(), min_titles
    )
    runs = materialize(
        _runs_without_filler(
            listings.select("title").dropna().distinct(), filler_bigrams
        )
    )
    assignments = materialize(
        null_safe_join(
            listings.withColumn("title_id", _title_id()),
            _select_best_families(runs, min_titles),
            ["title_id"],
            "left",
        ).select(*columns, "family", _extract_original_spelling().alias("spelling"))
    )
    most_common_spelling = F.min_by("spelling", F.struct(-F.col("count"), "spelling"))
    families = (
        assignments.groupBy("family", "spelling")
        .count()
        .groupBy("family")
        .agg(
            most_common_spelling.alias("name"), F.sum("count").alias("family_listings")
        )
    )
    validated_name = F.when(fold(F.col("name")) == F.col("family"), F.col("name"))
    named_families = families.withColumn(
        "job_family", F.coalesce(validated_name, "family", F.lit(NO_FAMILY))
    )
    return null_safe_join(assignments, named_families, ["family"]).select(
        *columns, "job_family", "family_listings"
    )


def pay_quartiles_by_family(postings: DataFrame) -> DataFrame:
    """Compute exact pay quartiles per job family, over listings that state their pay."""
    fractions = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartiles = exact_quantiles(
        assign_job_families(postings, "pay"), ["job_family"], "pay", fractions
    )
    return quartiles.withColumnRenamed("total", "listings")


def _title_id() -> Column:
    """Return a hash key for the title, so exploded rows do not each repeat the full text."""
    return F.unhex(F.md5("title"))


def _word_pairs() -> Column:
    """Return the title's bigrams, where bigram ``i`` ends at word ``i``.

    Start and end tokens are added so that single-word filler can be detected.
    """
    return ngrams(F.concat(F.lit("^ "), "title", F.lit(" $")), 2)


def _find_filler_pairs(titles: DataFrame, min_titles: int) -> DataFrame:
    category_counts = materialize(
        titles.groupBy("category").agg(F.count("*").alias("filed"))
    )
    num_titles, num_categories = category_counts.agg(
        F.sum("filed"), F.count("*")
    ).first()
    bigrams = F.explode(F.array_distinct(_word_pairs()))
    occurrences = repartition_for_fan_out(titles).select(
        "category", bigrams.alias("pair")
    )
    count, support = F.col("count"), F.sum("count")
    divergence = F.sum(count * F.ln(count / F.col("filed"))) / support + F.ln(
        num_titles / support
    )
    # Small samples diverge by chance alone, so subtract half of the expected sampling bias.
    bias_correction = (num_categories - 1) / (4 * support)
    return (
        null_safe_join(
            occurrences.groupBy("pair", "category").count(),
            category_counts,
            ["category"],
        )
        .groupBy("pair")
        .agg(
            support.alias("support"), (divergence - bias_correction).alias("divergence")
        )
        .filter(
            (F.col("support") >= min_titles)
            & (F.col("divergence") < _FILLER_DIVERGENCE)
        )
        .select("pair")
    )


def _runs_without_filler(titles: DataFrame, filler_bigrams: DataFrame) -> DataFrame:
    """Return each title's ``runs`` of non-filler words, and ``wide_runs`` that add adjacent words.

    Families are matched against the wide runs, since a bigram at an occupation's boundary can be
    misclassified as filler by chance.
    """
    titles = repartition_for_fan_out(titles).withColumn("title_id", _title_id())
    bigrams = titles.select(
        "title_id", F.posexplode(_word_pairs()).alias("place", "pair")
    )
    sorted_flags = F.sort_array(F.collect_list(F.struct("place", "is_filler")))
    filler_flags = (
        null_safe_join(
            bigrams,
            filler_bigrams.withColumn("is_filler", F.lit(True)),
            ["pair"],
            "left",
        )
        .groupBy("title_id")
        .agg(sorted_flags["is_filler"].alias("is_filler"))
    )

    def extract_runs(should_drop: Callable[[Column, Column], Column]) -> Column:
        is_filler = F.col("is_filler")
        masked_words = F.transform(
            ngrams(F.col("title"), 1),
            lambda word, i: F.when(
                should_drop(is_filler[i], is_filler[i + 1]), _GAP_MARKER
            ).otherwise(word),
        )
        return F.array_distinct(
            F.regexp_extract_all(
                F.array_join(masked_words, " "), F.lit(_WORD_RUN_PATTERN), 0
            )
        )

    return titles.join(filler_flags, "title_id").select(
        "title_id",
        extract_runs(operator.or_).alias("runs"),
        extract_runs(operator.and_).alias("wide_runs"),
    )


def _select_best_families(titles: DataFrame, min_titles: int) -> DataFrame:
    word_count = F.size(F.split("family", " "))
    families = (
        titles.select(F.explode("runs").alias("family"))
        .groupBy("family")
        .count()
        .filter(F.col("count") >= min_titles)
        .select("family", (F.col("count") * word_count * word_count).alias("strength"))
        .withColumn("opening", F.substring_index("family", " ", _MAX_PREFIX_WORDS))
    )
    phrases = F.concat(*[ngrams(F.col("run"), n + 1) for n in range(_MAX_PREFIX_WORDS)])
    runs = titles.select("title_id", F.explode("wide_runs").alias("run"))
    prefixes = runs.select(
        "title_id", F.explode(F.array_distinct(phrases)).alias("opening")
    )
    prefix_matches = materialize(null_safe_join(prefixes, families, ["opening"]))
    is_full_match = F.col("opening") == F.col("family")
    contains_family = F.exists(
        "wide_runs", lambda run: contains_phrase(run, F.col("family"))
    )
    long_matches = (
        prefix_matches.filter(~is_full_match)
        .join(titles, "title_id")
        .filter(contains_family)
    )
    return (
        prefix_matches.filter(is_full_match)
        .union(long_matches.select(prefix_matches.columns))
        .groupBy("title_id")
        .agg(F.max_by("family", F.struct("strength", "family")).alias("family"))
    )


def _extract_original_spelling() -> Column:
    """Extract the words of ``subject`` at the family's position in the normalized title."""
    space = F.lit(" ")
    padded = F.concat(space, "title", space)
    start = F.instr(padded, F.concat(space, "family", space))
    first_word_index = F.regexp_count(F.left(padded, start), space)
    original_words = F.regexp_extract_all(
        "subject", F.lit(r"[\p{IsLatin}\d][\p{IsLatin}\p{M}\d]*+"), 0
    )
    return F.array_join(
        F.slice(original_words, first_word_index, F.size(F.split("family", " "))), " "
    )
