"""Fit salary bands per category using k-medians on pay, initialized from the fixed tiers.

Pay values are counted and ranked once. Each band is a contiguous pay range, so a category's state
is just ``ends``, the cumulative listing count at the end of each band. Each iteration looks up the
band medians in the ranked values, then moves the boundaries to the midpoints between them.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.operators.frames import null_safe_join
from jobtide.operators.quantiles import ranked_values
from jobtide.plans.listings import priced_listings
from jobtide.sources.storage import Store, materialize, scratch_tables

_BANDS = range(3)


def fit_bands(
    postings: DataFrame, tiers: SalaryTiers = DEFAULT_TIERS, max_passes: int = 30
) -> DataFrame:
    """Return each category's non-empty bands, with their listing count, median and pay range.

    Each iteration assigns listings to the band with the nearest median. Ties go to the lower band.
    """
    pay, count_below = F.col("pay"), F.col("below")
    value = F.struct(
        pay, count_below, (count_below + F.col("occurrences")).alias("end")
    )
    tier = 1 + (pay >= tiers.mid_level).cast("int") + (pay >= tiers.senior).cast("int")
    ranked = ranked_values(priced_listings(postings, "category"), ["category"], "pay")
    tier_ends = [
        F.max(F.when(F.col("tier") == band + 1, F.col("value.end"))) for band in _BANDS
    ]
    with scratch_tables(postings.sparkSession) as store:
        pay_values = store(
            ranked.select("category", value.alias("value"), tier.alias("tier"))
        )
        initial_state = pay_values.groupBy("category").agg(
            F.sort_array(F.collect_set("tier")).alias("numbers"),
            F.array_compact(F.array(*tier_ends)).alias("ends"),
        )
        final_state = _iterate_until_converged(
            pay_values, initial_state, max_passes, store
        )
        summaries = _aggregate_by_category(pay_values, final_state, _band_summaries())
        return materialize(
            summaries.select("category", F.inline("result")).dropna(subset="band")
        )


def _iterate_until_converged(
    pay_values: DataFrame, state: DataFrame, max_passes: int, store: Store
) -> DataFrame:
    ends, result = F.col("ends"), F.col("result")
    medians = _band_medians(ends)
    new_ends = _ends(result)
    for _ in range(max_passes):
        observation = Observation()
        updated = _aggregate_by_category(
            pay_values, _aggregate_by_category(pay_values, state, medians), new_ends
        )
        updated = updated.observe(
            observation, F.count_if(result != ends).alias("changed")
        )
        state = store(updated.select("category", "numbers", result.alias("ends")))
        if not observation.get["changed"]:
            break
    return state


def _aggregate_by_category(
    pay_values: DataFrame, state: DataFrame, agg_expr: Column
) -> DataFrame:
    joined = null_safe_join(pay_values, state, ["category"])
    return joined.groupBy("category", "numbers", "ends").agg(agg_expr.alias("result"))


def _band_bounds(ends: Column, band: int) -> tuple[Column, Column]:
    """Return a band's first and last zero-based positions. The last is null for a missing band."""
    return F.zeroifnull(F.get(ends, band - 1)), F.get(ends, band) - 1


def _pay_at(position: Column) -> Column:
    return F.max(F.when(F.col("value.below") <= position, F.col("value.pay")))


def _band_medians(ends: Column) -> Column:
    return F.array(
        *[_pay_at(F.shiftright(sum(_band_bounds(ends, band)), 1)) for band in _BANDS]
    )


def _ends(medians: Column) -> Column:
    def find_band_end(median: Column, next_median: Column) -> Column:
        pay = F.col("value.pay")
        is_nearer = (pay < next_median) & (pay - median <= next_median - pay)
        within_upper_bound = F.when(next_median.isNull(), median.isNotNull()).otherwise(
            is_nearer
        )
        return F.max(F.when(within_upper_bound, F.col("value.end")))

    return F.array_compact(
        F.array(*[find_band_end(medians[i], F.get(medians, i + 1)) for i in _BANDS])
    )


def _band_summaries() -> Column:
    def summarize_band(band: int) -> Column:
        first, last = _band_bounds(F.col("ends"), band)
        return F.struct(
            F.get("numbers", band).alias("band"),
            (last - first + 1).alias("listings"),
            _pay_at(F.shiftright(first + last, 1)).alias("centre"),
            _pay_at(first).alias("lowest_pay"),
            _pay_at(last).alias("highest_pay"),
        )

    return F.array(*map(summarize_band, _BANDS))
