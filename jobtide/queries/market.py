"""Job market queries: pay, employers, titles and listing lifecycles."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.plans import employers, listings, salaries, titles
from jobtide.queries.period import LAST_DAY, NOW
from jobtide.schemas import POSTING_SCHEMA
from jobtide.sources.batch_tables import AppendTable
from jobtide.sources.replay import stream_in_order
from jobtide.sources.storage import new_folder, write_table
from jobtide.sources.tables import POSTINGS
from jobtide.streaming.bursts import BurstDetector
from jobtide.streaming.pay import PayChangeDetector
from jobtide.streaming.resends import start_deduplicating
from jobtide.streaming.runner import await_all, small_input_partitions

SEARCH_PHRASES = ("tai xe", "ke toan", "lap trinh vien", "ca dem")


def retier_without_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zero-filling missing salary bounds shifts each category's tiers."""
    return salaries.tier_shift(POSTINGS.read(spark, data_dir))


def top_paid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid current listings per region and category."""
    return salaries.top_paid(POSTINGS.read(spark, data_dir))


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pay percentiles, from the 10th to the 90th, per region and category."""
    return salaries.percentiles(POSTINGS.read(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with outlier pay for their category, such as hourly rates or extra zeros."""
    return salaries.outliers(POSTINGS.read(spark, data_dir))


def salary_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per region whose salary range covers or reaches each target salary."""
    return salaries.range_coverage(POSTINGS.read(spark, data_dir))


def employer_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's pay with that of other employers in the same region and category."""
    return employers.pay_premium(POSTINGS.read(spark, data_dir))


def top_employers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by listing count in each region."""
    return employers.top_by_region(POSTINGS.read(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each employer's volume, reach, main category, active period and pay disclosure."""
    return employers.build_profiles(POSTINGS.read(spark, data_dir))


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure employer market concentration per region and category."""
    return employers.concentration(POSTINGS.read(spark, data_dir))


def employer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly employer retention, with cohorts based on each employer's first listing."""
    return employers.cohort_retention(POSTINGS.read(spark, data_dir))


def employer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each employer's name variants and misspellings under its most frequent name."""
    return employers.alias_groups(POSTINGS.read(spark, data_dir))


def title_term_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count, mean pay and median pay for each frequent title bigram."""
    return titles.term_salaries(POSTINGS.read(spark, data_dir))


def title_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search current listing titles for ``SEARCH_PHRASES``, ignoring case and accents."""
    return titles.search(POSTINGS.read(spark, data_dir), SEARCH_PHRASES)


def trending_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty fastest-growing title terms of the last week."""
    return titles.trending_terms(POSTINGS.read(spark, data_dir), LAST_DAY)


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each listing's title and salary history, with validity periods."""
    history = listings.version_history(POSTINGS.read(spark, data_dir))
    return write_table(history, new_folder(spark, "listing-history"))


def duplicate_vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that one employer advertises under multiple listings."""
    return listings.duplicate_vacancies(POSTINGS.read(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each vacancy's relistings and reissues by shared ad ids."""
    return listings.repost_chains(POSTINGS.read(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing survival per category, treating live listings as right-censored."""
    return listings.survival(POSTINGS.read(spark, data_dir), NOW)


def weekly_pay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week pay growth per category, matching on employer and region."""
    return salaries.weekly_growth(POSTINGS.read(spark, data_dir), NOW)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the postings stream, regardless of how far apart duplicates arrive."""
    folder = new_folder(spark, "distinct-postings")
    output = AppendTable(spark, f"{folder}/postings", POSTING_SCHEMA.toDDL())
    postings = POSTINGS.stream(spark, data_dir)
    checkpoint_dir = f"{folder}/progress"
    input_bytes = POSTINGS.size_in_bytes(spark, data_dir)
    with small_input_partitions(spark):
        await_all(
            start_deduplicating(
                postings, output.append, checkpoint_dir, expected_bytes=input_bytes
            )
        )
    return output.read()


def stream_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each increase or decrease in a listing's advertised pay."""
    detector = PayChangeDetector(spark, new_folder(spark, "pay-changes"))
    stream = stream_in_order(
        POSTINGS.read(spark, data_dir), "record_no", f"{detector.folder}/log"
    )
    await_all(detector.start(stream))
    return detector.changes()


def stream_employer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more postings by an employer, with gaps of up to 30 minutes."""
    detector = BurstDetector(spark, new_folder(spark, "bursts"))
    input_bytes = POSTINGS.size_in_bytes(spark, data_dir)
    with small_input_partitions(spark):
        await_all(
            detector.start(POSTINGS.stream(spark, data_dir), expected_bytes=input_bytes)
        )
    return detector.bursts()
