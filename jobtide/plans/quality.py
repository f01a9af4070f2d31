"""Data quality and timeliness metrics for stored postings, by arrival date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.operators.quantiles import nearest_rank, ranked_values
from jobtide.plans.maintenance import RETENTION_DAYS
from jobtide.schemas import SALARY_FIELDS, TIME_FIELD

# Each block spans 2^20 ms (about 17 minutes), so it holds at most ~1 million distinct lags.
_LAG_BLOCK_BITS = 20


def daily_quality_issues(postings: DataFrame) -> DataFrame:
    """Count the daily quality issues that remain after cleansing. A posting can have several."""
    min_salary, max_salary = map(salary.stated_bound, SALARY_FIELDS)
    listed_ms = F.col(TIME_FIELD)
    checks = {
        "no_list_id": F.col("list_id").isNull(),
        "no_company": F.col("company_name").isNull() | (F.trim("company_name") == ""),
        "no_dimension": F.col("region").isNull() | F.col("category").isNull(),
        "no_salary": min_salary.isNull() & max_salary.isNull(),
        "one_bound": min_salary.isNull() != max_salary.isNull(),
        "inverted": min_salary > max_salary,
        "negative": (min_salary < 0) | (max_salary < 0),
        "no_time": listed_ms.isNull(),
        "future_time": listed_ms > F.unix_millis("received_at"),
    }
    # Compute the distinct count separately so its shuffle does not carry all the other counters.
    by_date = postings.groupBy(_received_date())
    distinct_counts = by_date.agg(F.count_distinct("record_no").alias("records"))
    issue_counts = by_date.agg(
        F.count("*").alias("postings"),
        *[F.count_if(check).alias(name) for name, check in checks.items()]
    )
    duplicate_count = (F.col("postings") - F.col("records")).alias("repeated")
    report = issue_counts.join(distinct_counts, "received_date")
    return report.select("received_date", "postings", duplicate_count, *checks)


def arrival_lags(
    postings: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Compute daily listing-to-arrival lag statistics and count records that arrived expired."""
    lag = F.col("lag_ms")
    record_count = F.col("occurrences")
    lag_ms = F.unix_millis("received_at") - F.col(TIME_FIELD)
    lags = (
        postings.filter(F.col(TIME_FIELD) >= 0)
        .select("record_no", _received_date(), lag_ms.alias("lag_ms"))
        .distinct()
    )
    expired_count = F.when(lag > retention_days * times.DAY_MS, record_count).otherwise(
        0
    )
    return (
        ranked_values(
            lags, ["received_date"], "lag_ms", F.shiftright(lag, _LAG_BLOCK_BITS)
        )
        .groupBy("received_date")
        .agg(
            F.sum(record_count).alias("records"),
            nearest_rank("lag_ms", 50).alias("median_lag_ms"),
            nearest_rank("lag_ms", 95).alias("p95_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
            F.sum(expired_count).alias("expired_on_arrival"),
        )
    )


def _received_date() -> Column:
    return times.utc_date(F.col("received_at")).alias("received_date")
