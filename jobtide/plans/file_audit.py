"""Chunk file audits: header drift, data loss during ingestion and CSV/JSON reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import cells, csv_text, open_json, times
from jobtide.functions.json_text import decode_utf8
from jobtide.operators.frames import with_expensive_column
from jobtide.plans import chunks
from jobtide.schemas import POSTING_FIELDS, SALARY_FIELDS, TIME_FIELD
from jobtide.sources.storage import materialize


def ingest_losses(files: DataFrame) -> DataFrame:
    """Count the raw cell values that ingestion replaces with null or the current time."""
    field, text = F.col("field"), F.col("cell_text")
    reason = (
        F.when(text == "", "absent")
        .when(text.isin(*cells.MISSING_TOKENS), "missing_token")
        .when(
            field.isin(*SALARY_FIELDS) & cells.parse_number(text).isNull(), "bad_number"
        )
        .when((field == TIME_FIELD) & times.parse_iso(text).isNull(), "bad_time")
    )
    return (
        chunks.all_csv_records(files)
        .withColumn("field", F.explode(F.lit(list(POSTING_FIELDS))))
        .withColumn(
            "cell_text", F.coalesce(F.try_element_at("cells", field), F.lit(""))
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy(field, "reason", text)
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("folder_id", "file_name").alias("files"),
        )
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Report each distinct CSV header with its missing posting fields and extra columns."""
    line = F.col("line")
    names = F.col("names")
    expected_fields = F.lit(list(POSTING_FIELDS))
    first_line = csv_text.first_record(decode_utf8(F.col("content")))

    def join_sorted(values: Column) -> Column:
        return F.array_join(F.sort_array(values), ",")

    return (
        with_expensive_column(
            files.filter(chunks.is_chunk_file("csv")), "line", first_line
        )
        .filter((line != "") & ~csv_text.ends_inside_quotes(line))
        .withColumn("names", F.transform(csv_text.split_cells(line), csv_text.unquote))
        .groupBy(F.array_join(names, ",").alias("header"))
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            join_sorted(F.array_except(expected_fields, F.min(names))).alias(
                "missing_fields"
            ),
            join_sorted(F.array_except(F.min(names), expected_fields)).alias(
                "extra_fields"
            ),
        )
    )


def reconcile_csv_json(files: DataFrame) -> DataFrame:
    """Report each chunk's CSV and JSON row counts and the number of unmatched ad IDs per side."""
    chunk_keys = ["folder_id", "chunk"]
    count_diff = F.col("surplus")
    id_pos = F.nullifzero(F.array_position("header", "ad_id")).cast("int")
    csv_ids = F.transform(
        "rows", lambda row: csv_text.unquote(F.try_element_at(row, id_pos))
    )
    json_ids = F.transform(
        "objects", lambda ad: open_json.as_text(open_json.get_member(ad, "ad_id"))
    )

    def explode_ids(
        parsed_files: DataFrame, ids: Column, count_col: str, sign: int
    ) -> DataFrame:
        with_ids = parsed_files.withColumns(
            {"chunk": chunks.chunk_name_from_file(), "ids": ids}
        )
        with_counts = with_ids.withColumn(count_col, F.array_size("ids").cast("long"))
        sliced = chunks.in_slices(
            materialize(with_counts.select(*chunk_keys, count_col, "records", "ids")),
            "ids",
        )
        return sliced.select(
            *chunk_keys, count_col, F.posexplode_outer("ids").alias("position", "id")
        ).select(
            *chunk_keys,
            count_col,
            F.coalesce(cells.strip_float_suffix(F.col("id")), F.lit("")).alias("ad_id"),
            F.when(F.col("position").isNull(), 0).otherwise(sign).alias("surplus"),
        )

    all_ids = explode_ids(
        chunks.parse_csv_files(files), csv_ids, "csv_rows", 1
    ).unionByName(
        explode_ids(chunks.parse_json_files(files), json_ids, "json_rows", -1),
        allowMissingColumns=True,
    )
    row_counts = F.max("csv_rows").alias("csv_rows"), F.max("json_rows").alias(
        "json_rows"
    )
    is_comparable = F.max("csv_rows").isNotNull() & F.max("json_rows").isNotNull()
    return (
        all_ids.groupBy(*chunk_keys, "ad_id")
        .agg(*row_counts, F.sum(count_diff).alias("surplus"))
        .groupBy(*chunk_keys)
        .agg(
            *row_counts,
            F.when(is_comparable, F.sum(F.greatest(count_diff, F.lit(0)))).alias(
                "only_csv"
            ),
            F.when(is_comparable, F.sum(F.greatest(-count_diff, F.lit(0)))).alias(
                "only_json"
            ),
            (is_comparable & F.every(count_diff == 0)).alias("matches"),
        )
    )
