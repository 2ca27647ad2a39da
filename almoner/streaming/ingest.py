"""Streaming ingestion of incoming CSV lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.predicates import classify
from almoner.functions.text import blank_to_null
from almoner.model.tables import BENEFICIARIES, FILE_LINES_SCHEMA
from almoner.operators.lookups import materialize_lookup
from almoner.operators.validation import rejection_reasons_array
from almoner.plans import loading
from almoner.plans.star import read_districts
from almoner.session import run_concurrently
from almoner.sources import csv
from almoner.sources.inputs import FILE_LINES, Inputs
from almoner.sources.scratch import materialize_as_parquet, temporary_checkpoints
from almoner.sources.warehouse import LIVE, QUARANTINE, Warehouse
from almoner.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

INGESTED = "ingested_applicants"
UNREAD_FILES = f"{INGESTED}_unread_files"
LOADED = "loaded"
MALFORMED = "malformed"
UNKNOWN_DISTRICT = "unknown_district"
INVALID = "invalid"

_IDS_PER_BATCH = 10**11
_LINE_COLUMNS = ("line_id", "file_name", "line_no", "outcome")
_OUTCOME_SCHEMA = (
    "line_id bigint, file_name string, outcome string, beneficiary_id string"
)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse, clean and validate each incoming line, write it exactly once, and return every line's outcome.

    Valid rows are appended to a typed table and the rest are quarantined. Key uniqueness is left to a later merge.
    Input is the directory's file lines table if present, otherwise its CSV files, with line IDs assigned per batch.
    At the end of a CSV run, files that have produced no lines so far are also listed in the quarantine layer.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    districts_df = materialize_lookup(read_districts(inputs).select("district")).frame
    from_csv = inputs.lines_path(BENEFICIARIES) is None
    if from_csv:
        stream_df = inputs.csv_text(pace.reader(spark), BENEFICIARIES)
    else:
        stream_df = read_stream(spark, data_dir, FILE_LINES, FILE_LINES_SCHEMA, pace)

    @temporary_checkpoints()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if from_csv:
            parsed_df = inputs.parse_text(
                batch_df, BENEFICIARIES, ids_after=batch_id * _IDS_PER_BATCH
            )
        else:
            parsed_df = csv.parse_lines(batch_df, len(BENEFICIARIES.fields))
        validated_df = materialize_as_parquet(
            screen_lines(parsed_df, districts_df).withColumn("outcome", _outcome()),
            ["outcome"],
        )
        run_concurrently(
            spark,
            lambda: warehouse.append_batch(
                loading.kept_applicants(validated_df, *_LINE_COLUMNS),
                LIVE,
                INGESTED,
                batch_id,
            ),
            lambda: warehouse.append_batch(
                _quarantined_lines(validated_df), QUARANTINE, INGESTED, batch_id
            ),
        )

    run_stream(stream_df, process_batch, warehouse, INGESTED, pace)
    loaded_df, rejected_df = (
        warehouse.read_batches(layer, INGESTED, _OUTCOME_SCHEMA)
        for layer in (LIVE, QUARANTINE)
    )
    outcomes_df = loaded_df.unionByName(rejected_df)
    if from_csv:
        warehouse.write_table(
            inputs.unread_files(outcomes_df, BENEFICIARIES), QUARANTINE, UNREAD_FILES
        )
    return outcomes_df


def screen_lines(parsed_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Validate each data line and add its rejection ``reasons``, if any."""
    staged_struct = F.struct(*csv.named_fields(BENEFICIARIES.columns))
    staged_df = (
        parsed_df.where("is_data")
        .withColumn("staged", staged_struct)
        .drop("fields", "header")
    )
    validated_df = loading.screen_applicant_rows(staged_df, districts_df)
    return validated_df.withColumn(
        "reasons",
        F.when(F.col("malformed"), "wrong_field_count").otherwise(F.col("reasons")),
    )


def _outcome() -> Column:
    outcome_rules = [
        (F.col("malformed"), MALFORMED),
        (loading.is_kept(), LOADED),
        (loading.outcome() == loading.DROPPED, UNKNOWN_DISTRICT),
    ]
    return classify(outcome_rules, INVALID)


def _quarantined_lines(validated_df: DataFrame) -> DataFrame:
    beneficiary_id = F.when(~F.col("malformed"), blank_to_null("staged.beneficiary_id"))
    return validated_df.where(~loading.is_kept()).select(
        *_LINE_COLUMNS,
        beneficiary_id.alias("beneficiary_id"),
        rejection_reasons_array().alias("reasons"),
        "staged",
        "line_text",
    )
