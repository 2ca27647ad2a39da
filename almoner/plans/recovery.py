"""Recovery of applicant rows dropped during the load because of a misspelled district name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import constant
from almoner.functions.text import blank_to_null
from almoner.model.tables import BENEFICIARIES
from almoner.operators.joins import join_dimension
from almoner.operators.lookups import materialize_lookup, join_lookup
from almoner.operators.validation import rejection_reasons_array
from almoner.plans import loading
from almoner.sources.scratch import materialize_as_parquet

OUTCOMES = {
    loading.KEPT: "recovered",
    loading.DROPPED: "unmatched",
    loading.REJECTED: "rejected",
}

_REPAIR_COLUMNS = ("sent_district", "repaired_district", "distance")


def rescreen_dropped_rows(
    staged: DataFrame, districts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Repair the district names of dropped rows and revalidate them in the context of the full batch.

    A name is repaired only if it has a unique closest district within ``max_distance`` edits, ignoring case.
    """
    district_lookup = materialize_lookup(districts.select("district"))
    source = staged.withColumn("sent_district", blank_to_null("district"))
    dropped = materialize_as_parquet(
        join_dimension(
            source,
            district_lookup.frame.toDF("sent_district"),
            "sent_district",
            "left_anti",
        )
    )
    repairs = _fuzzy_match_districts(
        dropped.select("sent_district").distinct(), district_lookup.stored, max_distance
    )
    matched = join_lookup(dropped, repairs, ["sent_district"], "left")
    repaired = matched.withColumn(
        "district", F.coalesce("repaired_district", "district")
    )
    return loading.screen_beneficiaries(
        repaired, district_lookup.stored, beside=staged, carry=_REPAIR_COLUMNS
    )


def outcomes(revalidated: DataFrame) -> DataFrame:
    """Return the recovery outcome and attempted repair for each dropped row."""
    keys = [
        blank_to_null(f"staged.{key}").alias(key) for key in BENEFICIARIES.unique_keys
    ]
    return revalidated.select(*keys, *_REPAIR_COLUMNS, _outcome())


def quarantine(unrecovered: DataFrame) -> DataFrame:
    """Build quarantine records for unrecovered rows, with the original district and rejection reasons."""
    return unrecovered.select(
        "staged.*",
        "sent_district",
        _outcome(),
        rejection_reasons_array().alias("reasons"),
    )


def _outcome() -> Column:
    return constant(OUTCOMES, "map<string,string>")[loading.outcome()].alias("outcome")


def _fuzzy_match_districts(
    unmatched_names: DataFrame, districts: DataFrame, max_distance: int
) -> DataFrame:
    def score_candidate(name: Column) -> Column:
        # levenshtein exits early and returns -1 when the distance exceeds the threshold.
        distance = F.levenshtein(F.lower("sent_district"), F.lower(name), max_distance)
        return F.struct(distance.alias("distance"), name.alias("repaired_district"))

    # The dimension does not grow with applicant volume, so each name can be compared with every district.
    with_candidates = unmatched_names.withColumn(
        "names", districts.agg(F.collect_list("district")).scalar()
    )
    matches = F.sort_array(
        F.filter(
            F.transform("names", score_candidate), lambda match: match["distance"] >= 0
        )
    )
    ranked = with_candidates.select(
        "sent_district",
        F.get(matches, 0).alias("best"),
        F.get(matches, 1).alias("second"),
    )
    return ranked.where(
        ~F.col("best.distance").eqNullSafe(F.col("second.distance"))
    ).select("sent_district", "best.*")
